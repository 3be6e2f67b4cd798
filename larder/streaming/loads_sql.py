"""DuckDB reference queries for the rows the streaming loads insert after processing all input."""

from larder.plans.shared_sql import (
    CLEAN_CONTRACTS,
    CLEAN_MEALS,
    NEW_CONTRACTS,
    NEW_MEALS,
    SCHOOL_IDS,
)

INSERTED_MEALS = f"""
WITH {CLEAN_MEALS}, {SCHOOL_IDS}, {NEW_MEALS}
SELECT school_id, meal_date, menu_type, actual_meal_cnt, waste_rate, line_no FROM new_meals
"""

INSERTED_CONTRACTS = f"""
WITH {CLEAN_CONTRACTS}, {SCHOOL_IDS}, {NEW_CONTRACTS}
SELECT line_no, school_id, supplier_name, category_id, contract_date, delivery_start,
       delivery_end, contract_amount, supplier_id IS NULL AS new_supplier
FROM new_contracts
"""
