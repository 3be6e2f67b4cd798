"""DuckDB reference queries for the load jobs. Generated ids are arbitrary, so they are omitted."""

from larder.plans.shared_sql import (
    ACCEPTED_DELIVERIES,
    CLEAN_CONTRACTS,
    CLEAN_MEALS,
    NEW_CONTRACTS,
    NEW_MEALS,
    SCHOOL_IDS,
    trim,
)
from larder.schemas import DELIVERIES, STORE_TABLES

CREATED_TABLES = f"WITH {ACCEPTED_DELIVERIES}" + " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, count(*) AS row_count,
       min({table.id_column}) AS min_id, max({table.id_column}) AS max_id
FROM {"accepted" if table is DELIVERIES else table.name}""" for table in STORE_TABLES)

MEALS_AFTER_LOAD = f"""
WITH {CLEAN_MEALS}, {SCHOOL_IDS}, {NEW_MEALS}
SELECT school_id, meal_date, menu_type, actual_meal_cnt, waste_rate, note, false AS is_new
FROM meal_records
UNION ALL
SELECT school_id, meal_date, menu_type, actual_meal_cnt, waste_rate, NULL, true FROM new_meals
"""

SUPPLIERS_AFTER_LOAD = f"""
WITH {CLEAN_CONTRACTS}
SELECT supplier_name, contact, region, is_active::INTEGER AS is_active, false AS is_new
FROM food_suppliers
UNION ALL
SELECT DISTINCT supplier_name, NULL, NULL, 1, true FROM cleaned_contracts
WHERE supplier_name IS NOT NULL
  AND supplier_name NOT IN (SELECT {trim("supplier_name")} FROM food_suppliers)
"""

CONTRACTS_AFTER_LOAD = f"""
WITH {CLEAN_CONTRACTS}, {SCHOOL_IDS}, {NEW_CONTRACTS}
SELECT school_id, supplier_name, category_id, contract_date, delivery_start, delivery_end,
       contract_amount, raw_contract_name, false AS is_new
FROM supply_contracts LEFT JOIN food_suppliers USING (supplier_id)
UNION ALL
SELECT school_id, coalesce(s.supplier_name, c.supplier_name), category_id, contract_date,
       delivery_start, delivery_end, contract_amount, raw_contract_name, true
FROM new_contracts c LEFT JOIN food_suppliers s USING (supplier_id)
"""

DELIVERY_STATUSES = f"""
WITH {ACCEPTED_DELIVERIES}
SELECT delivery_id,
       CASE WHEN school_id IS NULL OR ingredient_id IS NULL OR supplier_id IS NULL
                 OR delivery_date IS NULL OR total_price IS NULL THEN 'missing_value'
            WHEN least(quantity, unit_price) <= 0 THEN 'not_positive'
            WHEN total_price >= 10000000000 THEN 'too_large'
            WHEN school_id NOT IN (SELECT school_id FROM schools) THEN 'unknown_school'
            WHEN ingredient_id NOT IN (SELECT ingredient_id FROM ingredients)
                THEN 'unknown_ingredient'
            WHEN supplier_id NOT IN (SELECT supplier_id FROM food_suppliers)
                THEN 'unknown_supplier'
            ELSE 'accepted' END AS status,
       (SELECT a.total_price FROM accepted a WHERE a.delivery_id = d.delivery_id)::DECIMAL(12,2)
           AS total_price
FROM priced_deliveries d
"""
