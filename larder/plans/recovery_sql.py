"""DuckDB reference query for the control totals after a single uninterrupted load."""

from larder.plans.shared_sql import (
    CLEAN_CONTRACTS,
    CLEAN_MEALS,
    NEW_CONTRACTS,
    NEW_MEALS,
    SCHOOL_IDS,
)

SCHOOL_TOTALS_AFTER_LOAD = f"""
WITH {CLEAN_MEALS}, {CLEAN_CONTRACTS}, {SCHOOL_IDS}, {NEW_MEALS}, {NEW_CONTRACTS},
served AS (
    SELECT school_id, count(*) AS meals, sum(actual_meal_cnt) AS people
    FROM (FROM meal_records UNION ALL BY NAME FROM new_meals) GROUP BY ALL),
bought AS (
    SELECT school_id, count(*) AS contracts, sum(contract_amount) AS amount,
           count(DISTINCT coalesce('id ' || supplier_id, 'new ' || supplier_name)) AS suppliers
    FROM (FROM supply_contracts UNION ALL BY NAME FROM new_contracts) GROUP BY ALL)
SELECT school_id, coalesce(meals, 0) AS meal_rows, coalesce(people, 0)::BIGINT AS headcount,
       coalesce(contracts, 0) AS contract_rows, coalesce(amount, 0) AS contract_amount,
       coalesce(suppliers, 0) AS supplier_count
FROM served FULL JOIN bought USING (school_id)
"""
