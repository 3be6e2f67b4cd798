"""DuckDB statements of what the audit jobs return."""

from larder.plans.shared_sql import (
    CLEAN_CONTRACTS,
    CLEAN_MEALS,
    KEYWORD_RULES,
    NEW_CONTRACTS,
    NEW_MEALS,
    SCHOOL_IDS,
    is_present,
    trim,
)
from larder.schemas import CONTRACT_FEED, MEAL_FEED, STORE_TABLES

MEAL_LINE_OUTCOMES = f"""
WITH {CLEAN_MEALS}, {SCHOOL_IDS}, {NEW_MEALS},
lines AS (
    SELECT line_no,
           CASE WHEN school_name IS NULL THEN 'missing_school'
                WHEN meal_date IS NULL THEN 'bad_date'
                WHEN menu_type IS NULL THEN 'missing_menu'
                WHEN actual_meal_cnt IS NULL THEN 'bad_headcount'
                WHEN line_no NOT IN (SELECT line_no FROM cleaned_meals) THEN 'duplicate'
                WHEN school_name NOT IN (SELECT school_name FROM school_ids) THEN 'unknown_school'
                WHEN line_no NOT IN (SELECT line_no FROM new_meals) THEN 'already_stored'
                ELSE 'inserted' END AS outcome
    FROM meal_lines)
SELECT outcome, count(line_no) AS line_count, min(line_no) AS first_line_no
FROM unnest(['missing_school', 'bad_date', 'missing_menu', 'bad_headcount', 'duplicate',
             'unknown_school', 'already_stored', 'inserted']) outcomes(outcome)
LEFT JOIN lines USING (outcome) GROUP BY outcome
"""

CONTRACT_LINE_OUTCOMES = f"""
WITH {CLEAN_CONTRACTS}, {SCHOOL_IDS}, {NEW_CONTRACTS},
lines AS (
    SELECT line_no, l.contract_amount,
           CASE WHEN l.school_name IS NULL THEN 'missing_school'
                WHEN l.contract_date IS NULL OR l.delivery_start IS NULL OR l.delivery_end IS NULL
                    THEN 'bad_date'
                WHEN l.contract_amount IS NULL OR l.contract_amount <= 0 THEN 'bad_amount'
                WHEN r.category IS NULL THEN 'duplicate'
                WHEN l.supplier_name IS NULL THEN 'missing_supplier'
                WHEN r.school_id IS NULL THEN 'unknown_school'
                WHEN r.category_id IS NULL THEN 'unknown_category'
                WHEN line_no NOT IN (SELECT line_no FROM unstored_contracts) THEN 'already_stored'
                WHEN line_no NOT IN (SELECT line_no FROM new_contracts) THEN 'repeated_key'
                ELSE 'inserted' END AS outcome
    FROM contract_lines l LEFT JOIN resolved_contracts r USING (line_no))
SELECT outcome, count(line_no) AS line_count,
       CASE WHEN outcome NOT IN ('missing_school', 'bad_date', 'bad_amount')
            THEN coalesce(sum(contract_amount), 0) END AS amount
FROM unnest(['missing_school', 'bad_date', 'bad_amount', 'duplicate', 'missing_supplier',
             'unknown_school', 'unknown_category', 'already_stored', 'repeated_key',
             'inserted']) outcomes(outcome)
LEFT JOIN lines USING (outcome) GROUP BY outcome
"""

RULE_VIOLATIONS = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
       count(*) - count(*) FILTER (WHERE {rule}) AS violations,
       min(CASE WHEN {rule} THEN NULL ELSE {table.id_column} END) AS first_id
FROM {table.name}""" for table in STORE_TABLES for column, rule in table.checks.items())

ORPHANS = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{parent.id_column}' AS column_name,
       count(*) AS rows_checked, count(*) - count(id) AS null_rows,
       count(id) FILTER (WHERE known IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (WHERE known IS NULL) AS orphan_ids
FROM (SELECT {parent.id_column} AS id FROM {table.name})
LEFT JOIN (SELECT {parent.id_column} AS known FROM {parent.name}) ON id = known"""
    for table in STORE_TABLES
    for parent in table.parents
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{",".join(table.key)}' AS key_columns,
       count(*) AS rows_checked, count(*) FILTER (WHERE copy_no = 2) AS repeated_keys,
       count(*) FILTER (WHERE copy_no > 1) AS surplus_rows,
       min(id) FILTER (WHERE next_id IS NOT NULL) AS first_id
FROM (SELECT {table.id_column} AS id, row_number() OVER same AS copy_no,
             lead({table.id_column}) OVER same AS next_id
      FROM {table.name}
      WINDOW same AS (PARTITION BY {", ".join(table.key)} ORDER BY {table.id_column}))"""
    for table in STORE_TABLES
    if table.key
)

CATEGORY_CONFLICTS = f"""
WITH {KEYWORD_RULES},
titled AS (
    SELECT contract_id, school_id, raw_contract_name, contract_amount,
           category_id AS stored_category_id, arg_min(category, rule_no) AS category
    FROM supply_contracts JOIN rules ON contains(raw_contract_name, keyword) GROUP BY ALL)
SELECT titled.* EXCLUDE (category), max(category_id) AS title_category_id
FROM titled JOIN ingredient_categories ON category = {trim("category_name")}
GROUP BY ALL HAVING title_category_id != stored_category_id
"""

DUPLICATE_MEALS = f"""
WITH {CLEAN_MEALS}
SELECT school_name, meal_date, menu_type, count(*) AS line_count,
       count(DISTINCT actual_meal_cnt) AS distinct_headcounts,
       min(actual_meal_cnt) AS min_headcount, max(actual_meal_cnt) AS max_headcount,
       min(line_no) AS kept_line_no, arg_min(actual_meal_cnt, line_no) AS kept_headcount
FROM valid_meals GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_SCHOOLS = f"""
WITH {CLEAN_MEALS}, {CLEAN_CONTRACTS}, {SCHOOL_IDS},
m AS (SELECT school_name, count(*) AS n, sum(actual_meal_cnt) AS total,
             min(meal_date) AS earliest, max(meal_date) AS latest
      FROM cleaned_meals GROUP BY ALL),
c AS (SELECT school_name, count(*) AS n, sum(contract_amount) AS total,
             min(delivery_start) AS earliest, max(delivery_start) AS latest
      FROM cleaned_contracts GROUP BY ALL)
SELECT school_name, coalesce(m.n, 0) AS meal_rows, coalesce(m.total, 0)::BIGINT AS headcount,
       coalesce(c.n, 0) AS contract_rows, coalesce(c.total, 0) AS contract_amount,
       least(m.earliest, c.earliest) AS first_date, greatest(m.latest, c.latest) AS last_date
FROM m FULL JOIN c USING (school_name)
WHERE school_name NOT IN (SELECT school_name FROM school_ids)
"""

MENUS_WITHOUT_RECIPE = f"""
WITH {CLEAN_MEALS}
SELECT menu_type, count(*) AS meal_rows, count(DISTINCT school_name) AS school_count,
       sum(actual_meal_cnt)::BIGINT AS headcount,
       min(meal_date) AS first_date, max(meal_date) AS last_date
FROM cleaned_meals
WHERE menu_type NOT IN (SELECT {trim("menu_type")} FROM menu_recipe WHERE qty_per_meal > 0)
GROUP BY ALL
"""

KEYWORD_COVERAGE = f"""
WITH {KEYWORD_RULES},
hits AS (
    SELECT line_no, rule_no, min(rule_no) OVER line AS decider,
           count(DISTINCT category) OVER line AS categories
    FROM contract_feed JOIN rules ON contains(raw_contract_name, keyword)
    WINDOW line AS (PARTITION BY line_no))
SELECT rule_no, keyword, category,
       count(*) FILTER (WHERE decider = rule_no) AS decided_lines,
       count(*) FILTER (WHERE decider = rule_no AND categories > 1) AS ambiguous_lines,
       count(*) FILTER (WHERE decider < rule_no) AS shadowed_lines
FROM rules LEFT JOIN hits USING (rule_no) GROUP BY ALL
UNION ALL
SELECT 19, NULL, '가공식품', count(*), 0, 0 FROM contract_feed ANTI JOIN hits USING (line_no)
"""

# The job estimates approx_distinct; this gives the true number.
EXACT_FEED_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS line_count,
       count(*) - count(*) FILTER (WHERE {is_present(column)}) AS missing_count,
       count(*) FILTER (WHERE {is_present(column)} AND {trim(column)} != {column}) AS padded_count,
       max(length({column}))::INTEGER AS max_length,
       count(DISTINCT {trim(column)}) FILTER (WHERE {is_present(column)}) AS approx_distinct
FROM {table.name}"""
    for table in (MEAL_FEED, CONTRACT_FEED)
    for column in table.text_columns
)
