"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from larder.vocabulary import DEFAULT_CATEGORY, TITLE_KEYWORDS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(column: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``column``."""
    return f"regexp_replace({column}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_present(column: str) -> str:
    """Return a SQL predicate that is true when ``column`` is not null, blank or a null marker."""
    return f"({trim(column)} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'nan', 'NaN'))"


def _clean_cell(column: str) -> str:
    return f"CASE WHEN {is_present(column)} THEN {trim(column)} END"


def _parse_number(column: str, sql_type: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({trim(column)}, '{pattern}')
                    THEN TRY_CAST({trim(column)} AS {sql_type}) END"""


def _parse_date(column: str, pattern: str) -> str:
    digits = f"regexp_replace({trim(column)}, '[-/.]| .*', '', 'g')"
    return f"""CASE WHEN regexp_full_match({trim(column)}, '{pattern}')
                         AND {digits} BETWEEN '16780101' AND '22611231'
                    THEN try_strptime({digits}, '%Y%m%d')::DATE END"""


_DATE_PATTERN = r"(\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{4}\.\d\d\.\d\d)( ([01]\d|2[0-3])(:[0-5]\d){2})?"

KEYWORD_RULES = "rules(rule_no, keyword, category) AS (VALUES {})".format(
    ", ".join(
        f"({rule_no}, '{keyword}', '{category}')"
        for rule_no, (keyword, category) in enumerate(TITLE_KEYWORDS.items(), start=1)
    )
)

CLEAN_MEALS = f"""
meal_numbers AS (
    SELECT *, {_parse_number("actual_meal_cnt", "DECIMAL(38,20)")} AS people,
           {_parse_number("waste_rate", "DECIMAL(38,20)")} AS waste
    FROM meal_feed),
meal_lines AS (
    SELECT line_no, {_clean_cell("school_name")} AS school_name,
           {_parse_date("meal_date", "[0-9]{8}")} AS meal_date, {_clean_cell("menu_type")} AS menu_type,
           CASE WHEN people = floor(people) AND people BETWEEN 1 AND 2147483647
                THEN people::INTEGER END AS actual_meal_cnt,
           CASE WHEN waste < 0 THEN 0 WHEN waste > 100 THEN 100
                ELSE round(waste, 2) END::DECIMAL(5,2) AS waste_rate
    FROM meal_numbers),
valid_meals AS (
    SELECT * FROM meal_lines
    WHERE school_name IS NOT NULL AND meal_date IS NOT NULL AND menu_type IS NOT NULL
      AND actual_meal_cnt IS NOT NULL),
cleaned_meals AS (
    SELECT * FROM valid_meals
    QUALIFY row_number() OVER (PARTITION BY school_name, meal_date, menu_type ORDER BY line_no) = 1)
"""

CLEAN_CONTRACTS = f"""
{KEYWORD_RULES},
contract_lines AS (
    SELECT line_no, {_clean_cell("school_name")} AS school_name,
           {_clean_cell("supplier_name")} AS supplier_name,
           {_parse_date("contract_date", _DATE_PATTERN)} AS contract_date,
           {_parse_date("delivery_start", _DATE_PATTERN)} AS delivery_start,
           {_parse_date("delivery_end", _DATE_PATTERN)} AS delivery_end,
           TRY_CAST(round({_parse_number("contract_amount", "DECIMAL(38,20)")}, 2) AS DECIMAL(15,2))
               AS contract_amount,
           if({is_present("raw_contract_name")}, raw_contract_name, NULL) AS raw_contract_name,
           if({is_present("school_region")}, school_region, NULL) AS school_region,
           if({is_present("supplier_region")}, supplier_region, NULL) AS supplier_region
    FROM contract_feed),
distinct_contracts AS (
    SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM contract_lines
    WHERE school_name IS NOT NULL AND contract_date IS NOT NULL AND delivery_start IS NOT NULL
      AND delivery_end IS NOT NULL AND contract_amount > 0
    GROUP BY ALL),
cleaned_contracts AS (
    SELECT *, coalesce((SELECT arg_min(category, rule_no) FROM rules
                        WHERE contains(raw_contract_name, keyword)),
                       '{DEFAULT_CATEGORY}') AS category
    FROM distinct_contracts)
"""

SCHOOL_IDS = f"""
school_ids AS (
    SELECT {trim("school_name")} AS school_name, max(school_id) AS school_id
    FROM schools GROUP BY 1)
"""

# Depends on CLEAN_MEALS and SCHOOL_IDS.
NEW_MEALS = """
new_meals AS (
    SELECT * FROM cleaned_meals JOIN school_ids USING (school_name)
    ANTI JOIN meal_records USING (school_id, meal_date, menu_type))
"""

# Depends on CLEAN_CONTRACTS and SCHOOL_IDS. New suppliers have a null supplier_id.
NEW_CONTRACTS = f"""
resolved_contracts AS (
    SELECT * FROM cleaned_contracts
    LEFT JOIN school_ids USING (school_name)
    LEFT JOIN (SELECT {trim("supplier_name")} AS supplier_name, max(supplier_id) AS supplier_id
               FROM food_suppliers GROUP BY 1) USING (supplier_name)
    LEFT JOIN (SELECT {trim("category_name")} AS category, max(category_id) AS category_id
               FROM ingredient_categories GROUP BY 1) USING (category)),
unstored_contracts AS (
    SELECT * FROM resolved_contracts
    ANTI JOIN supply_contracts USING (school_id, supplier_id, category_id, contract_date,
                                      delivery_start, delivery_end, contract_amount)
    WHERE supplier_name IS NOT NULL AND school_id IS NOT NULL AND category_id IS NOT NULL),
new_contracts AS (
    SELECT * FROM unstored_contracts
    QUALIFY row_number() OVER (
        PARTITION BY school_id, supplier_name, category_id, contract_date, delivery_start,
                     delivery_end, contract_amount
        ORDER BY line_no) = 1)
"""

ACCEPTED_DELIVERIES = """
priced_deliveries AS (
    SELECT delivery_id, school_id, ingredient_id, supplier_id, delivery_date, quantity, unit_price,
           round(quantity::DECIMAL(20,2) * unit_price, 2) AS total_price, created_at
    FROM deliveries),
accepted AS (
    SELECT * FROM priced_deliveries
    WHERE delivery_date IS NOT NULL AND quantity > 0 AND unit_price > 0
      AND total_price < 10000000000
      AND school_id IN (SELECT school_id FROM schools)
      AND ingredient_id IN (SELECT ingredient_id FROM ingredients)
      AND supplier_id IN (SELECT supplier_id FROM food_suppliers))
"""


def build_risk_cte(
    cte_name: str = "risk",
    contracts: str = "supply_contracts",
    meals: str = "meal_records",
) -> str:
    """Build a CTE that computes stock balance and risk level from ``contracts`` and ``meals``."""
    return f"""
{cte_name} AS (
    WITH supply AS (
        SELECT school_id, category_id, last_day(delivery_start) AS log_date,
               sum(contract_amount) AS supplied
        FROM {contracts} GROUP BY ALL),
    demand AS (
        SELECT school_id, category_id, last_day(meal_date) AS log_date,
               sum(actual_meal_cnt)::BIGINT AS actual_meal_cnt,
               sum(actual_meal_cnt::DECIMAL(20,0) * cost_per_person) AS demanded
        FROM {meals} JOIN ingredient_categories ON cost_per_person > 0 GROUP BY ALL),
    months AS (
        SELECT school_id, category_id, log_date, actual_meal_cnt,
               coalesce(supplied, 0) AS supply_cost, coalesce(demanded, 0) AS demand_cost
        FROM supply FULL JOIN demand USING (school_id, category_id, log_date)),
    running AS (
        SELECT *, sum(supply_cost) OVER so_far AS cum_supply,
               sum(demand_cost) OVER so_far AS cum_demand
        FROM months WINDOW so_far AS (PARTITION BY school_id, category_id ORDER BY log_date))
    SELECT *, cum_supply - cum_demand AS stock_diff,
           greatest(cum_supply - cum_demand, 0) AS estimated_stock,
           CASE WHEN 10 * estimated_stock < 8 * demand_cost THEN 2
                WHEN 10 * estimated_stock < 12 * demand_cost THEN 1 ELSE 0 END
               AS stockout_risk_level,
           ['정상', '공급 주의 - 계약금액이 수요 대비 80~120%',
            '공급 위험 - 계약금액이 수요 대비 80% 미만'][stockout_risk_level + 1] AS note
    FROM running)
"""


RISK = build_risk_cte()
