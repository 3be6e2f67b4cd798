"""DuckDB reference queries for the standard reports."""

_STATUS = (
    "CASE stockout_risk_level WHEN 1 THEN '주의' WHEN 2 THEN '위험' ELSE '정상' END"
)

DEMAND_PER_MEAL = """
SELECT school_name, meal_date, menu_type, actual_meal_cnt, ingredient_name, category,
       round(actual_meal_cnt::DECIMAL(20,0) * qty_per_meal, 2)::DECIMAL(18,2) AS estimated_demand,
       unit
FROM meal_records JOIN schools USING (school_id) JOIN menu_recipe USING (menu_type)
JOIN ingredients USING (ingredient_id)
"""

SUPPLY_COVERAGE = """
WITH contracted AS (
    SELECT school_id, category_id, strftime(delivery_start, '%Y-%m') AS month,
           sum(contract_amount) AS supply
    FROM supply_contracts GROUP BY ALL),
both_sides AS (
    SELECT school_name, category_name, month, supply,
           cost_per_person * (SELECT coalesce(sum(actual_meal_cnt), 0) FROM meal_records m
                              WHERE m.school_id = c.school_id
                                AND strftime(meal_date, '%Y-%m') = c.month) AS demand
    FROM contracted c JOIN schools USING (school_id) JOIN ingredient_categories USING (category_id))
SELECT school_name, category_name, month, round(supply)::DECIMAL(38,0) AS supply_cost,
       round(demand)::DECIMAL(38,0) AS demand_cost,
       (sign(supply) * sign(demand) * ((200000 * abs(supply) + 100 * abs(demand))::HUGEINT
                                       // nullif(200 * abs(demand), 0)::HUGEINT))::DECIMAL(36,0)
           * 0.1 AS ratio_pct
FROM both_sides
"""

WASTE_AND_ATTENDANCE = """
SELECT region, school_type, menu_type, strftime(meal_date, '%Y-%m') AS month,
       count(*) AS meal_rows, sum(actual_meal_cnt)::BIGINT AS headcount,
       sum(waste_rate * actual_meal_cnt)::DOUBLE
           / sum(actual_meal_cnt) FILTER (WHERE waste_rate IS NOT NULL) AS waste_rate,
       sum(actual_meal_cnt) FILTER (WHERE student_cnt > 0)
           / sum(student_cnt) FILTER (WHERE student_cnt > 0) AS attendance
FROM meal_records JOIN schools USING (school_id) WHERE actual_meal_cnt > 0 GROUP BY ALL
"""

LOGGED_ALERTS = f"""
SELECT school_name, region, category_name, estimated_stock, predicted_demand,
       {_STATUS} AS risk_status, note, log_date
FROM inventory_log JOIN schools USING (school_id) JOIN ingredient_categories USING (category_id)
WHERE stockout_risk_level > 0
"""

LATEST_LEVEL_COUNTS = f"""
SELECT stockout_risk_level::INTEGER AS stockout_risk_level, {_STATUS} AS risk_status,
       count(*) AS entry_count, log_date
FROM (FROM inventory_log QUALIFY rank() OVER (ORDER BY log_date DESC) = 1) GROUP BY ALL
"""

ESCALATIONS = """
WITH moves AS (
    SELECT school_id, category_id, log_date, stockout_risk_level::INTEGER AS stockout_risk_level,
           lag(log_date) OVER series AS previous_date,
           (lag(stockout_risk_level) OVER series)::INTEGER AS previous_level,
           (estimated_stock - lag(estimated_stock) OVER series)::DECIMAL(38,2) AS stock_change
    FROM inventory_log
    WINDOW series AS (PARTITION BY school_id, category_id ORDER BY log_date, log_id))
SELECT *, (SELECT min(later.log_date) FROM inventory_log later
           WHERE later.school_id = m.school_id AND later.category_id = m.category_id
             AND later.log_date > m.log_date
             AND later.stockout_risk_level < m.stockout_risk_level) AS eased_date
FROM moves m WHERE stockout_risk_level > previous_level
"""

EXPOSED_SUPPLIERS = """
WITH running AS (
    SELECT c.*, count(DISTINCT supplier_id) OVER (PARTITION BY school_id, category_id) AS holders
    FROM supply_contracts c JOIN inventory_log USING (school_id, category_id)
    WHERE log_date = (SELECT max(log_date) FROM inventory_log) AND stockout_risk_level = 2
      AND log_date BETWEEN delivery_start AND delivery_end)
SELECT supplier_id, supplier_name, is_active::INTEGER AS is_active,
       count(DISTINCT (school_id, category_id)) AS cell_count,
       count(DISTINCT school_id) AS school_count,
       count(DISTINCT (school_id, category_id)) FILTER (WHERE holders = 1) AS sole_cells,
       sum(contract_amount) AS contract_amount
FROM running LEFT JOIN food_suppliers USING (supplier_id) GROUP BY ALL
"""

LATEST_ENTRIES_OF_DEFAULT_SCHOOL = """
SELECT school_id, category_id, log_date, estimated_stock, predicted_demand,
       stockout_risk_level::INTEGER AS stockout_risk_level
FROM inventory_log JOIN schools USING (school_id) WHERE school_name = '가온뜨락벌고등학교'
QUALIFY row_number() OVER (PARTITION BY school_id, category_id ORDER BY log_date DESC) = 1
"""
