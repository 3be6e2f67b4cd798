"""DuckDB reference queries that define the expected output of the supply jobs."""

from larder.plans.shared_sql import ACCEPTED_DELIVERIES

_MEAL_DAYS = """
meal_days AS (
    SELECT school_id, category_id, meal_date, strftime(meal_date, '%Y-%m') AS month,
           sum(actual_meal_cnt::DECIMAL(20,0) * cost_per_person) AS demand
    FROM meal_records JOIN ingredient_categories ON cost_per_person > 0 GROUP BY ALL)
"""

_INGREDIENT_DEMAND = """
needs AS (
    SELECT school_id, ingredient_id, category, meal_date,
           actual_meal_cnt::DECIMAL(20,0) * qty_per_meal AS need
    FROM meal_records JOIN menu_recipe USING (menu_type) JOIN schools USING (school_id)
    JOIN ingredients USING (ingredient_id)
    WHERE actual_meal_cnt > 0 AND qty_per_meal > 0)
"""

RUNOUT_DATES = f"""
WITH {_MEAL_DAYS},
balances AS (
    SELECT *, (SELECT coalesce(sum(contract_amount), 0) FROM supply_contracts c
               WHERE c.school_id = d.school_id AND c.category_id = d.category_id
                 AND delivery_start <= meal_date)
              - sum(demand) OVER (PARTITION BY school_id, category_id ORDER BY meal_date) AS balance
    FROM meal_days d)
SELECT school_id, category_id, month, min(meal_date) FILTER (WHERE balance < 0) AS runout_date,
       count(*) FILTER (WHERE balance < 0) AS short_days, count(*) AS meal_days,
       min(balance) AS lowest_balance
FROM balances GROUP BY ALL HAVING min(balance) < 0
"""

UNCOVERED_DAYS = f"""
WITH {_MEAL_DAYS},
checked AS (
    SELECT *, NOT EXISTS (FROM supply_contracts c
                          WHERE c.school_id = d.school_id AND c.category_id = d.category_id
                            AND meal_date BETWEEN delivery_start AND delivery_end) AS bare
    FROM meal_days d)
SELECT school_id, category_id, month, count(*) FILTER (WHERE bare) AS uncovered_days,
       count(*) AS meal_days, min(meal_date) FILTER (WHERE bare) AS first_uncovered,
       sum(demand) FILTER (WHERE bare) AS uncovered_demand
FROM checked GROUP BY ALL HAVING bool_or(bare)
"""

OVERLAPS = """
WITH periods AS (FROM supply_contracts WHERE delivery_start <= delivery_end)
SELECT a.contract_id, school_id, category_id, count(*) AS overlap_count,
       count(*) FILTER (WHERE a.supplier_id = b.supplier_id) AS same_supplier_count,
       sum(b.contract_amount) AS overlap_amount
FROM periods a JOIN periods b USING (school_id, category_id)
WHERE a.contract_id != b.contract_id
  AND a.delivery_start <= b.delivery_end AND b.delivery_start <= a.delivery_end
GROUP BY ALL
"""

FULFILMENT = f"""
WITH {ACCEPTED_DELIVERIES},
checked AS (
    SELECT school_id, supplier_id, category_id, total_price,
           EXISTS (FROM supply_contracts c
                   WHERE c.school_id = d.school_id AND c.supplier_id = d.supplier_id
                     AND c.category_id = k.category_id
                     AND delivery_date BETWEEN delivery_start AND delivery_end) AS covered
    FROM accepted d JOIN ingredients USING (ingredient_id)
    JOIN ingredient_categories k ON category = category_name)
SELECT school_id, supplier_id, category_id, coalesce(sum(contract_amount), 0) AS contracted,
       coalesce(sum(total_price) FILTER (WHERE covered), 0) AS delivered_on_contract,
       coalesce(sum(total_price) FILTER (WHERE NOT covered), 0) AS delivered_off_contract,
       if(contracted > 0, delivered_on_contract::DOUBLE / contracted::DOUBLE, NULL) AS fulfilment
FROM (FROM checked UNION ALL BY NAME FROM supply_contracts)
GROUP BY school_id, supplier_id, category_id
"""

MONTHLY_DELIVERY_TOTALS = f"""
WITH {ACCEPTED_DELIVERIES}
SELECT school_name, region, strftime(delivery_date, '%Y-%m') AS month,
       sum(total_price) AS total_amount, count(*) AS delivery_count
FROM accepted JOIN schools USING (school_id) GROUP BY school_id, school_name, region, month
"""

SUPPLIER_SCORECARD = f"""
WITH {ACCEPTED_DELIVERIES}
SELECT supplier_name, region, count(DISTINCT school_id) AS school_count,
       count(*) AS delivery_count, sum(total_price) AS total_revenue
FROM accepted JOIN food_suppliers USING (supplier_id) GROUP BY supplier_id, supplier_name, region
"""

# The job estimates approx_schools; this query computes the exact distinct count.
EXACT_SUPPLIER_REACH = f"""
WITH {ACCEPTED_DELIVERIES}
SELECT supplier_id, period, count(*) AS delivery_count, count(DISTINCT school_id) AS approx_schools
FROM (SELECT *, unnest([strftime(delivery_date, '%Y-%m'), 'all']) AS period FROM accepted)
GROUP BY ALL
"""

DUPLICATE_DELIVERIES = f"""
WITH {ACCEPTED_DELIVERIES}
SELECT delivery_id, first_value(delivery_id) OVER alike AS first_delivery_id,
       row_number() OVER alike - 1 AS copy_no, supplier_id,
       total_price::DECIMAL(12,2) AS total_price
FROM accepted
WINDOW alike AS (PARTITION BY school_id, ingredient_id, supplier_id, delivery_date, quantity,
                              unit_price ORDER BY delivery_id)
QUALIFY copy_no > 0
"""

INGREDIENT_STOCK_LEVELS = f"""
WITH {ACCEPTED_DELIVERIES}, {_INGREDIENT_DEMAND},
months AS (
    SELECT school_id, ingredient_id, last_day(coalesce(delivery_date, meal_date)) AS log_date,
           coalesce(sum(quantity), 0)::DECIMAL(38,4) AS delivered, coalesce(sum(need), 0) AS needed
    FROM (FROM accepted UNION ALL BY NAME FROM needs) GROUP BY ALL)
SELECT months.*,
       sum(delivered - needed) OVER (PARTITION BY school_id, ingredient_id ORDER BY log_date)
           AS stock_diff,
       greatest(stock_diff, 0) < min_stock AS below_minimum
FROM months JOIN ingredients USING (ingredient_id)
"""

RECIPE_COSTS = f"""
WITH {ACCEPTED_DELIVERIES}, {_INGREDIENT_DEMAND},
prices AS (
    SELECT school_id, ingredient_id, delivery_date AS meal_date,
           arg_max(unit_price, delivery_id) AS price
    FROM accepted GROUP BY ALL),
costs AS (
    SELECT category, strftime(needs.meal_date, '%Y-%m') AS month, count(*) AS need_rows,
           count(*) - count(price) AS unpriced_rows,
           round(coalesce(sum(need * price), 0), 2) AS cost
    FROM needs ASOF LEFT JOIN prices USING (school_id, ingredient_id, meal_date) GROUP BY ALL)
SELECT costs.*,
       cost::DOUBLE / (SELECT sum(actual_meal_cnt) FROM meal_records
                       WHERE actual_meal_cnt > 0 AND strftime(meal_date, '%Y-%m') = month)
           AS cost_per_person,
       k.cost_per_person AS assumed_cost
FROM costs LEFT JOIN ingredient_categories k ON category = category_name
"""
