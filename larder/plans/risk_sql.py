"""DuckDB reference queries for the balance and risk jobs."""

from larder.plans.shared_sql import (
    CLEAN_CONTRACTS,
    CLEAN_MEALS,
    NEW_CONTRACTS,
    NEW_MEALS,
    RISK,
    SCHOOL_IDS,
    build_risk_cte,
)

# CTEs that build loaded_risk, which holds the risk rows after both exports are loaded.
LOADED_RISK = f"""
{CLEAN_MEALS}, {CLEAN_CONTRACTS}, {SCHOOL_IDS}, {NEW_MEALS}, {NEW_CONTRACTS},
all_meals AS (FROM meal_records UNION ALL BY NAME FROM new_meals),
all_contracts AS (FROM supply_contracts UNION ALL BY NAME FROM new_contracts),
{build_risk_cte("loaded_risk", "all_contracts", "all_meals")}
"""

MONTHLY_BALANCE = f"WITH {RISK} SELECT * EXCLUDE (stockout_risk_level, note) FROM risk"

RISK_LABELS = f"""
WITH {RISK}
SELECT school_id, category_id, log_date, supply_cost, demand_cost, stock_diff, estimated_stock,
       CASE WHEN demand_cost > 0 THEN estimated_stock::DOUBLE / demand_cost::DOUBLE
            ELSE 'infinity'::DOUBLE END AS demand_ratio,
       stockout_risk_level, note
FROM risk
"""

PRORATED_RISK_LABELS = f"""
WITH contract_days AS (
    SELECT *, unnest(generate_series(delivery_start, greatest(delivery_start, delivery_end),
                                     INTERVAL 1 DAY)) AS day
    FROM supply_contracts),
contract_months AS (
    SELECT contract_id, school_id, category_id, last_day(day) AS month_end,
           (contract_amount::DECIMAL(30,2) * 100)::HUGEINT AS cents, count(*) AS days
    FROM contract_days GROUP BY ALL),
shares AS (
    SELECT *, sum(days) OVER (PARTITION BY contract_id ORDER BY month_end) AS passed,
           sum(days) OVER (PARTITION BY contract_id) AS total
    FROM contract_months),
dues AS (
    SELECT *, sign(cents) * ((2 * abs(cents) * passed + total) // (2 * total)) AS due FROM shares),
instalments AS (
    SELECT school_id, category_id, month_end AS delivery_start,
           (due - lag(due, 1, 0) OVER (PARTITION BY contract_id ORDER BY month_end))::DECIMAL(30,0)
               * 0.01 AS contract_amount
    FROM dues),
{build_risk_cte(contracts="instalments")}
SELECT school_id, category_id, log_date, supply_cost, demand_cost, stock_diff, stockout_risk_level
FROM risk WHERE log_date <= (SELECT last_day(max(meal_date)) FROM meal_records)
"""

LEVEL_COUNTS = f"""
WITH {RISK}
SELECT stockout_risk_level, count(log_date) AS row_count,
       count(*) FILTER (WHERE stock_diff < 0) AS shortage_rows
FROM unnest([0, 1, 2]) levels(stockout_risk_level) LEFT JOIN risk USING (stockout_risk_level)
GROUP BY ALL
"""

RANKED_ALERTS = f"""
WITH {RISK}
SELECT row_number() OVER (ORDER BY stockout_risk_level DESC, log_date, stock_diff, school_id,
                                   category_id) AS position,
       school_id, category_id, school_name, category_name, log_date, supply_cost, demand_cost,
       stock_diff, stockout_risk_level, note
FROM risk LEFT JOIN schools USING (school_id) LEFT JOIN ingredient_categories USING (category_id)
WHERE stockout_risk_level > 0
"""

REPLENISHMENT_PLAN = f"""
WITH {RISK},
latest AS (FROM risk WHERE log_date = (SELECT last_day(max(meal_date)) FROM meal_records))
SELECT school_id, category_id, log_date, stockout_risk_level, demand_cost, stock_diff,
       ceil(120 * demand_cost) * 0.01 - stock_diff AS top_up,
       (SELECT supplier_id FROM supply_contracts c
        WHERE c.school_id = l.school_id AND c.category_id = l.category_id
        ORDER BY delivery_start DESC, contract_id DESC LIMIT 1) AS last_supplier_id
FROM latest l WHERE stockout_risk_level > 0
"""

WORST_LEVELS = f"""
WITH {RISK},
named AS (
    SELECT school_name, category_name, stockout_risk_level
    FROM risk JOIN schools USING (school_id) JOIN ingredient_categories USING (category_id)),
cells AS (
    SELECT school_name, unnest((SELECT list(DISTINCT category_name) FROM named)) AS category_name
    FROM (SELECT DISTINCT school_name FROM named))
SELECT school_name, category_name, coalesce(max(stockout_risk_level), 0) AS max_level
FROM cells LEFT JOIN named USING (school_name, category_name) GROUP BY ALL
"""

TOP_CATEGORY_BALANCE = f"""
WITH {RISK},
ranked AS (
    SELECT category_id, category_name,
           row_number() OVER (ORDER BY sum(supply_cost) DESC, category_name)::INTEGER
               AS category_rank
    FROM risk JOIN ingredient_categories USING (category_id) GROUP BY category_id, category_name)
SELECT category_name, category_rank, school_id, log_date,
       strftime(log_date, '%y-%m') AS month_label, supply_cost, demand_cost,
       supply_cost < demand_cost AS is_short
FROM risk JOIN ranked USING (category_id) WHERE category_rank <= 4
"""

TOP_CATEGORY_MONTHLY_TOTALS = f"""
SELECT category_name, category_rank, log_date, month_label, sum(supply_cost) AS supply_cost,
       sum(demand_cost) AS demand_cost, count(DISTINCT school_id) AS school_count,
       count(DISTINCT school_id) FILTER (WHERE is_short) AS short_schools
FROM ({TOP_CATEGORY_BALANCE}) GROUP BY ALL
"""

SHORTAGE_EPISODES = f"""
WITH {RISK},
short AS (
    SELECT *, (SELECT min(later.log_date) FROM risk later
               WHERE later.school_id = r.school_id AND later.category_id = r.category_id
                 AND later.log_date > r.log_date AND later.stock_diff >= 0) AS recovered_date
    FROM risk r WHERE stock_diff < 0)
SELECT school_id, category_id, min(log_date) AS first_date, max(log_date) AS last_date,
       count(*) AS month_count, max(-stock_diff) AS deepest_deficit,
       first(log_date ORDER BY stock_diff, log_date) AS deepest_date, recovered_date
FROM short GROUP BY ALL
"""

CARRY_OVER_STOCK = f"""
WITH RECURSIVE {RISK},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY school_id, category_id ORDER BY log_date) AS n
    FROM risk),
openings AS (
    SELECT school_id, category_id, n, 0::DECIMAL(38,2) AS opening_stock FROM numbered WHERE n = 1
    UNION ALL
    SELECT school_id, category_id, n + 1, greatest(opening_stock + supply_cost - demand_cost, 0)
    FROM openings JOIN numbered USING (school_id, category_id, n))
SELECT school_id, category_id, log_date, opening_stock, supply_cost, demand_cost,
       greatest(opening_stock + supply_cost - demand_cost, 0) AS closing_stock,
       greatest(demand_cost - opening_stock - supply_cost, 0) AS unmet_demand
FROM openings JOIN numbered USING (school_id, category_id, n)
"""

REGIONAL_TOTALS = f"WITH {RISK}" + " UNION ALL ".join(
    f"""
SELECT log_date, '{scope}' AS scope, {region} AS region, {school_type} AS school_type,
       sum(supply_cost) AS supply_cost, sum(demand_cost) AS demand_cost,
       count(*) FILTER (WHERE stockout_risk_level = 1) AS caution_rows,
       count(*) FILTER (WHERE stockout_risk_level = 2) AS risk_rows,
       count(DISTINCT school_id) AS school_count,
       count(DISTINCT school_id) FILTER (WHERE stockout_risk_level = 2) AS schools_at_risk
FROM risk JOIN schools USING (school_id) GROUP BY 1, 2, 3, 4"""
    for scope, region, school_type in (
        ("type", "region", "school_type"),
        ("region", "region", "NULL"),
        ("all", "NULL", "NULL"),
    )
)

THRESHOLD_SWEEP = f"WITH {RISK}" + " UNION ALL ".join(f"""
SELECT {warning} AS warning_ratio, {safe} AS safe_ratio,
       count(*) FILTER (WHERE estimated_stock < {warning} * demand_cost) AS risk_rows,
       count(*) FILTER (WHERE estimated_stock >= {warning} * demand_cost
                          AND estimated_stock < {safe} * demand_cost) AS caution_rows,
       count(*) FILTER (WHERE estimated_stock >= {safe} * demand_cost) AS normal_rows,
       count(DISTINCT school_id) FILTER (WHERE estimated_stock < {warning} * demand_cost)
           AS schools_at_risk
FROM risk""" for warning in ("0.6", "0.8", "1.0") for safe in ("1.0", "1.2", "1.5"))

# Inserted entries get arbitrary IDs, so this query returns a null log_id for them.
LOG_AFTER_UPSERT = f"""
WITH {RISK}
SELECT log_id, school_id, category_id, log_date, r.estimated_stock,
       demand_cost AS predicted_demand, r.stockout_risk_level, r.note,
       if(log_id IS NULL, 'inserted', 'updated') AS action
FROM risk r LEFT JOIN inventory_log USING (school_id, category_id, log_date)
UNION ALL
SELECT * EXCLUDE (created_at), 'kept'
FROM inventory_log ANTI JOIN risk USING (school_id, category_id, log_date)
"""

RISK_CHANGES = f"""
WITH {RISK}, {LOADED_RISK}
SELECT school_id, category_id, log_date,
       if(o.stock_diff IS NULL, 'added', 'restated') AS change_kind,
       o.estimated_stock AS old_stock, o.demand_cost AS old_demand,
       o.stockout_risk_level AS old_level,
       n.estimated_stock AS new_stock, n.demand_cost AS new_demand,
       n.stockout_risk_level AS new_level
FROM loaded_risk n LEFT JOIN risk o USING (school_id, category_id, log_date)
WHERE old_stock IS NULL OR old_stock != new_stock OR old_demand != new_demand
   OR old_level != new_level
"""
