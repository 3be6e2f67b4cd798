"""DuckDB reference queries for the streaming aggregations after processing all input."""

from larder.plans.shared_sql import ACCEPTED_DELIVERIES, RISK

RISK_LOG = f"""
WITH {RISK}
SELECT school_id, category_id, log_date, estimated_stock, demand_cost AS predicted_demand,
       stockout_risk_level
FROM risk
"""

SUPPLIER_DAILY_TOTALS = f"""
WITH {ACCEPTED_DELIVERIES},
timed AS (SELECT *, epoch_us(created_at) >= epoch_us(delivery_date + 8) AS late FROM accepted)
SELECT supplier_id, delivery_date, count(*) AS delivery_count, sum(total_price) AS total_amount,
       count(*) FILTER (WHERE late) AS late_count,
       coalesce(sum(total_price) FILTER (WHERE late), 0) AS late_amount
FROM timed GROUP BY ALL
"""
