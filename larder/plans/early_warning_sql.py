"""DuckDB reference queries for the main job, with and without the load step."""

from larder.plans import forecasting_sql, intake_sql, risk_sql

RISK_AFTER_LOAD = f"""
WITH {risk_sql.LOADED_RISK}
SELECT school_id, category_id, log_date, supply_cost, demand_cost, stock_diff, estimated_stock,
       stockout_risk_level
FROM loaded_risk
"""

STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, count(*) AS row_count FROM ({query})"
    for measure, query in {
        "clean_meals": intake_sql.CLEANED_MEALS,
        "clean_contracts": intake_sql.CLEANED_CONTRACTS,
        "daily_ingredient_demand": forecasting_sql.DAILY_DEMAND,
        "demand_features": forecasting_sql.DEMAND_FEATURES,
        "predictions": forecasting_sql.DEMAND_FEATURES,
        "risk_labels": risk_sql.RISK_LABELS,
        "alert_listing": risk_sql.RANKED_ALERTS,
        "inventory_log": risk_sql.LOG_AFTER_UPSERT,
    }.items()
)
