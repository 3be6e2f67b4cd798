"""Reports on the inventory log. They use the stored risk levels and never recompute them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from larder.functions.labels import risk_status
from larder.functions.sql import exprs
from larder.operators.balance import BALANCE_KEY, SERIES
from larder.operators.keyed import last_per_key, join_skewed_lookup, semi_join_batch
from larder.operators.ranking import with_position
from larder.sources.scratch import materialize
from larder.vocabulary import AT_RISK, CAUTION

_RISK_LEVEL_EXPR = "int(stockout_risk_level) AS stockout_risk_level"


def filter_to_latest_date(log: DataFrame) -> DataFrame:
    """Return the entries for the latest date in the entire log."""
    return log.filter(col("log_date") == log.selectExpr("max(log_date)").scalar())


def get_alerts_with_names(
    log: DataFrame, schools: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return elevated-risk entries of known schools and categories, by descending level and date.

    Level and date have low cardinality, so the id tiebreaker spreads the sort across all tasks.
    """
    return (
        log.filter(f"stockout_risk_level >= {CAUTION}")
        .join(schools, "school_id")
        .join(categories, "category_id")
        .orderBy(desc("stockout_risk_level"), desc("log_date"), "log_id")
        .select(
            "school_name",
            "region",
            "category_name",
            "estimated_stock",
            "predicted_demand",
            risk_status("stockout_risk_level").alias("risk_status"),
            "note",
            "log_date",
        )
    )


def count_latest_levels(log: DataFrame) -> DataFrame:
    """Count the entries at each risk level on the latest date, highest level first."""
    counts = (
        filter_to_latest_date(log).groupBy(expr(_RISK_LEVEL_EXPR), "log_date").count()
    )
    return counts.select(
        "stockout_risk_level",
        risk_status("stockout_risk_level").alias("risk_status"),
        expr("count AS entry_count"),
        "log_date",
    ).orderBy(desc("stockout_risk_level"))


def find_escalations(log: DataFrame) -> DataFrame:
    """Return entries where the risk level increased, with the next date that has a lower level.

    Entries are ordered by date, then by id. The windows run over one aggregate row per series and
    date in descending date order. For each level present, a running minimum tracks the nearest
    later date below that level. Levels are single bytes, so there are at most 256 of them.
    """
    entries = log.selectExpr(
        "log_id",
        *BALANCE_KEY,
        "int(stockout_risk_level) AS level",
        "estimated_stock AS stock",
    )
    levels = [level for (level,) in entries.select("level").distinct().collect()] or [
        AT_RISK
    ]
    daily_summary = materialize(
        entries.groupBy(*BALANCE_KEY).agg(
            *exprs(
                "count(*) AS entries",
                "min(level) AS lowest",
                *(f"min_by({name}, log_id) AS {name}" for name in ("level", "stock")),
                *(
                    f"max_by({name}, log_id) AS last_{name}"
                    for name in ("level", "stock")
                ),
            )
        )
    )
    desc_window = "PARTITION BY school_id, category_id ORDER BY log_date DESC"
    over_later_dates = (
        f"OVER ({desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    next_below_sql = ", ".join(
        f"{n}, min(if(lowest < {n}, log_date, NULL)) {over_later_dates}" for n in levels
    )
    transitions = daily_summary.selectExpr(
        *BALANCE_KEY,
        "level",
        "stock",
        f"lead(log_date) OVER ({desc_window}) AS previous_date",
        f"lead(last_level) OVER ({desc_window}) AS previous_level",
        f"lead(last_stock) OVER ({desc_window}) AS previous_stock",
        f"map({next_below_sql}) AS next_below",
    )
    multi_entry_days = daily_summary.filter("entries > 1")
    if not multi_entry_days.isEmpty():
        intraday = _get_intraday_transitions(
            semi_join_batch(entries, multi_entry_days, BALANCE_KEY)
        )
        recovery_dates = transitions.select(*BALANCE_KEY, "next_below")
        transitions = transitions.unionByName(
            join_skewed_lookup(intraday, recovery_dates, BALANCE_KEY)
        )
    return transitions.filter("level > previous_level").selectExpr(
        *BALANCE_KEY,
        "level AS stockout_risk_level",
        "previous_date",
        "previous_level",
        "CAST(stock - previous_stock AS decimal(38,2)) AS stock_change",
        "next_below[level] AS eased_date",
    )


def _get_intraday_transitions(entries: DataFrame) -> DataFrame:
    """Pair each entry with the previous one for its series and date, using a distributed sort."""
    numbered = with_position(entries, *BALANCE_KEY, "log_id")
    previous = numbered.selectExpr(
        *BALANCE_KEY,
        "position + 1 AS position",
        "log_date AS previous_date",
        "level AS previous_level",
        "stock AS previous_stock",
    )
    return numbered.join(previous, [*BALANCE_KEY, "position"]).drop(
        "position", "log_id"
    )


def find_exposed_suppliers(
    log: DataFrame, contracts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return suppliers with active contracts in a series that is at risk on the latest log date."""
    at_risk = filter_to_latest_date(log).filter(f"stockout_risk_level = {AT_RISK}")
    supplier_amounts = (
        join_skewed_lookup(contracts, at_risk.select(*BALANCE_KEY).distinct(), SERIES)
        .filter("delivery_start <= log_date AND delivery_end >= log_date")
        .groupBy(*SERIES, "supplier_id")
        .agg(expr("sum(contract_amount) AS amount"))
    )
    supplier_counts = supplier_amounts.groupBy(*SERIES).agg(
        expr("count(amount) AS holders")
    )
    totals = (
        join_skewed_lookup(supplier_amounts, supplier_counts, SERIES)
        .groupBy("supplier_id")
        .agg(
            *exprs(
                "count(*) AS cell_count",
                "count(DISTINCT school_id) AS school_count",
                "count_if(holders = 1) AS sole_cells",
                "CAST(sum(amount) AS decimal(38,2)) AS contract_amount",
            )
        )
    )
    supplier_details = suppliers.selectExpr(
        "supplier_id", "supplier_name", "int(is_active) AS is_active"
    )
    return supplier_details.join(totals, "supplier_id", "right")


def get_latest_school_entries(
    school_name: str, schools: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the latest entry per category for the school whose name matches exactly."""
    school = schools.filter(col("school_name") == school_name)
    entries = log.join(school, "school_id", "left_semi").selectExpr(
        *BALANCE_KEY,
        "estimated_stock",
        "predicted_demand",
        _RISK_LEVEL_EXPR,
        "struct(log_date, log_id) AS recency",
    )
    return last_per_key(entries, SERIES, "recency").drop("recency")
