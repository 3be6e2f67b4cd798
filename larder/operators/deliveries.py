"""Validate submitted deliveries and build reports on the accepted ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode, expr, lit

from larder.functions.dates import format_month
from larder.functions.sql import exprs, first_matching_label
from larder.operators.feed_quality import SKETCH_BITS
from larder.operators.keyed import join_skewed_lookup
from larder.operators.ranking import with_position

ACCEPTED = "accepted"

# User-submitted columns. Deliveries that match on all of them are duplicates.
_BUSINESS_COLUMNS = (
    "school_id",
    "ingredient_id",
    "supplier_id",
    "delivery_date",
    "quantity",
    "unit_price",
)

# The total is null if it overflows the column's decimal type.
_TOTAL_PRICE = "try_cast(quantity * unit_price AS decimal(12,2))"

_VALUE_DEFECT_RULES = {
    "missing_value": " OR ".join(f"{column} IS NULL" for column in _BUSINESS_COLUMNS),
    "not_positive": "quantity <= 0 OR unit_price <= 0",
    "too_large": f"double(quantity) * double(unit_price) > 9e9 AND {_TOTAL_PRICE} IS NULL",
}


class MasterTables(NamedTuple):
    """The tables referenced by a delivery's foreign keys, each keyed by ``<field>_id``."""

    school: DataFrame
    ingredient: DataFrame
    supplier: DataFrame


def with_status(deliveries: DataFrame, masters: MasterTables) -> DataFrame:
    """Add a validation ``status`` to each delivery, and a ``total_price`` if it is accepted."""
    defect_rules = dict(_VALUE_DEFECT_RULES)
    for name, master in masters._asdict().items():
        master_ids = master.selectExpr(f"{name}_id", f"true AS has_{name}")
        deliveries = deliveries.join(master_ids, f"{name}_id", "left")
        defect_rules[f"unknown_{name}"] = f"has_{name} IS NULL"
    return deliveries.withColumn(
        "status", first_matching_label(defect_rules, ACCEPTED)
    ).selectExpr(
        "delivery_id",
        *_BUSINESS_COLUMNS,
        f"if(status = '{ACCEPTED}', {_TOTAL_PRICE}, NULL) AS total_price",
        "created_at",
        "status",
    )


def filter_accepted(deliveries: DataFrame, masters: MasterTables) -> DataFrame:
    """Return the deliveries that ``with_status`` accepts, using filters that can be pushed down."""
    valid = deliveries.filter(
        " AND ".join(f"NOT ({predicate})" for predicate in _VALUE_DEFECT_RULES.values())
    )
    for name, master in masters._asdict().items():
        valid = valid.join(master, f"{name}_id", "left_semi")
    return valid.selectExpr(
        "delivery_id",
        *_BUSINESS_COLUMNS,
        f"{_TOTAL_PRICE} AS total_price",
        "created_at",
    )


def aggregate_monthly_totals(deliveries: DataFrame, schools: DataFrame) -> DataFrame:
    """Sum and count accepted deliveries per school and month; sort by month, then largest total."""
    by_month = deliveries.groupBy(
        "school_id", expr("last_day(delivery_date) AS month_end")
    )
    totals = by_month.agg(
        expr("CAST(sum(total_price) AS decimal(38,2)) AS total_amount"),
        expr("count(*) AS delivery_count"),
    )
    month = format_month("month_end").alias("month")
    return (
        totals.join(schools, "school_id")
        .select("school_name", "region", month, "total_amount", "delivery_count")
        .orderBy("month", desc("total_amount"), "school_name")
    )


def build_supplier_scorecard(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Summarize each supplier's schools, accepted deliveries and revenue, highest revenue first."""
    totals = deliveries.groupBy("supplier_id").agg(
        *exprs(
            "count(DISTINCT school_id) AS school_count",
            "count(*) AS delivery_count",
            "CAST(sum(total_price) AS decimal(38,2)) AS total_revenue",
        )
    )
    return (
        totals.join(suppliers, "supplier_id")
        .selectExpr(
            "supplier_name", "region", "school_count", "delivery_count", "total_revenue"
        )
        .orderBy(desc("total_revenue"), "supplier_name")
    )


def estimate_schools_per_supplier(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct schools per supplier and month, merging HLL sketches for period 'all'."""
    monthly_sketches = deliveries.groupBy(
        "supplier_id", expr("last_day(delivery_date) AS month_end")
    ).agg(
        *exprs(
            "count(*) AS deliveries",
            f"hll_sketch_agg(school_id, {SKETCH_BITS}) AS schools",
        )
    )
    period = explode(array(format_month("month_end"), lit("all")))
    period_sketches = monthly_sketches.withColumn("period", period)
    return period_sketches.groupBy("supplier_id", "period").agg(
        *exprs(
            "sum(deliveries) AS delivery_count",
            "hll_sketch_estimate(hll_union_agg(schools)) AS approx_schools",
        )
    )


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find accepted deliveries that duplicate an earlier one, numbered within each group.

    A duplicate group can be arbitrarily large, so a window function is avoided. Duplicates get a
    global position from a distributed sort, and each group's first position is subtracted.
    """
    originals = (
        deliveries.groupBy(*_BUSINESS_COLUMNS)
        .agg(*exprs("min(delivery_id) AS first_delivery_id", "count(*) AS entries"))
        .filter("entries > 1")
    )
    duplicates = (
        join_skewed_lookup(deliveries, originals, _BUSINESS_COLUMNS)
        .filter("delivery_id > first_delivery_id")
        .selectExpr("delivery_id", "first_delivery_id", "supplier_id", "total_price")
    )
    ordered = with_position(duplicates, "first_delivery_id", "delivery_id")
    group_offsets = ordered.groupBy("first_delivery_id").agg(
        expr("min(position) AS start")
    )
    return join_skewed_lookup(ordered, group_offsets, ["first_delivery_id"]).selectExpr(
        "delivery_id",
        "first_delivery_id",
        "position - start + 1 AS copy_no",
        "supplier_id",
        "total_price",
    )


def aggregate_by_supplier_day(
    deliveries: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Sum and count accepted deliveries per supplier and day, with subtotals for late entries."""
    # Days since the epoch give the UTC entry date regardless of the session time zone.
    entry_day = "floor(unix_seconds(created_at) / 86400)"
    is_late = f"{entry_day} - unix_date(delivery_date) > {late_after_days}"
    return deliveries.groupBy("supplier_id", "delivery_date").agg(
        *exprs(
            "count(*) AS delivery_count",
            "sum(total_price) AS total_amount",
            f"count_if({is_late}) AS late_count",
            f"sum(if({is_late}, total_price, 0)) AS late_amount",
        )
    )
