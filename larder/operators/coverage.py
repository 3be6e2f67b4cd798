"""Contract coverage of meal days and deliveries, and overlaps between contracts.

These operators use a sweep line instead of range joins. Each contract period becomes a start
event and an end event. Events are aggregated per day, and a running sum gives the active
contracts on any day, so the cost does not grow with the number of overlaps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.dates import format_month
from larder.functions.sql import exprs
from larder.operators.balance import SERIES, get_priced_categories
from larder.operators.keyed import (
    repartition_by_school,
    last_per_key,
    join_skewed_lookup,
)
from larder.operators.tally import union_by_name

_FULFILMENT_KEY = ("school_id", "supplier_id", "category_id")


def find_shortage_days(
    contracts: DataFrame, meals: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarize by month the meal days on which cumulative demand exceeds cumulative supply."""
    supply_events = contracts.selectExpr(
        *SERIES, "delivery_start AS day", "contract_amount AS change"
    )
    daily_balance = _build_meal_day_totals(supply_events, meals, categories).selectExpr(
        "*", "change_so_far - cost_per_person * diners_so_far AS balance"
    )
    return _aggregate_by_month(
        daily_balance,
        "min(day) FILTER (WHERE balance < 0) AS runout_date",
        "count_if(balance < 0) AS short_days",
        "count(*) AS meal_days",
        "CAST(min(balance) AS decimal(38,2)) AS lowest_balance",
    ).filter("short_days > 0")


def find_uncovered_days(
    contracts: DataFrame, meals: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarize by month the meal days on which a category has no active contract."""
    uncovered_filter = "FILTER (WHERE change_so_far = 0)"
    demand_expr = f"sum(diners) {uncovered_filter} * max(cost_per_person)"
    return _aggregate_by_month(
        _build_meal_day_totals(
            _build_contract_events(contracts, SERIES), meals, categories
        ),
        f"count(*) {uncovered_filter} AS uncovered_days",
        "count(*) AS meal_days",
        f"min(day) {uncovered_filter} AS first_uncovered",
        f"CAST({demand_expr} AS decimal(38,2)) AS uncovered_demand",
    ).filter("uncovered_days > 0")


def find_overlapping_contracts(contracts: DataFrame) -> DataFrame:
    """Find contracts that overlap others in their series, with totals for those other contracts.

    The overlaps of a period are the periods started by its end, minus those ended before its start.
    """
    endpoints = contracts.filter("delivery_start <= delivery_end").selectExpr(
        "contract_id",
        *_FULFILMENT_KEY,
        "contract_amount",
        "inline(array(struct(delivery_start AS day, false AS is_end),"
        " struct(delivery_end AS day, true AS is_end)))",
    )

    def compute_endpoint_totals(keys: Sequence[str], **measures: str) -> DataFrame:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY day, is_end ROWS UNBOUNDED PRECEDING"
        by_day = endpoints.groupBy(*keys, "day", "is_end")
        return by_day.agg(
            *(expr(f"{sql} AS {name}") for name, sql in measures.items())
        ).selectExpr(
            *keys,
            "day",
            "is_end",
            *(
                f"""if(is_end, sum(if(is_end, 0, {name})) OVER ({window}),
                       -sum(if(is_end, {name}, 0)) OVER ({window})) AS {name}"""
                for name in measures
            ),
        )

    series_totals = compute_endpoint_totals(
        SERIES, periods="count(*)", money="sum(contract_amount)"
    )
    supplier_totals = compute_endpoint_totals(_FULFILMENT_KEY, own_periods="count(*)")
    with_series_totals = join_skewed_lookup(
        endpoints, series_totals, [*SERIES, "day", "is_end"]
    )
    return (
        join_skewed_lookup(
            with_series_totals, supplier_totals, [*_FULFILMENT_KEY, "day", "is_end"]
        )
        .groupBy("contract_id", *SERIES)
        .agg(
            *exprs(
                "sum(periods) - 1 AS overlap_count",
                "sum(own_periods) - 1 AS same_supplier_count",
                "CAST(sum(money) - max(contract_amount) AS decimal(38,2)) AS overlap_amount",
            )
        )
        .filter("overlap_count > 0")
    )


def compute_fulfilment(
    contracts: DataFrame,
    deliveries: DataFrame,
    ingredients: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Compare contracted amounts with accepted deliveries inside and outside contract periods."""
    category_lookup = categories.selectExpr("category_name AS category", "category_id")
    category_ids = last_per_key(category_lookup, ["category"], "category_id")
    categorized = join_skewed_lookup(
        deliveries.join(ingredients, "ingredient_id"), category_ids, ["category"]
    )
    events = union_by_name(
        [
            contracts.selectExpr(
                *_FULFILMENT_KEY, "delivery_start AS day", "contract_amount"
            ),
            _build_contract_events(contracts, _FULFILMENT_KEY),
            categorized.selectExpr(
                *_FULFILMENT_KEY, "delivery_date AS day", "total_price"
            ),
        ]
    )
    window = f"PARTITION BY {', '.join(_FULFILMENT_KEY)} ORDER BY day ROWS UNBOUNDED PRECEDING"
    daily_totals = (
        events.groupBy(*_FULFILMENT_KEY, "day")
        .agg(
            *exprs(
                "sum(contract_amount) AS signed",
                "coalesce(sum(change), 0) AS change",
                "sum(total_price) AS delivered",
            )
        )
        .selectExpr("*", f"sum(change) OVER ({window}) > 0 AS is_covered")
    )

    def amount_expr(total: str, alias: str) -> str:
        return f"CAST(coalesce({total}, 0) AS decimal(38,2)) AS {alias}"

    totals = daily_totals.groupBy(*_FULFILMENT_KEY).agg(
        *exprs(
            amount_expr("sum(signed)", "contracted"),
            amount_expr(
                "sum(delivered) FILTER (WHERE is_covered)", "delivered_on_contract"
            ),
            amount_expr(
                "sum(delivered) FILTER (WHERE NOT is_covered)", "delivered_off_contract"
            ),
        )
    )
    ratio_expr = "double(delivered_on_contract) / double(contracted)"
    return totals.selectExpr(
        "*", f"if(contracted > 0, {ratio_expr}, NULL) AS fulfilment"
    )


def _build_contract_events(contracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a ``change`` of +1 on each contract's first ``day`` and -1 on the day after it ends."""
    return contracts.filter("delivery_start <= delivery_end").selectExpr(
        *keys,
        "inline(array(struct(delivery_start AS day, 1 AS change),"
        " struct(delivery_end + 1 AS day, -1 AS change)))",
    )


def _build_meal_day_totals(
    changes: DataFrame, meals: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute running totals of diners and changes per school, priced category and meal day.

    Rows are repartitioned by school before being expanded per category, with no shuffle afterwards.
    """
    headcounts = meals.selectExpr(
        "school_id", "meal_date AS day", "actual_meal_cnt AS diners"
    )
    by_day = union_by_name([changes, headcounts]).groupBy(*SERIES, "day")
    daily_totals = by_day.agg(*exprs("sum(change) AS change", "sum(diners) AS diners"))
    window = """PARTITION BY school_id, category_id ORDER BY day, diners NULLS FIRST
                ROWS UNBOUNDED PRECEDING"""
    return (
        get_priced_categories(categories)
        .spread(repartition_by_school(daily_totals))
        .selectExpr(
            "*",
            f"coalesce(sum(change) OVER ({window}), 0) AS change_so_far",
            f"sum(diners) OVER ({window}) AS diners_so_far",
        )
        .filter("diners IS NOT NULL")
    )


def _aggregate_by_month(daily_totals: DataFrame, *agg_exprs: str) -> DataFrame:
    monthly_totals = daily_totals.groupBy(*SERIES, expr("last_day(day) AS month")).agg(
        *exprs(*agg_exprs)
    )
    return monthly_totals.withColumn("month", format_month("month"))
