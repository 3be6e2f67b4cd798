"""Supply and demand balance and stockout risk per school, food category and month.

Actual consumption is not recorded, so demand is estimated as the headcount times the category's
cost per person. Monetary amounts use decimal types throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.errors import NotEnoughDataError
from larder.functions.labels import demand_ratio, risk_level, risk_note
from larder.functions.sql import exprs
from larder.operators.catalog import LookupTable
from larder.operators.keyed import repartition_by_school, semi_join_batch
from larder.operators.tally import union_by_name
from larder.settings import RiskThresholds

SERIES = ("school_id", "category_id")
BALANCE_KEY = (*SERIES, "log_date")

SERIES_WINDOW = "PARTITION BY school_id, category_id ORDER BY log_date"
CUMULATIVE_WINDOW = f"{SERIES_WINDOW} ROWS UNBOUNDED PRECEDING"


def get_priced_categories(categories: DataFrame) -> LookupTable:
    """Return the categories with a positive cost per person, for which demand can be estimated."""
    return LookupTable(
        categories.filter("cost_per_person > 0").select(
            "category_id", "cost_per_person"
        )
    )


def aggregate_monthly_supply(contracts: DataFrame) -> DataFrame:
    """Sum ``supply_cost`` per series and month, allocating each contract to its start month."""
    by_month = contracts.groupBy(*SERIES, expr("last_day(delivery_start) AS log_date"))
    return by_month.agg(expr("sum(contract_amount) AS supply_cost"))


def prorate_monthly_supply(contracts: DataFrame, meals: DataFrame) -> DataFrame:
    """Sum ``supply_cost`` per series and month, prorating each contract over its delivery days.

    Each month gets the difference between rounded cumulative amounts, so nothing is lost to
    rounding. Months after the last meal are never generated, regardless of the contract end date.
    """
    horizon = meals.selectExpr("last_day(max(meal_date))").scalar()
    periods = contracts.select(
        *SERIES,
        "contract_amount",
        "delivery_start",
        expr("greatest(delivery_start, delivery_end) AS last_delivery"),
        horizon.alias("horizon"),
    ).filter("delivery_start <= horizon")
    contract_months = periods.selectExpr(
        "*",
        "datediff(last_delivery, delivery_start) + 1 AS days",
        """explode(sequence(trunc(delivery_start, 'month'), least(last_delivery, horizon),
                            INTERVAL 1 MONTH)) AS month_start""",
    )

    def accrued_amount_expr(days_elapsed: str) -> str:
        return f"round(contract_amount * {days_elapsed} / days, 2)"

    opening = accrued_amount_expr("greatest(datediff(month_start, delivery_start), 0)")
    closing = accrued_amount_expr(
        "least(datediff(last_day(month_start), delivery_start) + 1, days)"
    )
    by_month = contract_months.groupBy(
        *SERIES, expr("last_day(month_start) AS log_date")
    )
    return by_month.agg(
        expr(f"sum(CAST({closing} - {opening} AS decimal(15,2))) AS supply_cost")
    )


def aggregate_monthly_headcount(meals: DataFrame) -> DataFrame:
    """Sum the headcount per school and month across all menus."""
    by_month = meals.groupBy("school_id", expr("last_day(meal_date) AS log_date"))
    return by_month.agg(expr("sum(actual_meal_cnt) AS actual_meal_cnt"))


def aggregate_monthly_sums(contracts: DataFrame, meals: DataFrame) -> DataFrame:
    """Union monthly supply with monthly headcounts. Headcount rows have a null category."""
    return union_by_name(
        [aggregate_monthly_supply(contracts), aggregate_monthly_headcount(meals)]
    )


def compute_running_balance(
    monthly_sums: DataFrame, categories: LookupTable
) -> DataFrame:
    """Compute the cumulative stock for each series and month that has supply or demand.

    ``monthly_sums`` has the output schema of ``aggregate_monthly_sums`` and may contain several
    partial sums per month. It is repartitioned by school before headcounts are expanded per
    category, so one shuffle serves the aggregation, the running sums and any later school rollup.
    """
    if categories.is_empty:
        raise NotEnoughDataError("no ingredient category has a cost per person above 0")
    monthly_costs = (
        categories.spread(repartition_by_school(monthly_sums))
        .groupBy(*BALANCE_KEY)
        .agg(
            *exprs(
                "sum(actual_meal_cnt) AS actual_meal_cnt",
                "CAST(coalesce(sum(supply_cost), 0) AS decimal(38,2)) AS supply_cost",
                """CAST(coalesce(sum(actual_meal_cnt) * max(cost_per_person), 0) AS decimal(38,2))
                   AS demand_cost""",
            )
        )
    )
    return monthly_costs.selectExpr(
        "*",
        f"sum(supply_cost) OVER ({CUMULATIVE_WINDOW}) AS cum_supply",
        f"sum(demand_cost) OVER ({CUMULATIVE_WINDOW}) AS cum_demand",
    ).selectExpr(
        "*",
        "cum_supply - cum_demand AS stock_diff",
        "greatest(cum_supply - cum_demand, 0) AS estimated_stock",
    )


def compute_stock_balance(
    contracts: DataFrame, meals: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the running balance from stored contracts and meals."""
    return compute_running_balance(
        aggregate_monthly_sums(contracts, meals), get_priced_categories(categories)
    )


def compute_supply_by_category(
    contracts: DataFrame, meals: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return unaggregated supply costs for exactly the categories that appear in the balance."""
    supply = contracts.selectExpr("category_id", "contract_amount AS supply_cost")
    if meals.isEmpty():
        return supply
    return supply.union(
        categories.filter("cost_per_person > 0").selectExpr("category_id", "0")
    )


def with_risk_level(
    balance: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Assign each balance row a stockout risk level based on month-end stock relative to demand."""
    risk = balance.select(
        *BALANCE_KEY,
        "supply_cost",
        "demand_cost",
        "stock_diff",
        "estimated_stock",
        demand_ratio("estimated_stock", "demand_cost").alias("demand_ratio"),
        risk_level("estimated_stock", "demand_cost", thresholds).alias(
            "stockout_risk_level"
        ),
    )
    return risk.withColumn("note", risk_note("stockout_risk_level", thresholds))


def to_inventory_log(risk: DataFrame) -> DataFrame:
    """Map risk rows to the inventory log. ``predicted_demand`` is a cost, not a model forecast."""
    return risk.selectExpr(
        *BALANCE_KEY,
        "estimated_stock",
        "demand_cost AS predicted_demand",
        "stockout_risk_level",
        "note",
    )


def compute_risk_changes(
    contracts: DataFrame,
    meals: DataFrame,
    categories: DataFrame,
    added_sums: DataFrame,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return the risk rows that ``added_sums`` creates, or whose stock, demand or level it changes.

    Balances are recomputed only for the schools in the added monthly sums.
    """
    affected_schools = added_sums.select("school_id").distinct()
    contracts, meals = (
        semi_join_batch(df, affected_schools, ["school_id"])
        for df in (contracts, meals)
    )
    existing_sums = aggregate_monthly_sums(contracts, meals)
    priced_categories = get_priced_categories(categories)

    def compute_snapshot(
        monthly_sums: DataFrame, prefix: str, *extra_exprs: str
    ) -> DataFrame:
        return with_risk_level(
            compute_running_balance(monthly_sums, priced_categories), thresholds
        ).selectExpr(
            *BALANCE_KEY,
            f"estimated_stock AS {prefix}_stock",
            f"demand_cost AS {prefix}_demand",
            f"stockout_risk_level AS {prefix}_level",
            *extra_exprs,
        )

    new_snapshot = compute_snapshot(
        union_by_name([existing_sums, added_sums]), "new", "note"
    )
    joined = compute_snapshot(existing_sums, "old").join(
        new_snapshot, list(BALANCE_KEY), "right"
    )
    unchanged = "old_stock <=> new_stock AND old_demand <=> new_demand AND old_level <=> new_level"
    return joined.filter(f"NOT ({unchanged})").selectExpr(
        *BALANCE_KEY,
        "if(old_level IS NULL, 'added', 'restated') AS change_kind",
        f"* EXCEPT ({', '.join(BALANCE_KEY)})",
    )


def write_off_shortfalls(balance: DataFrame) -> DataFrame:
    """Recompute stock with each month's unmet demand written off instead of carried forward.

    No iteration is needed: the cumulative write-off equals the running maximum deficit.
    """
    with_write_offs = balance.selectExpr(
        "*", f"-least(min(stock_diff) OVER ({CUMULATIVE_WINDOW}), 0) AS written_off"
    )
    return with_write_offs.selectExpr(
        *BALANCE_KEY,
        f"lag(stock_diff + written_off, 1, 0) OVER ({SERIES_WINDOW}) AS opening_stock",
        "supply_cost",
        "demand_cost",
        "stock_diff + written_off AS closing_stock",
        f"written_off - lag(written_off, 1, 0) OVER ({SERIES_WINDOW}) AS unmet_demand",
    )


def find_shortage_runs(balance: DataFrame) -> DataFrame:
    """Return one row per run of consecutive balance rows in deficit.

    Uses gaps and islands: the running count of non-deficit rows serves as the run ID.
    """
    with_run_ids = balance.selectExpr(
        *BALANCE_KEY,
        "stock_diff",
        f"count_if(stock_diff >= 0) OVER ({CUMULATIVE_WINDOW}) AS run",
        f"lead(log_date) OVER ({SERIES_WINDOW}) AS next_date",
    )
    runs = with_run_ids.filter("stock_diff < 0").groupBy(*SERIES, "run")
    return runs.agg(
        *exprs(
            "min(log_date) AS first_date",
            "max(log_date) AS last_date",
            "count(*) AS month_count",
            "-min(stock_diff) AS deepest_deficit",
            "min(struct(stock_diff, log_date)).log_date AS deepest_date",
            "max_by(next_date, log_date) AS recovered_date",
        )
    ).drop("run")
