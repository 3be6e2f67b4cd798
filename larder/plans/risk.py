"""Jobs that compare contracted supply with estimated demand and classify stockout risk."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.operators import balance, loading, risk_model, risk_reports
from larder.operators.keyed import merge_by_key
from larder.operators.tally import union_by_name
from larder.plans import steps
from larder.schemas import (
    CATEGORIES,
    CONTRACT_FEED,
    CONTRACTS,
    INVENTORY_LOG,
    MEAL_FEED,
    MEAL_RECORDS,
    SCHOOLS,
)
from larder.session import run_concurrently
from larder.settings import ForecastSettings, RiskThresholds
from larder.sources.reports import Reports
from larder.sources.scratch import materialize
from larder.sources.store import APPEND, UPSERT, StagedWrite, Store


def monthly_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute supply, demand and the running stock balance per school, category and month.

    Supply is contracted in bulk while meals are served daily, so cumulative totals are needed
    to determine whether a school has enough stock.
    """
    return steps.compute_balance_from_store(Store(spark, data_dir, work_dir))


def risk_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Label each school, category and month normal, caution or at risk by stock-to-demand ratio."""
    return steps.compute_risk_from_store(Store(spark, data_dir, work_dir), thresholds)


def prorated_risk_labels(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Classify risk with contracts prorated by delivery day, through the latest meal's month."""
    store = Store(spark, data_dir, work_dir)
    contracts, meals, categories = store.read_all(CONTRACTS, MEAL_RECORDS, CATEGORIES)
    monthly_totals_df = union_by_name(
        [
            balance.prorate_monthly_supply(contracts, meals),
            balance.aggregate_monthly_headcount(meals),
        ]
    )
    balance_df = balance.compute_running_balance(
        monthly_totals_df, balance.get_priced_categories(categories)
    )
    return risk_reports.figures(balance.with_risk_level(balance_df, thresholds))


def risk_level_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Count total rows and rows with a negative stock balance at each risk level."""
    return risk_reports.level_counts(risk_labels(spark, data_dir, work_dir, thresholds))


def alert_listing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Write all caution and at-risk months to CSV, ranked with the most urgent first."""
    store = Store(spark, data_dir, work_dir)
    risk_df = steps.compute_risk_from_store(store, thresholds)
    alerts_df = risk_reports.ranked_alerts(
        risk_df, *store.read_all(SCHOOLS, CATEGORIES)
    )
    Reports(store, "alert_listing").csv("alerts", alerts_df)
    return alerts_df


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
    as_of: date | None = None,
) -> DataFrame:
    """Return the contract amount needed to clear each current alert, with the latest supplier.

    The current month is taken from ``as_of``, which defaults to the latest stored meal date.
    Schools that served no meals that month, such as closed schools, need no replenishment.
    """
    store = Store(spark, data_dir, work_dir)
    risk_df = steps.compute_risk_from_store(store, thresholds)
    as_of = as_of or store.read(MEAL_RECORDS).selectExpr("max(meal_date)").first()[0]
    return risk_reports.top_ups(risk_df, store.read(CONTRACTS), as_of, thresholds)


def risk_heatmap(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Write the maximum risk level per school and category to CSV as a matrix."""
    store = Store(spark, data_dir, work_dir)
    risk_df = steps.compute_risk_from_store(store, thresholds)
    matrix = risk_reports.RiskMatrix(risk_df, *store.read_all(SCHOOLS, CATEGORIES))
    Reports(store, "risk_heatmap").csv("risk_heatmap", matrix.wide())
    return matrix.cells()


def top_category_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, top_n: int = 4
) -> DataFrame:
    """Return monthly supply and demand per school for the ``top_n`` categories by total supply."""
    store = Store(spark, data_dir, work_dir)
    contracts, meals, categories = store.read_all(CONTRACTS, MEAL_RECORDS, CATEGORIES)
    balance_df = balance.compute_stock_balance(contracts, meals, categories)
    supply_df = balance.compute_supply_by_category(contracts, meals, categories)
    return risk_reports.top_categories(balance_df, categories, top_n, supply_df)


def top_category_monthly_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, top_n: int = 4
) -> DataFrame:
    """Aggregate monthly supply and demand across all schools for the top categories."""
    return risk_reports.sum_over_schools(
        top_category_balance(spark, data_dir, work_dir, top_n)
    )


def shortage_episodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each run of consecutive deficit months, with its maximum deficit and end date."""
    return balance.find_shortage_runs(monthly_balance(spark, data_dir, work_dir))


def carry_over_stock(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute monthly stock carryover.

    Unmet demand is written off because missed meals are not served later.
    """
    return balance.write_off_shortfalls(monthly_balance(spark, data_dir, work_dir))


def regional_risk_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Roll up monthly supply, demand and risk by region and school type, by region, and overall."""
    store = Store(spark, data_dir, work_dir)
    return risk_reports.regional_totals(
        steps.compute_risk_from_store(store, thresholds), store.read(SCHOOLS)
    )


def risk_threshold_sweep(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count alerts for nine combinations of the warning and safe thresholds."""
    return risk_reports.threshold_sweep(monthly_balance(spark, data_dir, work_dir))


def approx_demand_ratio_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate stock-to-demand ratio quantiles per category to help tune the thresholds."""
    return risk_reports.ratio_quantiles(risk_labels(spark, data_dir, work_dir))


def next_month_risk_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train on earlier months and predict the next month's risk level for the holdout period."""
    risk_df = risk_labels(spark, data_dir, work_dir, thresholds)
    return risk_model.predict_next_level(risk_df, settings)


def upsert_inventory_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Upsert the current risk rows into the inventory log by school, category and date."""
    store = Store(spark, data_dir, work_dir)
    return steps.upsert_risk_rows(
        store, materialize(steps.compute_risk_from_store(store, thresholds))
    ).selectExpr(
        "* EXCEPT (stockout_risk_level, note, created_at, action)",
        "int(stockout_risk_level) AS stockout_risk_level",
        "note",
        "action",
    )


def incremental_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Load both exports and upsert only the log entries that the new rows add or change.

    Balances are recomputed only for schools with new rows. The new rows are committed last, so
    a rerun after a failure still detects them as new and applies their changes to the log.
    """
    store = Store(spark, data_dir, work_dir)
    categories = store.read(CATEGORIES)
    contracts, meals, inventory_log = (
        steps.read_target_table(store, table)
        for table in (CONTRACTS, MEAL_RECORDS, INVENTORY_LOG)
    )
    staged_contracts, staged_meals = run_concurrently(
        spark,
        partial(_stage_contracts, store, contracts),
        partial(_stage_meals, store, meals),
    )
    monthly_deltas_df = materialize(
        balance.aggregate_monthly_sums(staged_contracts.rows, staged_meals.rows)
    )
    changes_df = materialize(
        balance.compute_risk_changes(
            contracts, meals, categories, monthly_deltas_df, thresholds
        )
    )
    updates_df = changes_df.selectExpr(
        *balance.BALANCE_KEY,
        "new_stock AS estimated_stock",
        "new_demand AS predicted_demand",
        "new_level AS stockout_risk_level",
        "note",
    )
    merged_df = merge_by_key(
        updates_df, inventory_log, INVENTORY_LOG, keep_untouched=False
    )
    store.publish(store.stage(INVENTORY_LOG, merged_df, UPSERT, steps.UPSERT_COUNTS))
    store.publish(staged_meals)
    store.publish(staged_contracts)
    return changes_df.drop("note")


def _stage_meals(store: Store, stored: DataFrame) -> StagedWrite:
    meals = steps.prepare_meals(store, store.read(MEAL_FEED))
    return store.stage(
        MEAL_RECORDS, loading.find_new_meal_records(meals, stored), APPEND
    )


def _stage_contracts(store: Store, stored: DataFrame) -> StagedWrite:
    contracts = steps.prepare_contracts(store, store.read(CONTRACT_FEED))
    suppliers = steps.insert_new_suppliers(store, contracts).after()
    return store.stage(
        CONTRACTS, loading.find_new_contracts(contracts, suppliers, stored), APPEND
    )
