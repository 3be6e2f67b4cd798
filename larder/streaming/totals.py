"""Streaming aggregations that maintain the risk log and daily supplier totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.functions.sql import exprs
from larder.operators import balance, deliveries
from larder.operators.catalog import LookupTable
from larder.operators.keyed import (
    prune_by_batch_dates,
    semi_join_batch,
    prune_by_batch_ids,
)
from larder.operators.tally import union_by_name
from larder.schemas import CATEGORIES, CONTRACTS, DELIVERIES, MEAL_RECORDS, Table
from larder.settings import TriggerSettings, RiskThresholds
from larder.sources.scratch import materialize
from larder.sources.store import Store
from larder.streaming.runner import read_table_stream, run_batches

# Monthly increments from each batch. Supply rows have a category; headcount rows do not.
MONTHLY_SUMS = Table(
    "monthly_sums",
    {
        "school_id": "bigint",
        "category_id": "bigint",
        "log_date": "date",
        "supply_cost": "decimal(38,2)",
        "actual_meal_cnt": "bigint",
    },
    clustered_by="school_id",
    additive=("supply_cost", "actual_meal_cnt"),
    is_stream_state=True,
)

RISK_LOG = Table(
    "risk_log",
    {
        "school_id": "bigint",
        "category_id": "bigint",
        "log_date": "date",
        "estimated_stock": "decimal(38,2)",
        "predicted_demand": "decimal(38,2)",
        "stockout_risk_level": "int",
    },
    key=balance.BALANCE_KEY,
    is_stream_state=True,
)

SUPPLIER_DAILY_TOTALS = Table(
    "supplier_daily_totals",
    {
        "supplier_id": "bigint",
        "delivery_date": "date",
        "delivery_count": "bigint",
        "total_amount": "decimal(38,2)",
        "late_count": "bigint",
        "late_amount": "decimal(38,2)",
    },
    key=("supplier_id", "delivery_date"),
    dated_by="delivery_date",
    is_stream_state=True,
)


def stream_risk_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Update the risk log as meals and contracts arrive; late data also updates later months."""
    store = Store(spark, data_dir, work_dir)
    contracts = read_table_stream(store, CONTRACTS, pacing)
    meals = read_table_stream(store, MEAL_RECORDS, pacing)
    source = union_by_name(
        [
            contracts.select(*balance.SERIES, "delivery_start", "contract_amount"),
            meals.select("school_id", "meal_date", "actual_meal_cnt"),
        ]
    )
    handler = partial(
        _recompute_risk,
        balance.get_priced_categories(store.read(CATEGORIES)),
        thresholds,
    )
    run_batches(store, "risk_log", source, handler, [MONTHLY_SUMS, RISK_LOG], pacing)
    return store.read_or_empty(RISK_LOG)


def stream_supplier_daily_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain daily delivery totals per supplier, with subtotals for deliveries recorded late."""
    store = Store(spark, data_dir, work_dir)
    handler = partial(
        _upsert_delivery_totals,
        deliveries.MasterTables(*store.read_all(*DELIVERIES.parents)),
    )
    source = read_table_stream(store, DELIVERIES, pacing)
    run_batches(
        store, "supplier_totals", source, handler, [SUPPLIER_DAILY_TOTALS], pacing
    )
    return store.read_or_empty(SUPPLIER_DAILY_TOTALS)


def _recompute_risk(
    categories: LookupTable,
    thresholds: RiskThresholds,
    store: Store,
    arrivals: DataFrame,
) -> None:
    """Recompute running balances from the monthly sums for the schools in the batch.

    Risk log entries are upserted from each school's earliest affected month onward.
    """
    contracts = arrivals.filter("meal_date IS NULL")
    meals = arrivals.filter("meal_date IS NOT NULL")
    batch_sums = store.append(
        MONTHLY_SUMS, balance.aggregate_monthly_sums(contracts, meals)
    )
    affected_schools = batch_sums.groupBy("school_id").agg(
        expr("min(log_date) AS since")
    )

    pruned_sums = prune_by_batch_ids(store.read(MONTHLY_SUMS), batch_sums, "school_id")
    affected_sums = semi_join_batch(pruned_sums, affected_schools, ["school_id"])
    balances = balance.compute_running_balance(affected_sums, categories)
    entries = balance.to_inventory_log(balance.with_risk_level(balances, thresholds))
    updates = entries.join(affected_schools, "school_id").filter("log_date >= since")
    store.upsert(RISK_LOG, updates.select(*RISK_LOG.columns))


def _upsert_delivery_totals(
    masters: deliveries.MasterTables, store: Store, batch: DataFrame
) -> None:
    table = SUPPLIER_DAILY_TOTALS
    batch_totals = materialize(
        deliveries.aggregate_by_supplier_day(deliveries.filter_accepted(batch, masters))
    )
    pruned_totals = prune_by_batch_dates(
        store.read_or_empty(table), batch_totals, table.dated_by
    )
    existing_totals = semi_join_batch(pruned_totals, batch_totals, table.key)
    sum_exprs = (
        f"sum({name}) AS {name}" for name in table.columns if name not in table.key
    )
    store.upsert(
        table,
        union_by_name([batch_totals, existing_totals])
        .groupBy(*table.key)
        .agg(*exprs(*sum_exprs)),
    )
