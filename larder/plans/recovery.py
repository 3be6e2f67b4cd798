"""Fault injection on real inputs to verify that an interrupted load is safe to rerun."""

import logging

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import exprs
from larder.operators.tally import union_by_name
from larder.plans import steps
from larder.schemas import CONTRACT_FEED, CONTRACTS, MEAL_FEED, MEAL_RECORDS, Table
from larder.session import run_concurrently
from larder.sources.store import StagedWrite, Store

log = logging.getLogger(__name__)


class LoadInterrupted(Exception):
    """Raised to simulate a failure during a load."""


class FaultInjectingStore(Store):
    """A store that fails after staging the ``stop_at`` table's rows, before committing them."""

    def __init__(self, store: Store, stop_at: Table) -> None:
        super().__init__(store.spark, store.data_dir, store.work_dir)
        self._stop_at = stop_at

    def publish(self, staged: StagedWrite) -> DataFrame:
        if staged.commit.table is self._stop_at:
            raise LoadInterrupted(f"stopped before committing {self._stop_at.name}")
        return super().publish(staged)


def load_exports(store: Store) -> None:
    """Load the meal and contract exports concurrently."""
    meal_feed, contract_feed = store.read_all(MEAL_FEED, CONTRACT_FEED)
    run_concurrently(
        store.spark,
        lambda: steps.insert_new_meals(store, steps.prepare_meals(store, meal_feed)),
        lambda: steps.insert_new_contracts(
            store, steps.prepare_contracts(store, contract_feed)
        ),
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_at: Table = CONTRACTS,
) -> DataFrame:
    """Interrupt a load of both exports, rerun it, and return control totals per school.

    The load is idempotent, so the rerun needs no checkpoint: committed rows are matched by key
    and keep their IDs, and uncommitted rows are not visible to readers.
    """
    store = Store(spark, data_dir, work_dir)
    try:
        load_exports(FaultInjectingStore(store, stop_at))
    except LoadInterrupted as exc:
        log.info("the first run %s; starting again", exc)
    load_exports(store)
    return compute_school_totals(*store.read_all(MEAL_RECORDS, CONTRACTS))


def compute_school_totals(meals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute control totals per school to detect missing or duplicate rows and suppliers."""
    combined_df = union_by_name(
        [
            meals.select("school_id", "actual_meal_cnt"),
            contracts.select("school_id", "supplier_id", "contract_amount"),
        ]
    )
    return combined_df.groupBy("school_id").agg(
        *exprs(
            "count(actual_meal_cnt) AS meal_rows",
            "coalesce(sum(actual_meal_cnt), 0) AS headcount",
            "count(contract_amount) AS contract_rows",
            "CAST(coalesce(sum(contract_amount), 0) AS decimal(38,2)) AS contract_amount",
            "count(DISTINCT supplier_id) AS supplier_count",
        )
    )
