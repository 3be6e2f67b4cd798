"""Supply-side jobs: contract coverage, deliveries and ingredient stock."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import coverage, deliveries, ingredient_stock
from larder.schemas import (
    CATEGORIES,
    CONTRACTS,
    DELIVERIES,
    INGREDIENTS,
    MEAL_RECORDS,
    RECIPES,
    SCHOOLS,
    SUPPLIERS,
    Table,
)
from larder.sources.store import Store


def runout_dates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the first meal day of each month on which a category's contract balance is negative."""
    store = Store(spark, data_dir, work_dir)
    return coverage.find_shortage_days(
        *store.read_all(CONTRACTS, MEAL_RECORDS, CATEGORIES)
    )


def uncovered_meal_days(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the days per month on which a school served meals with no contract for a category."""
    store = Store(spark, data_dir, work_dir)
    return coverage.find_uncovered_days(
        *store.read_all(CONTRACTS, MEAL_RECORDS, CATEGORIES)
    )


def overlapping_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find duplicate orders: contracts for the same school and category whose periods overlap."""
    return coverage.find_overlapping_contracts(
        Store(spark, data_dir, work_dir).read(CONTRACTS)
    )


def contract_fulfilment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare contracted amounts with on- and off-contract deliveries per school and supplier."""
    store = Store(spark, data_dir, work_dir)
    return coverage.compute_fulfilment(
        *_read_tables(store, CONTRACTS, DELIVERIES, INGREDIENTS, CATEGORIES)
    )


def monthly_delivery_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the value and number of accepted deliveries per school and month."""
    return deliveries.aggregate_monthly_totals(
        *_read_tables(Store(spark, data_dir, work_dir), DELIVERIES, SCHOOLS)
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank suppliers by revenue, with their school and accepted delivery counts."""
    return deliveries.build_supplier_scorecard(
        *_read_tables(Store(spark, data_dir, work_dir), DELIVERIES, SUPPLIERS)
    )


def approx_supplier_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate how many schools each supplier serves, per month and over all time."""
    return deliveries.estimate_schools_per_supplier(
        *_read_tables(Store(spark, data_dir, work_dir), DELIVERIES)
    )


def double_entered_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find accepted deliveries that duplicate an earlier one and inflate the reported totals."""
    return deliveries.find_duplicate_deliveries(
        *_read_tables(Store(spark, data_dir, work_dir), DELIVERIES)
    )


def ingredient_stock_levels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute stock as deliveries minus recipe demand; flag months that end below the minimum."""
    return ingredient_stock.compute_monthly_levels(
        _read_stock_inputs(Store(spark, data_dir, work_dir))
    )


def ingredient_cost_per_person(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Price recipes at the latest delivery prices to check the balance's assumed per-person cost."""
    store = Store(spark, data_dir, work_dir)
    return ingredient_stock.compute_recipe_costs(
        _read_stock_inputs(store), store.read(CATEGORIES)
    )


def perishable_stock(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume deliveries in FIFO order within shelf life to find expired stock and shortages."""
    return ingredient_stock.compute_fifo_usage(
        _read_stock_inputs(Store(spark, data_dir, work_dir))
    )


def _read_stock_inputs(store: Store) -> ingredient_stock.StockInputs:
    dfs = _read_tables(store, DELIVERIES, MEAL_RECORDS, RECIPES, SCHOOLS, INGREDIENTS)
    return ingredient_stock.StockInputs(*dfs)


def _read_tables(store: Store, *tables: Table) -> list[DataFrame]:
    """Read ``tables``, filtering the deliveries table to accepted rows."""
    dfs_by_table = store.read_by_table(DELIVERIES, *DELIVERIES.parents, *tables)
    masters = deliveries.MasterTables(
        *(dfs_by_table[parent] for parent in DELIVERIES.parents)
    )
    dfs_by_table[DELIVERIES] = deliveries.filter_accepted(
        dfs_by_table[DELIVERIES], masters
    )
    return [dfs_by_table[table] for table in tables]
