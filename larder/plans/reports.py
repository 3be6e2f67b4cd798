"""Standard reports on the stored meals, contracts and inventory log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.operators import log_reports, meal_reports
from larder.schemas import (
    CATEGORIES,
    CONTRACTS,
    INGREDIENTS,
    INVENTORY_LOG,
    MEAL_RECORDS,
    RECIPES,
    SCHOOLS,
    STORE_TABLES,
    SUPPLIERS,
)
from larder.sources.store import Store

DEFAULT_SCHOOL = "가온뜨락벌고등학교"


def meal_ingredient_needs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute ingredient demand for each stored meal, by date, school and category."""
    store = Store(spark, data_dir, work_dir)
    return meal_reports.compute_demand_per_meal(
        *store.read_all(MEAL_RECORDS, SCHOOLS, RECIPES, INGREDIENTS)
    )


def monthly_supply_vs_demand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute monthly contracted supply as a percentage of demand, without stock carryover."""
    store = Store(spark, data_dir, work_dir)
    return meal_reports.compute_supply_coverage(
        *store.read_all(CONTRACTS, MEAL_RECORDS, SCHOOLS, CATEGORIES)
    )


def monthly_waste_and_attendance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report food waste and meal attendance rates by region, school type, menu and month."""
    store = Store(spark, data_dir, work_dir)
    return meal_reports.summarize_waste_and_attendance(
        *store.read_all(MEAL_RECORDS, SCHOOLS)
    )


def logged_risk_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List caution and at-risk log entries with school and category names.

    Rows are sorted by risk level and date, both descending.
    """
    store = Store(spark, data_dir, work_dir)
    return log_reports.get_alerts_with_names(
        *store.read_all(INVENTORY_LOG, SCHOOLS, CATEGORIES)
    )


def latest_risk_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count inventory log entries by risk level for the latest log date."""
    return log_reports.count_latest_levels(
        Store(spark, data_dir, work_dir).read(INVENTORY_LOG)
    )


def risk_escalations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List logged risk level increases per school and category, with their de-escalation dates."""
    return log_reports.find_escalations(
        Store(spark, data_dir, work_dir).read(INVENTORY_LOG)
    )


def supplier_risk_exposure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List suppliers with active contracts for a school and category currently logged at risk."""
    store = Store(spark, data_dir, work_dir)
    return log_reports.find_exposed_suppliers(
        *store.read_all(INVENTORY_LOG, CONTRACTS, SUPPLIERS)
    )


def school_risk_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    school_name: str = DEFAULT_SCHOOL,
) -> DataFrame:
    """Look up a school by exact name and return its latest log entry per category."""
    store = Store(spark, data_dir, work_dir)
    return log_reports.get_latest_school_entries(
        school_name, *store.read_all(SCHOOLS, INVENTORY_LOG)
    )


def query_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    statement: str,
    arguments: Sequence[object] = (),
) -> DataFrame:
    """Run Spark SQL against the nine store tables, binding ``arguments`` to ``?`` placeholders."""
    for table, df in (
        Store(spark, data_dir, work_dir).read_by_table(*STORE_TABLES).items()
    ):
        df.createOrReplaceTempView(table.name)
    return spark.sql(statement, args=list(arguments))
