"""Jobs that read and clean the raw inputs without modifying any table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.metering import RowCounter
from larder.operators import cleaning
from larder.plans import steps
from larder.schemas import CONTRACT_FEED, MEAL_FEED, SOURCE_FILES
from larder.session import run_concurrently
from larder.sources import csv_files
from larder.sources.reports import Reports
from larder.sources.scratch import materialize
from larder.sources.store import Store


def inspect_source_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each downloaded file's encoding, row count and whether it is usable."""
    files = Store(spark, data_dir, work_dir).read(SOURCE_FILES)
    return csv_files.inspect_files(files).drop("file_name", "byte_count")


def read_meal_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the downloaded meal files into one DataFrame of strings; report unusable files."""
    return _read_source_records(
        Store(spark, data_dir, work_dir), "read_meal_files", ["meals"]
    ).drop("kind")


def read_contract_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the downloaded contract files into one DataFrame of strings; report unusable files."""
    store = Store(spark, data_dir, work_dir)
    return _read_source_records(store, "read_contract_files", ["contracts"]).drop(
        "kind"
    )


def read_school_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read both school registers into one DataFrame of strings; report unusable files."""
    return _read_source_records(
        Store(spark, data_dir, work_dir),
        "read_school_files",
        csv_files.SCHOOL_REGISTERS,
    )


def build_school_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge both school registers into one row per name and write the result as CSV (dry run)."""
    store = Store(spark, data_dir, work_dir)
    files = store.read(SOURCE_FILES)
    reports = Reports(store, "build_school_master")
    master, _ = run_concurrently(
        spark,
        partial(steps.school_master, files, reports),
        partial(
            steps.report_unusable_files, files, csv_files.SCHOOL_REGISTERS, reports
        ),
    )
    reports.csv("school_master", master)
    return master


def clean_meals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    waste_unit: str = "percent",
) -> DataFrame:
    """Parse the meal export and keep the first valid line per school, date and menu."""
    feed = Store(spark, data_dir, work_dir).read(MEAL_FEED)
    with RowCounter("meal export") as counter:
        meals = cleaning.clean_meals(counter.count(feed, "lines read"), waste_unit)
        return materialize(counter.count(meals, "lines kept"))


def clean_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the contract export, drop invalid and duplicate lines, and assign categories."""
    feed = Store(spark, data_dir, work_dir).read(CONTRACT_FEED)
    with RowCounter("contract export") as counter:
        contracts = cleaning.clean_contracts(counter.count(feed, "lines read"))
        return materialize(counter.count(contracts, "lines kept"))


def _read_source_records(
    store: Store, job_name: str, kinds: Sequence[str]
) -> DataFrame:
    files = store.read(SOURCE_FILES)
    steps.report_unusable_files(files, kinds, Reports(store, job_name))
    return csv_files.read_records(files, kinds)
