"""Streaming jobs that ingest raw input into the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import exprs
from larder.operators.cleaning import CONTRACT_DATES
from larder.operators.keyed import with_exists_flag
from larder.plans import steps
from larder.schemas import (
    CONTRACT_FEED,
    CONTRACTS,
    MEAL_FEED,
    MEAL_RECORDS,
    SOURCE_FILES,
    SUPPLIERS,
    Table,
)
from larder.session import run_concurrently
from larder.settings import TriggerSettings
from larder.sources import csv_files
from larder.sources.store import Store
from larder.streaming.runner import read_table_stream, enforce_line_order, run_batches
from larder.vocabulary import REQUIRED_HEADERS

FILE_LEDGER = Table("file_ledger", csv_files.VERDICT_COLUMNS, id_column="file_id")

QUARANTINED_FILES = Table(
    "quarantined_files",
    {**SOURCE_FILES.columns, "status": "string", "missing_headers": "string"},
    id_column="file_id",
)

STAGING_TABLES = {
    kind: Table(
        f"staged_{kind}",
        {
            "file_id": "bigint",
            "row_no": "bigint",
            **dict.fromkeys(csv_files.columns_of(kind), "string"),
        },
        key=("file_id", "row_no"),
    )
    for kind in REQUIRED_HEADERS
}


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Stage rows from valid source files as they arrive and quarantine invalid files.

    Returns cumulative file, byte and staged row counts by kind and status.
    """
    store = Store(spark, data_dir, work_dir)
    output_tables = [FILE_LEDGER, QUARANTINED_FILES, *STAGING_TABLES.values()]
    source = read_table_stream(store, SOURCE_FILES, pacing)
    run_batches(store, "file_intake", source, _ingest_files, output_tables, pacing)
    return (
        store.read_or_empty(FILE_LEDGER)
        .groupBy("kind", "status")
        .agg(
            *exprs(
                "count(*) AS file_count",
                "sum(byte_count) AS byte_count",
                "coalesce(sum(data_rows), 0) AS staged_rows",
            )
        )
    )


def stream_meal_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
    waste_unit: str = "percent",
) -> DataFrame:
    """Load incoming meal lines in line-number order, keeping the first line for each meal.

    Returns the meals inserted by the stream, with their source line numbers.
    """
    store = Store(spark, data_dir, work_dir)
    stream_name = "meal_load"

    def load_batch(batch_store: Store, lines: DataFrame) -> None:
        steps.insert_new_meals(
            batch_store, steps.prepare_meals(batch_store, lines, waste_unit)
        )

    source = read_table_stream(store, MEAL_FEED, pacing)
    run_batches(
        store,
        stream_name,
        source,
        enforce_line_order(stream_name, load_batch),
        [MEAL_RECORDS],
        pacing,
    )
    return store.written_by(stream_name, MEAL_RECORDS, "line_no bigint").selectExpr(
        *MEAL_RECORDS.key, "actual_meal_cnt", "waste_rate", "line_no"
    )


def stream_contract_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Load incoming contract lines, inserting each new supplier once, before its contracts.

    Returns the contracts inserted by the stream, with their source line numbers.
    """
    store = Store(spark, data_dir, work_dir)
    stream_name = "contract_load"

    def load_batch(batch_store: Store, lines: DataFrame) -> None:
        steps.insert_new_contracts(
            batch_store, steps.prepare_contracts(batch_store, lines)
        )

    source = read_table_stream(store, CONTRACT_FEED, pacing)
    run_batches(
        store,
        stream_name,
        source,
        enforce_line_order(stream_name, load_batch),
        [SUPPLIERS, CONTRACTS],
        pacing,
    )
    inserted = store.written_by(
        stream_name, CONTRACTS, "line_no bigint, supplier_name string"
    )
    new_suppliers = store.written_by(stream_name, SUPPLIERS)
    return with_exists_flag(
        inserted, new_suppliers, ["supplier_id"], "is_registered"
    ).selectExpr(
        "line_no",
        "school_id",
        "supplier_name",
        "category_id",
        *CONTRACT_DATES,
        "contract_amount",
        "is_registered IS NOT NULL AS new_supplier",
    )


def _ingest_files(store: Store, files: DataFrame) -> None:
    def validate_and_quarantine() -> None:
        validation_results = store.append(FILE_LEDGER, csv_files.inspect_files(files))
        invalid_files = validation_results.filter(f"status != '{csv_files.USABLE}'")
        reasons = invalid_files.select("file_id", "status", "missing_headers")
        store.append(QUARANTINED_FILES, files.join(reasons, "file_id"))

    def stage_records(kind: str) -> None:
        store.append(
            STAGING_TABLES[kind], csv_files.read_records(files, [kind]).drop("kind")
        )

    files.persist()
    try:
        run_concurrently(
            store.spark,
            validate_and_quarantine,
            *(partial(stage_records, kind) for kind in STAGING_TABLES),
        )
    finally:
        files.unpersist()
