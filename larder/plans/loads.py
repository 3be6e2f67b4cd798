"""Jobs that load the store. Each is idempotent: rerunning it on the same input adds no rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.errors import LarderError
from larder.operators import cleaning, deliveries, integrity, supplier_merge
from larder.operators.tally import union_by_name
from larder.plans import steps
from larder.schemas import (
    CONTRACT_FEED,
    CONTRACTS,
    DELIVERIES,
    MEAL_FEED,
    MEAL_RECORDS,
    SCHOOLS,
    SOURCE_FILES,
    STORE_TABLES,
    SUPPLIERS,
    Table,
)
from larder.session import run_concurrently
from larder.sources import csv_files
from larder.sources.reports import Reports
from larder.sources.scratch import materialize
from larder.sources.store import REPLACE, UPSERT, StagedWrite, Store


def create_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recreate the nine tables from their initial data and return a summary of each.

    Only accepted deliveries are kept. All nine tables are staged before any existing table is
    replaced.
    """
    store = Store(spark, data_dir, work_dir)
    initial_dfs = run_concurrently(
        spark, *(partial(store.read_first_contents, t) for t in STORE_TABLES)
    )
    table_dfs = dict(zip(STORE_TABLES, initial_dfs, strict=True))
    masters = deliveries.MasterTables(
        *(table_dfs[parent] for parent in DELIVERIES.parents)
    )
    table_dfs[DELIVERIES] = deliveries.filter_accepted(table_dfs[DELIVERIES], masters)

    write_tasks = (
        partial(store.stage, table, df, REPLACE) for table, df in table_dfs.items()
    )
    for staged in run_concurrently(spark, *write_tasks):
        store.publish(staged)
    if missing := [
        table.name for table in STORE_TABLES if not store.snapshot_folder(table)
    ]:
        raise LarderError(
            f"these tables were written but cannot be found: {', '.join(missing)}"
        )
    return integrity.summarize_tables(store.read_by_table(*STORE_TABLES))


def load_school_master(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files: DataFrame | None = None,
    dry_run: bool = False,
    csv_out: bool = False,
) -> DataFrame:
    """Insert new schools from the downloaded registers, leaving existing schools unchanged.

    ``files`` overrides the source files table. ``csv_out`` also writes the merged registers as
    CSV. ``dry_run`` returns them, instead of loading them and returning the updated master.
    """
    store = Store(spark, data_dir, work_dir)
    reports = Reports(store, "load_school_master")
    files = store.read(SOURCE_FILES) if files is None else files
    master, _ = run_concurrently(
        spark,
        partial(steps.school_master, files, reports),
        partial(
            steps.report_unusable_files, files, csv_files.SCHOOL_REGISTERS, reports
        ),
    )
    if csv_out:
        reports.csv("school_master", master)
    if dry_run:
        return master
    return steps.insert_new_schools(store, master, reports).after().drop("created_at")


def load_meal_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    waste_unit: str = "percent",
) -> DataFrame:
    """Insert new meals from the export into the store, leaving existing records unchanged."""
    store = Store(spark, data_dir, work_dir)
    result = steps.insert_new_meals(
        store, steps.prepare_meals(store, store.read(MEAL_FEED), waste_unit)
    )
    return result.after().selectExpr(
        "meal_record_id",
        *MEAL_RECORDS.key,
        "actual_meal_cnt",
        "waste_rate",
        "note",
        "is_new",
    )


def register_new_suppliers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the suppliers from valid contract export lines that are not yet in the master."""
    store = Store(spark, data_dir, work_dir)
    valid_lines = cleaning.parse_contract_lines(store.read(CONTRACT_FEED)).filter(
        "defect IS NULL"
    )
    return (
        steps.insert_new_suppliers(store, valid_lines)
        .after()
        .selectExpr(
            "supplier_id",
            "supplier_name",
            "contact",
            "region",
            "int(is_active) AS is_active",
            "is_new",
        )
    )


def load_supply_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new suppliers and new contracts from the contract export into the store."""
    store = Store(spark, data_dir, work_dir)
    prepared = steps.prepare_contracts(store, store.read(CONTRACT_FEED))
    supplier_result, contract_result = steps.insert_new_contracts(store, prepared)
    supplier_names = supplier_result.after().select("supplier_id", "supplier_name")
    return (
        contract_result.after()
        .join(supplier_names, "supplier_id", "left")
        .selectExpr(
            "contract_id",
            "school_id",
            "supplier_name",
            "category_id",
            *cleaning.CONTRACT_DATES,
            "contract_amount",
            "raw_contract_name",
            "is_new",
        )
    )


def merge_duplicate_suppliers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the contract export, then merge suppliers that have the same normalized name.

    Their contracts and deliveries are reassigned to the survivor. Any resulting duplicate contracts
    would inflate supply and hide shortages, so they are moved to a report, as are the removed
    suppliers. The supplier master is committed last, so that no row is ever orphaned.
    """
    store = Store(spark, data_dir, work_dir)
    reports = Reports(store, "merge_duplicate_suppliers")
    prepared = steps.prepare_contracts(store, store.read(CONTRACT_FEED))
    stored_contracts, stored_deliveries = (
        steps.read_target_table(store, table) for table in (CONTRACTS, DELIVERIES)
    )
    load_results = steps.insert_new_contracts(
        store, prepared, referring=[stored_contracts, stored_deliveries]
    )
    all_suppliers, all_contracts = (result.after() for result in load_results)
    suppliers = materialize(supplier_merge.with_survivors(all_suppliers, all_contracts))
    contracts = materialize(
        supplier_merge.with_replacements(
            supplier_merge.reassign_to_survivors(all_contracts, suppliers)
        )
    )
    reassigned = supplier_merge.reassign_to_survivors(
        stored_deliveries, suppliers
    ).filter("survivor_id != supplier_id")
    flagged_suppliers = suppliers.selectExpr(
        "*", "nullif(survivor_id, supplier_id) AS replaced_by"
    )

    def stage_table(table: Table, df: DataFrame, mode: str) -> StagedWrite:
        return store.stage(table, df.select(*table.columns), mode)

    def stage_deduplicated(table: Table, df: DataFrame) -> StagedWrite:
        duplicates = df.filter("replaced_by IS NOT NULL").select(
            *table.columns, "replaced_by"
        )
        reports.table(f"removed_{table.name}", duplicates)
        return stage_table(table, df.filter("replaced_by IS NULL"), REPLACE)

    for staged in run_concurrently(
        spark,
        partial(
            stage_table,
            DELIVERIES,
            reassigned.withColumn("supplier_id", reassigned.survivor_id),
            UPSERT,
        ),
        partial(stage_deduplicated, CONTRACTS, contracts),
        partial(stage_deduplicated, SUPPLIERS, flagged_suppliers),
    ):
        store.publish(staged)
    return supplier_merge.summarize_merge(suppliers, contracts)


def load_downloaded_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Load all four kinds of downloaded file and summarize the rows inserted into each table.

    Schools are loaded first, so that meals and contracts of newly added schools are not dropped.
    ``files`` overrides the source files table.
    """
    store = Store(spark, data_dir, work_dir)
    reports = Reports(store, "load_downloaded_files")
    files = store.read(SOURCE_FILES) if files is None else files
    read_feed = partial(csv_files.as_feed, files)
    school_result, _ = run_concurrently(
        spark,
        lambda: steps.insert_new_schools(
            store, steps.school_master(files, reports), reports
        ),
        lambda: steps.report_unusable_files(files, None, reports),
    )
    meal_result, (supplier_result, contract_result) = run_concurrently(
        spark,
        lambda: steps.insert_new_meals(
            store, steps.prepare_meals(store, read_feed("meals"))
        ),
        lambda: steps.insert_new_contracts(
            store, steps.prepare_contracts(store, read_feed("contracts"))
        ),
    )
    return union_by_name(
        [
            _summarize_load(SCHOOLS, school_result, "student_cnt"),
            _summarize_load(SUPPLIERS, supplier_result, None),
            _summarize_load(MEAL_RECORDS, meal_result, "actual_meal_cnt"),
            _summarize_load(CONTRACTS, contract_result, "contract_amount"),
        ]
    )


def load_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate submitted deliveries: store valid ones with a total price, quarantine the rest."""
    store = Store(spark, data_dir, work_dir)
    masters = deliveries.MasterTables(*store.read_all(*DELIVERIES.parents))
    validated = materialize(
        deliveries.with_status(store.read_first_contents(DELIVERIES), masters)
    )
    is_accepted = f"status = '{deliveries.ACCEPTED}'"
    reports = Reports(store, "load_deliveries")
    written_dfs = run_concurrently(
        spark,
        partial(store.replace, DELIVERIES, validated.filter(is_accepted)),
        partial(reports.table, "quarantine", validated.filter(f"NOT {is_accepted}")),
    )
    return union_by_name(written_dfs).select("delivery_id", "status", "total_price")


def compact_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact each incrementally loaded table into a single folder and summarize all tables."""
    store = Store(spark, data_dir, work_dir)
    run_concurrently(spark, *(partial(store.compact, table) for table in STORE_TABLES))
    return integrity.summarize_tables(store.read_by_table(*STORE_TABLES))


def _summarize_load(
    table: Table, result: steps.LoadResult, measure_col: str | None
) -> DataFrame:
    total_expr = (
        f"coalesce(sum({measure_col}) FILTER (WHERE is_new), 0)"
        if measure_col
        else "NULL"
    )
    return result.after().selectExpr(
        f"'{table.name}' AS table_name",
        "count_if(NOT is_new) AS rows_before",
        "count_if(is_new) AS rows_inserted",
        "count(*) AS rows_after",
        f"CAST({total_expr} AS decimal(38,2)) AS inserted_total",
    )
