"""Shared job steps. Each applies operators to the store and logs its row counts."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.errors import NotEnoughDataError, SettingError, require_non_empty
from larder.metering import RowCounter
from larder.operators import balance, cleaning, demand, loading, schools
from larder.operators.keyed import (
    merge_by_key,
    find_rows_to_insert,
    assign_surrogate_ids,
)
from larder.operators.tally import union_by_name
from larder.schemas import (
    CATEGORIES,
    CONTRACTS,
    INVENTORY_LOG,
    MEAL_RECORDS,
    RECIPES,
    SCHOOLS,
    SUPPLIERS,
    Table,
)
from larder.session import run_concurrently
from larder.settings import RiskThresholds
from larder.sources import csv_files
from larder.sources.reports import Reports
from larder.sources.scratch import materialize
from larder.sources.store import REPLACE, Store

UPSERT_COUNTS = {
    f"entries {action}": f"action = '{action}'" for action in ("inserted", "updated")
}

_MAX_FILES_LISTED = 50


class LoadResult(NamedTuple):
    """A table's rows before a load, and the rows that the load inserted."""

    before: DataFrame
    inserted: DataFrame

    def after(self) -> DataFrame:
        """Return the table after the load, with ``is_new`` true for the inserted rows."""
        existing_df = self.before.selectExpr("*", "false AS is_new")
        return existing_df.union(
            self.inserted.selectExpr(*self.before.columns, "true AS is_new")
        )


def read_target_table(store: Store, table: Table) -> DataFrame:
    """Read the target table of a load, or an empty DataFrame before the first load.

    Raises if the categories table is missing too, since the data path is then likely mistyped.
    """
    if not (store.exists(table) or store.exists(CATEGORIES)):
        raise SettingError(
            f"{store.data_dir} holds neither {table.name} nor {CATEGORIES.name}"
        )
    return store.read_or_empty(table)


def report_unusable_files(
    files: DataFrame,
    kinds: Sequence[str] | None,
    reports: Reports,
    needed: Sequence[str] = (),
) -> None:
    """Report each file of ``kinds`` (all kinds if None) that yields no rows, with the reason.

    Raises if any of the ``needed`` kinds has no usable file.
    """
    selected_df = files if kinds is None else csv_files.of_kinds(files, kinds)
    is_unusable = f"status != '{csv_files.USABLE}'"
    status_df = csv_files.inspect_files(selected_df, count_rows=False).drop(
        "data_rows", "byte_count"
    )
    if needed:
        status_df = materialize(status_df)
    with RowCounter("downloads") as counter:
        counted_df = counter.count(
            status_df, "files read", {"files set aside as unusable": is_unusable}
        )
        reports.csv("unusable_files", counted_df.filter(is_unusable))
    if needed:
        usable_kinds = (
            status_df.filter(f"NOT {is_unusable}").select("kind").distinct().collect()
        )
        if missing_kinds := [kind for kind in needed if (kind,) not in usable_kinds]:
            raise NotEnoughDataError(
                _format_no_usable_file_error(status_df, missing_kinds[0], reports)
            )


def _format_no_usable_file_error(
    status_df: DataFrame, kind: str, reports: Reports
) -> str:
    files = (
        csv_files.of_kinds(status_df, [kind]).orderBy("file_id").head(_MAX_FILES_LISTED)
    )
    details = (
        ", ".join(f"{file.file_name} ({file.status})" for file in files)
        or "none was given"
    )
    return f"no usable {kind} file: {details}; all are listed in {reports.path('unusable_files')}"


def school_master(files: DataFrame, reports: Reports) -> DataFrame:
    """Merge the school registers and report the school kinds that are out of scope."""
    records_df = materialize(csv_files.read_records(files, csv_files.SCHOOL_REGISTERS))
    reports.csv("dropped_school_kinds", schools.count_out_of_scope_kinds(records_df))
    return schools.merge_registers(records_df)


def insert_new_schools(
    store: Store, master_df: DataFrame, reports: Reports
) -> LoadResult:
    """Insert new schools that have a region, and report the schools without one."""
    existing_df = read_target_table(store, SCHOOLS)
    new_df = find_rows_to_insert(
        master_df.filter("region IS NOT NULL"), existing_df, SCHOOLS
    )
    inserted_df, _ = run_concurrently(
        store.spark,
        partial(store.append, SCHOOLS, new_df),
        partial(
            reports.csv, "schools_without_region", master_df.filter("region IS NULL")
        ),
    )
    return LoadResult(existing_df, inserted_df)


def prepare_meals(
    store: Store, feed_df: DataFrame, waste_unit: str = "percent"
) -> DataFrame:
    """Clean the meal feed and join the school id and student count (null for unknown schools)."""
    with RowCounter("meal export") as counter:
        meals_df = cleaning.clean_meals(
            counter.count(feed_df, "lines read"), waste_unit
        )
        resolved_df = loading.with_school(meals_df, store.read(SCHOOLS), "student_cnt")
        drop_conditions = {"meals dropped for an unknown school": "school_id IS NULL"}
        return materialize(
            counter.count(resolved_df, "meals after cleaning", drop_conditions)
        )


def insert_new_meals(store: Store, meals_df: DataFrame) -> LoadResult:
    """Insert the prepared meals that are not stored yet."""
    existing_df = read_target_table(store, MEAL_RECORDS)
    return LoadResult(
        existing_df,
        store.append(
            MEAL_RECORDS, loading.find_new_meal_records(meals_df, existing_df)
        ),
    )


def prepare_contracts(store: Store, feed_df: DataFrame) -> DataFrame:
    """Clean the contract feed and join the school and category ids (null if unmatched)."""
    with RowCounter("contract export") as counter:
        contracts_df = cleaning.clean_contracts(counter.count(feed_df, "lines read"))
        with_school_df = loading.with_school(contracts_df, store.read(SCHOOLS))
        resolved_df = loading.with_category(with_school_df, store.read(CATEGORIES))
        is_unresolved = " OR ".join(loading.UNRESOLVED_CONTRACT_CONDITIONS.values())
        drop_conditions = {"contracts dropped for an unresolved name": is_unresolved}
        return materialize(
            counter.count(resolved_df, "contracts after cleaning", drop_conditions)
        )


def insert_new_suppliers(
    store: Store, contracts_df: DataFrame, referring: Sequence[DataFrame] = ()
) -> LoadResult:
    """Insert suppliers from the cleaned contracts that are missing from the master table.

    New ids also exceed all supplier ids in the ``referring`` tables, so that orphaned foreign keys
    cannot match a new supplier.
    """
    existing_df = read_target_table(store, SUPPLIERS)
    used_ids_df = union_by_name(
        df.select("supplier_id") for df in (existing_df, *referring)
    )
    new_df = assign_surrogate_ids(
        loading.find_new_suppliers(contracts_df, existing_df), used_ids_df, SUPPLIERS
    )
    return LoadResult(existing_df, store.append(SUPPLIERS, new_df))


def insert_new_contracts(
    store: Store, contracts_df: DataFrame, referring: Sequence[DataFrame] = ()
) -> tuple[LoadResult, LoadResult]:
    """Insert the prepared contracts' new suppliers, then the new contracts.

    Suppliers go first so that a failure between the two writes leaves no orphaned contracts.
    """
    existing_df = read_target_table(store, CONTRACTS)
    supplier_load = insert_new_suppliers(store, contracts_df, referring)
    new_df = loading.find_new_contracts(
        contracts_df, supplier_load.after(), existing_df
    )
    return supplier_load, LoadResult(existing_df, store.append(CONTRACTS, new_df))


def compute_balance_from_store(store: Store) -> DataFrame:
    """Compute the running stock balance from the stored contracts and meals."""
    return balance.compute_stock_balance(
        *store.read_all(CONTRACTS, MEAL_RECORDS, CATEGORIES)
    )


def compute_risk_from_store(
    store: Store, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Compute stockout risk levels from the stored contracts and meals."""
    return balance.with_risk_level(compute_balance_from_store(store), thresholds)


def upsert_risk_rows(store: Store, risk_df: DataFrame) -> DataFrame:
    """Upsert all risk rows into the inventory log; return the log with each entry's ``action``.

    Most entries change, so the table is rewritten in full.
    """
    existing_df = read_target_table(store, INVENTORY_LOG)
    merged_df = merge_by_key(
        balance.to_inventory_log(risk_df), existing_df, INVENTORY_LOG
    )
    return store.publish(store.stage(INVENTORY_LOG, merged_df, REPLACE, UPSERT_COUNTS))


def flag_plannable_meals(
    meals_df: DataFrame, recipes_df: DataFrame, counter: RowCounter
) -> DataFrame:
    """Add ``has_recipe`` and count the meals with no recipe or an unknown school.

    ``meals_df`` must have a ``school_id`` column.
    """
    drop_conditions = {
        "meals left out for lack of a recipe": "has_recipe IS NULL",
        "meals left out for an unknown school": "school_id IS NULL",
    }
    return counter.count(
        demand.with_recipe_flag(meals_df, recipes_df),
        "meals considered",
        drop_conditions,
    )


def require_matching_recipe(
    result_df: DataFrame, meals_df: DataFrame, recipes_df: DataFrame
) -> None:
    """Raise if ``result_df`` is empty because no meal has a recipe."""
    if result_df.isEmpty():
        matched_df = demand.with_recipe_flag(meals_df, recipes_df).filter("has_recipe")
        require_non_empty(
            matched_df, "no meal has a recipe: compare the menus with menu_recipe"
        )


def build_demand_history(
    store: Store, meals_df: DataFrame, long_lag: int, max_meals: int = 0
) -> DataFrame:
    """Build daily demand with its features, materialized because the models read it repeatedly."""
    recipes_df = store.read(RECIPES)
    with RowCounter("ingredient demand") as counter:
        daily_df = demand.compute_daily_demand(
            flag_plannable_meals(meals_df, recipes_df, counter), recipes_df, max_meals
        )
        drop_conditions = {
            "rows dropped for lack of history": demand.insufficient_history_predicate(
                long_lag
            )
        }
        history_df = materialize(
            counter.count(
                demand.with_lag_features(daily_df, long_lag), "rows", drop_conditions
            )
        )
    require_matching_recipe(history_df, meals_df, recipes_df)
    return history_df
