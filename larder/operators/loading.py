"""Resolve foreign keys for cleaned feed rows and identify the new rows to load."""

from pyspark.sql import DataFrame

from larder.functions.text import trim_white_space
from larder.operators.keyed import (
    first_per_key,
    build_name_lookup,
    join_skewed_lookup,
    prune_by_batch_dates,
    find_rows_to_insert,
    semi_join_batch,
    anti_join_on_key,
)
from larder.schemas import CONTRACTS, MEAL_RECORDS

# Rejection reasons for a cleaned contract, in order of precedence.
UNRESOLVED_CONTRACT_CONDITIONS = {
    "missing_supplier": "supplier_name IS NULL",
    "unknown_school": "school_id IS NULL",
    "unknown_category": "category_id IS NULL",
}


def with_school(df: DataFrame, schools: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``school_id`` and ``extra_cols`` from the master table; null for unmatched names."""
    lookup = build_name_lookup(schools, "school_name", "school_id", *extra_cols)
    return join_skewed_lookup(df, lookup, ["school_name"], "left")


def with_category(contracts: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_id`` by looking up ``category``; null for unmatched names."""
    lookup = build_name_lookup(categories, "category_name", "category_id").toDF(
        "category", "category_id"
    )
    return join_skewed_lookup(contracts, lookup, ["category"], "left")


def with_supplier(contracts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``supplier_id`` by looking up ``supplier_name``; null for unmatched names."""
    lookup = build_name_lookup(suppliers, "supplier_name", "supplier_id")
    return join_skewed_lookup(contracts, lookup, ["supplier_name"], "left")


def find_new_meal_records(meals: DataFrame, target: DataFrame) -> DataFrame:
    """Return cleaned meals of known schools that are not yet stored, with their ``line_no``."""
    matched_meals = meals.filter("school_id IS NOT NULL")
    batch = matched_meals.selectExpr(
        *MEAL_RECORDS.key, "actual_meal_cnt", "waste_rate", "line_no"
    )
    return find_rows_to_insert(batch, target, MEAL_RECORDS)


def find_new_suppliers(contracts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return supplier names in cleaned contracts that are missing from the master table."""
    feed_names = (
        contracts.select("supplier_name").filter("supplier_name IS NOT NULL").distinct()
    )
    master_names = suppliers.select(
        trim_white_space("supplier_name").alias("supplier_name")
    )
    return feed_names.join(master_names, "supplier_name", "left_anti")


def find_contracts_with_same_terms(
    contracts: DataFrame, target: DataFrame
) -> DataFrame:
    """Return stored contracts that match a cleaned contract's key, ignoring ``supplier_id``."""
    join_cols = [name for name in CONTRACTS.key if name != "supplier_id"]
    pruned = prune_by_batch_dates(target, contracts, CONTRACTS.dated_by)
    return semi_join_batch(pruned, contracts.select(*join_cols).distinct(), join_cols)


def find_new_contracts(
    contracts: DataFrame, suppliers: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the first line of each contract that is not yet stored, with its ``line_no``.

    ``contracts`` must already have school and category ids, and ``suppliers`` must include any
    newly registered suppliers.
    """
    key_cols = list(CONTRACTS.key)
    candidates = find_contracts_with_same_terms(contracts, target)
    resolved = with_supplier(contracts, suppliers).dropna(subset=key_cols)
    batch = resolved.selectExpr(
        *key_cols, "raw_contract_name", "supplier_name", "line_no"
    )
    return anti_join_on_key(
        first_per_key(batch, key_cols, "line_no"), candidates, key_cols
    )
