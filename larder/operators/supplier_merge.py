"""Deduplicate suppliers that are registered under different spellings of the same name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from larder.functions.sql import exprs
from larder.functions.text import normalize_name
from larder.operators.keyed import join_skewed_lookup
from larder.schemas import CONTRACTS
from larder.sources.scratch import materialize


def with_survivors(suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add each supplier's normalized name (``normal_form``) and that name's ``survivor_id``.

    Existing suppliers take precedence over those flagged ``is_new``. Ties are broken by most
    contracts, then lowest name, then lowest id.
    """
    contract_counts = contracts.groupBy("supplier_id").agg(
        expr("count(*) AS contracts")
    )
    precedence = "struct(is_new, -coalesce(contracts, 0), supplier_name, supplier_id)"
    normalized = materialize(
        suppliers.withColumn("normal_form", normalize_name("supplier_name"))
    )
    grouped = normalized.join(contract_counts, "supplier_id", "left").groupBy(
        "normal_form"
    )
    survivors = grouped.agg(expr(f"min_by(supplier_id, {precedence}) AS survivor_id"))
    return join_skewed_lookup(normalized, survivors, ["normal_form"])


def reassign_to_survivors(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add the supplier's ``survivor_id`` to contracts or deliveries; null for unknown suppliers."""
    return df.join(
        suppliers.select("supplier_id", "survivor_id"), "supplier_id", "left"
    )


def with_replacements(contracts: DataFrame) -> DataFrame:
    """Move contracts to their surviving supplier and flag the resulting duplicates.

    Expects the output of ``reassign_to_survivors``. For a duplicate, ``replaced_by`` is the lowest
    contract id with the same business key.
    """
    reassigned = contracts.withColumn(
        "supplier_id", coalesce("survivor_id", "supplier_id")
    )
    grouped = reassigned.filter("survivor_id IS NOT NULL").groupBy(*CONTRACTS.key)
    key_stats = grouped.agg(
        *exprs("min(contract_id) AS first_id", "count(*) AS copies")
    )
    replaced_by = expr("nullif(first_id, contract_id)")
    joined = join_skewed_lookup(
        reassigned, key_stats.filter("copies > 1"), CONTRACTS.key, "left"
    )
    return joined.withColumn("replaced_by", replaced_by).drop("first_id", "copies")


def summarize_merge(suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Summarize the merged suppliers and the remaining and removed contracts for each survivor."""
    survivors = suppliers.groupBy("survivor_id", "normal_form").agg(
        *exprs(
            "max(if(supplier_id = survivor_id, supplier_name, NULL)) AS supplier_name",
            "count(*) - 1 AS removed_suppliers",
        )
    )
    contract_totals = contracts.groupBy("survivor_id").agg(
        *exprs(
            "count_if(replaced_by IS NULL) AS kept",
            "sum(if(replaced_by IS NULL, contract_amount, 0)) AS kept_amount",
            "count(replaced_by) AS removed",
            "sum(if(replaced_by IS NULL, 0, contract_amount)) AS removed_amount",
        )
    )
    return survivors.join(contract_totals, "survivor_id", "left").selectExpr(
        "normal_form",
        "supplier_name",
        "removed_suppliers",
        "coalesce(kept, 0) AS contract_rows",
        "CAST(coalesce(kept_amount, 0) AS decimal(38,2)) AS contract_amount",
        "coalesce(removed, 0) AS removed_contracts",
        "CAST(coalesce(removed_amount, 0) AS decimal(38,2)) AS removed_amount",
    )
