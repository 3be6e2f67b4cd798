"""Helpers for summaries that must report every case, including those with no matching rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def aggregate_to_rows(df: DataFrame, row_specs: Iterable[Sequence[str]]) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row for each of ``row_specs``.

    Each spec lists SQL expressions (constants and aggregates), and all specs must use the same
    aliases. Each task pre-aggregates to one row. An empty input still yields a row for every spec.
    """
    structs = ", ".join(f"struct({', '.join(spec)})" for spec in row_specs)
    return df.selectExpr(f"array({structs}) AS lines").selectExpr("inline(lines)")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from any plan."""
    row = lit(None).cast(StructType.fromDDL(ddl)).alias("row")
    return spark.range(0).limit(0).select(row).select("row.*")
