"""Global row numbering without moving all rows to a single partition."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit

from larder.functions.sql import exprs
from larder.sources.scratch import checkpoint_partitions


def with_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort ``df`` by ``sort_cols`` and prepend a consecutive, 1-based ``position`` column.

    After the sort, each partition holds a contiguous range of rows. Only one summary row per
    partition is collected, and the row counts determine each partition's starting position.
    """
    sorted_df = checkpoint_partitions(
        df.orderBy(*sort_cols).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(*exprs("min(_serial)", "count(*)")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    position = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = position - first_row_id
        position += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    numbered = sorted_df.select((col("_serial") + offset).alias("position"), "*")
    return numbered.drop("_slice", "_serial")
