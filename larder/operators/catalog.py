"""Cross join rows with a small lookup table, such as the food categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, from_json, isnull, lit, when
from pyspark.sql.types import ArrayType

INLINE_LIMIT = 1000


class LookupTable:
    """A lookup table that is expected to be small but works at any size.

    Up to ``inline_limit`` entries are inlined as an array literal and exploded without a shuffle.
    A larger table is hashed into shards of about that size and joined on the shard number.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT) -> None:
        self._entries = entries
        self._inline_limit = inline_limit
        head = entries.selectExpr("to_json(struct(*))").take(inline_limit + 1)
        self._head = [entry for (entry,) in head]

    @property
    def is_empty(self) -> bool:
        """Whether the table has no entries."""
        return not self._head

    def spread(self, df: DataFrame) -> DataFrame:
        """Repeat each row of ``df`` once per lookup entry, adding the entry's columns.

        Rows that already have a key (the lookup table's first column) pass through once, with nulls
        in the other lookup columns. This lets them share a shuffle with the rows to be expanded.
        """
        key, *value_columns = self._entries.columns
        if key not in df.columns:
            df = df.withColumn(key, lit(None))
        if len(self._head) <= self._inline_limit:
            entries_json = lit(f"[{','.join(self._head)}]")
            entries = from_json(entries_json, ArrayType(self._entries.schema))
            expanded = df.withColumn(
                "_entry", explode_outer(when(isnull(key), entries))
            )
        else:
            num_shards = self._entries.count() // self._inline_limit + 1
            shard_expr = f"explode_outer(if({key} IS NULL, sequence(0, {num_shards - 1}), NULL)) AS _shard"
            sharded = self._entries.selectExpr(
                "struct(*) AS _entry", f"pmod(hash({key}), {num_shards}) AS _shard"
            )
            expanded = df.selectExpr("*", shard_expr).join(sharded, "_shard", "left")
        return expanded.selectExpr(
            *(name for name in df.columns if name != key),
            f"coalesce({key}, _entry.{key}) AS {key}",
            *(f"_entry.{name}" for name in value_columns),
        ).filter(f"{key} IS NOT NULL")
