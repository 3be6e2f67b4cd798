"""Key-based operations: deduplication, name lookups, surrogate ids and upserts."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from larder.errors import require_columns
from larder.functions.sql import exprs
from larder.functions.text import trim_white_space
from larder.schemas import Table
from larder.session import get_shuffle_partitions

_ID_BUCKETS_PER_PARTITION = 8
_MAX_IN_LIST_SIZE = 1000
_MAX_ROWS_PER_TASK = 1_000_000


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, treating null keys as equal.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle.
    """
    return _deduplicate_by_key(df, key_cols, order, "min")


def last_per_key(df: DataFrame, key_cols: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _deduplicate_by_key(df, key_cols, order, "max")


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: str, agg_func: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name != order and name not in key_cols]
    agg_exprs = [f"{agg_func}_by({name}, {order}) AS {name}" for name in value_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        *exprs(f"{agg_func}({order}) AS {order}", *agg_exprs)
    )
    return deduplicated.selectExpr(*df.columns)


def repartition_by_school(df: DataFrame, max_output_rows: int = 0) -> DataFrame:
    """Repartition daily or monthly aggregates by school ahead of a fan-out.

    The partition count is explicit, since Spark would otherwise coalesce partitions based on their
    size before the fan-out. It scales with ``max_output_rows``, the fan-out's maximum row count.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(max_output_rows / _MAX_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, "school_id")


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with one row per key.

    Spark splits a skewed key only if both sides of the join come directly from a shuffle, and it
    would not reshuffle a lookup that was just grouped by the join key. Passing the lookup through
    a generator hides its partitioning from the planner. A small lookup is still broadcast.
    """
    return df.join(lookup.selectExpr("inline(array(struct(*)))"), list(key_cols), how)


def build_name_lookup(
    master: DataFrame, name_col: str, id_col: str, *extra_cols: str
) -> DataFrame:
    """Build a lookup from a master table by trimmed name, keeping the highest id per name."""
    trimmed = master.select(
        trim_white_space(name_col).alias(name_col), id_col, *extra_cols
    )
    return last_per_key(trimmed, [name_col], id_col)


def collect_distinct_dates(df: DataFrame, date_expr: str) -> list[date]:
    """Collect sorted distinct dates. The result is bounded by the date range, not the row count."""
    return sorted(day for (day,) in df.selectExpr(date_expr).distinct().collect())


def prune_by_batch_dates(
    target: DataFrame, batch: DataFrame, date_col: str
) -> DataFrame:
    """Filter ``target`` to rows that may share a date with the batch, using predicate pushdown."""
    dates = [f"DATE '{day}'" for day in collect_distinct_dates(batch, date_col)] or [
        "NULL"
    ]
    if len(dates) > _MAX_IN_LIST_SIZE:
        return target.filter(f"{date_col} >= {dates[0]} AND {date_col} <= {dates[-1]}")
    return target.filter(f"{date_col} IN ({', '.join(dates)})")


def prune_by_batch_ids(target: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Filter ``target`` to rows that may share an id with the batch, using predicate pushdown.

    Uses an IN list, falling back to a min/max range when there are too many ids.
    """
    ids = [
        value
        for (value,) in batch.select(id_col).distinct().head(_MAX_IN_LIST_SIZE + 1)
    ]
    if len(ids) > _MAX_IN_LIST_SIZE:
        return target.filter(
            col(id_col).between(*batch.agg(F.min(id_col), F.max(id_col)).first())
        )
    return target.filter(f"{id_col} IN ({', '.join(map(str, ids)) or 'NULL'})")


def semi_join_batch(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows that match ``batch``, which must be unique on ``key_cols``.

    Joining a small batch to a large table would shuffle the table. With the batch on the right,
    Spark can broadcast it if it is small enough and filter the table during the scan.
    """
    return join_skewed_lookup(
        target, batch.selectExpr(*key_cols), key_cols, "left_semi"
    )


def anti_join_on_key(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``, which may have duplicate keys."""
    return df.join(other.selectExpr(*key_cols).distinct(), list(key_cols), "left_anti")


def with_exists_flag(
    df: DataFrame, target: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's key exists in ``target`` and null otherwise."""
    return join_skewed_lookup(
        df,
        target.selectExpr(*key_cols, f"true AS {flag_col}").distinct(),
        key_cols,
        "left",
    )


def assign_surrogate_ids(df: DataFrame, target: DataFrame, table: Table) -> DataFrame:
    """Assign each row a unique id greater than the maximum id in ``target``.

    Rows are hashed by key into N buckets, and bucket k assigns the offsets k, k + N, k + 2N and so
    on. This avoids numbering all rows in one task, leaves few gaps, and is deterministic across
    task retries. ``df`` must be unique on the table's key.
    """
    id_col = table.id_column
    key_sql = ", ".join(table.key)
    num_buckets = get_shuffle_partitions(df.sparkSession) * _ID_BUCKETS_PER_PARTITION
    bucket = f"pmod(xxhash64({key_sql}), {num_buckets})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {key_sql})"
    max_id = target.selectExpr(f"coalesce(max({id_col}), 0L)").scalar()
    new_id = max_id + expr(f"({row_number} - 1L) * {num_buckets} + {bucket} + 1")
    return df.withColumn(id_col, new_id)


def find_existing_rows(batch: DataFrame, target: DataFrame, table: Table) -> DataFrame:
    """Return the ``target`` rows whose key is in ``batch``. Batch keys must be unique."""
    if table.dated_by:
        target = prune_by_batch_dates(target, batch, table.dated_by)
    return semi_join_batch(target, batch, table.key)


def find_rows_to_insert(batch: DataFrame, target: DataFrame, table: Table) -> DataFrame:
    """Return the ``batch`` rows with new keys (insert-or-ignore). Batch keys must be unique."""
    return anti_join_on_key(batch, find_existing_rows(batch, target, table), table.key)


def merge_by_key(
    batch: DataFrame,
    target: DataFrame,
    table: Table,
    keep_untouched: bool = True,
    order: str | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` on the table's key, recording the outcome in ``action``.

    An ``'updated'`` row takes all its values from the batch, including nulls, but keeps its id and
    ``created_at``. An ``'inserted'`` row gets a new id. Other rows are ``'kept'``, or omitted if
    ``keep_untouched`` is false. If the batch may have duplicate keys, pass ``order`` to keep the
    row with the highest value in that column.

    Ids are generated only for inserted rows. Existing rows go through a single join, in which
    Spark can split skewed keys.
    """
    immutable_cols = (table.id_column, *table.key, "created_at")
    value_cols = [name for name in table.columns if name not in immutable_cols]
    require_columns(batch, [*table.key, *value_cols], f"the batch for {table.name}")
    if order is not None:
        batch = last_per_key(batch, table.key, order)
    incoming = batch.selectExpr(
        *table.key, f"struct({', '.join(value_cols)}) AS incoming"
    )
    existing = target if keep_untouched else find_existing_rows(batch, target, table)
    merged = join_skewed_lookup(existing, incoming, table.key, "left").selectExpr(
        table.id_column,
        *table.key,
        *(
            f"if(incoming IS NULL, {name}, incoming.{name}) AS {name}"
            for name in value_cols
        ),
        "created_at",
        "if(incoming IS NULL, 'kept', 'updated') AS action",
    )
    inserts = anti_join_on_key(incoming, existing, table.key).selectExpr(
        *table.key,
        "incoming.*",
        "current_timestamp() AS created_at",
        "'inserted' AS action",
    )
    return merged.unionByName(assign_surrogate_ids(inserts, target, table))
