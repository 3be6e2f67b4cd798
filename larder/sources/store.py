"""A table store backed by Parquet directories.

``<data_dir>/<table>.parquet`` holds a table's initial data and is read-only. Each write goes to a
new directory under ``<work_dir>/tables/<table>/`` and is committed by creating an empty marker
file of the same name in the sibling ``_committed`` directory. As a result, loads are incremental,
failed writes are never visible, and previously read DataFrames keep a consistent snapshot. Each
table supports only one writer at a time.

Writes are range-partitioned by the table's date or clustering column, so readers that filter on
that column can skip files using Parquet statistics.
"""

from __future__ import annotations

import copy
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larder.errors import ConcurrentWriteError, require_columns
from larder.metering import RowCounter
from larder.operators.keyed import last_per_key, assign_surrogate_ids
from larder.operators.tally import create_empty_df
from larder.schemas import Table
from larder.session import (
    run_concurrently,
    get_shared_dir,
    enable_skew_join_optimization,
)
from larder.sources import folders

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

_COMMIT_MARKER_DIR = "_committed"
_COMMIT_NUMBER_DIGITS = 9


@dataclass(frozen=True)
class Commit:
    """Metadata for one table write: its sequence number, write mode and source micro-batch."""

    table: Table
    number: int
    mode: str
    batch: str
    attempt: str

    @property
    def folder_name(self) -> str:
        return f"commit={self.number:0{_COMMIT_NUMBER_DIGITS}}.{self.mode}.{self.batch}.{self.attempt}"

    @property
    def stream(self) -> str:
        return self.batch.rpartition("-")[0]

    @classmethod
    def from_folder_name(cls, table: Table, name: str) -> Commit:
        number, mode, batch, attempt = name.removeprefix("commit=").split(".")
        return cls(table, int(number), mode, batch, attempt)


@dataclass(frozen=True)
class StagedWrite:
    """Written rows that are not visible to readers until ``Store.publish`` commits them."""

    commit: Commit
    rows: DataFrame


class Store:
    """Reads and writes the declared tables.

    Without a ``work_dir``, writes go to a new directory under ``spark.checkpoint.dir``, making it
    a dry run. Pass the same ``work_dir`` to successive jobs to persist their changes.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        enable_skew_join_optimization(spark)
        if work_dir is None:
            work_dir = (
                f"{get_shared_dir(spark)}/larder/runs/{folders.generate_unique_name()}"
            )
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.work_dir = str(work_dir).rstrip("/")
        self._batch = ""
        self._first_contents: dict[Table, DataFrame] = {}

    def exists(self, table: Table) -> bool:
        """Return whether the table has initial data or any commits."""
        return self.is_written(table) or self.has_first_contents(table)

    def is_written(self, table: Table) -> bool:
        """Return whether the table has any commits in ``work_dir``."""
        return any(self._history(table))

    def has_first_contents(self, table: Table) -> bool:
        """Return whether the table has initial data in ``data_dir``."""
        return folders.exists(self.spark, self._origin(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current state. Raises if a required column is missing."""
        snapshot, deltas = self._live_commits(table)
        base_df = None
        if snapshot:
            base_df = self._rows_of([snapshot])
        elif not deltas or self.has_first_contents(table):
            base_df = self.read_first_contents(table)
        if not deltas:
            return base_df

        has_upserts = any(commit.mode == UPSERT for commit in deltas)
        if has_upserts and len(deltas) > 1:
            changes_df = self._latest_versions(table, deltas)
        else:
            changes_df = self._rows_of(deltas)
        if base_df is None:
            return changes_df
        if has_upserts:
            base_df = base_df.join(changes_df, table.identity, "left_anti")
        return changes_df.unionByName(base_df)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables concurrently and return them in the order given."""
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def read_by_table(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read each distinct table once and return the DataFrames keyed by table."""
        unique_tables = list(dict.fromkeys(tables))
        return dict(zip(unique_tables, self.read_all(*unique_tables), strict=True))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table.ddl)
        )

    def read_first_contents(self, table: Table) -> DataFrame:
        """Read the table's initial data from ``data_dir``, ignoring any commits."""
        if table not in self._first_contents:
            source_df = self.spark.read.parquet(self._origin(table))
            self._first_contents[table] = _select_declared_columns(table, source_df)
        return self._first_contents[table]

    def written_by(
        self, stream: str, table: Table, extra_columns: str = ""
    ) -> DataFrame:
        """Read the rows committed by ``stream``, including ``extra_columns`` (a DDL string)."""
        paths = [
            self._path(commit)
            for commit in self._history(table)
            if commit.stream == stream
        ]
        schema = f"{table.ddl}, {extra_columns}" if extra_columns else table.ddl
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def snapshot_folder(self, table: Table) -> str | None:
        """Return the directory of the table's latest ``replace`` commit, if any."""
        snapshot, _ = self._live_commits(table)
        return snapshot and self._path(snapshot)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self.publish(self.stage(table, df, REPLACE))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self.publish(self.stage(table, df, APPEND))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df``, matching on ``table.identity``, and return the written rows."""
        return self.publish(self.stage(table, df, UPSERT))

    def stage(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        counts: Mapping[str, str] | None = None,
    ) -> StagedWrite:
        """Cast ``df`` to the table's schema and write it without committing.

        Undeclared columns, such as the source line number, are kept in the files and in the
        returned rows, but ``read`` omits them. Surrogate IDs are assigned if ``df`` lacks the
        table's ID column. Logs the total row count and the number of rows matching each entry
        in ``counts`` (a mapping of label to SQL predicate).
        """
        if table.id_column and table.id_column not in df.columns:
            df = assign_surrogate_ids(df, self._with_highest_id(table), table)
        df = _conform_to_schema(table, df)
        commit = Commit(
            table, self._next_number(table), mode, self._batch, uuid4().hex[:8]
        )
        if existing_commit := self._already_committed(commit):
            commit = existing_commit
        else:
            label = "rows inserted" if mode == APPEND else "rows written"
            with RowCounter(table.name) as counter:
                predicates = {label: "true", **(counts or {})}
                counted_df = counter.count_where(
                    _repartition_by_cluster_key(table, df), predicates
                )
                counted_df.write.parquet(self._path(commit))
        return StagedWrite(
            commit, self.spark.read.schema(df.schema).parquet(self._path(commit))
        )

    def publish(self, staged: StagedWrite) -> DataFrame:
        """Atomically commit a staged write."""
        commit, table = staged.commit, staged.commit.table
        marker = f"{self._folder(table)}/{_COMMIT_MARKER_DIR}/{commit.folder_name}"
        if not folders.exists(self.spark, marker):
            if commit.number != self._next_number(table):
                raise ConcurrentWriteError(
                    f"another job wrote {table.name} meanwhile; run again"
                )
            folders.touch(self.spark, marker)
            log.info("%s: committed %s", table.name, self._path(commit))
        return staged.rows

    def in_batch(self, stream: str, batch_id: int) -> Store:
        """Return a view of this store for one micro-batch, which may write each table once.

        Writes are idempotent: if the batch is replayed after a restart, an already committed
        write is skipped and returns the rows from the original commit.
        """
        batch_store = copy.copy(self)
        batch_store._batch = f"{stream}-{batch_id}"
        return batch_store

    def compact(self, table: Table, min_changes: int = 1) -> bool:
        """Rewrite the table as one snapshot if it has at least ``min_changes`` delta commits."""
        if len(self._live_commits(table)[1]) < min_changes:
            return False
        df = self.read(table)
        if table.additive:
            group_columns = [
                name for name in table.columns if name not in table.additive
            ]
            df = df.groupBy(group_columns).agg(
                *(F.sum(name).alias(name) for name in table.additive)
            )
        self.replace(table, df)
        return True

    def _origin(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def _folder(self, table: Table) -> str:
        return f"{self.work_dir}/tables/{table.name}"

    def _path(self, commit: Commit) -> str:
        return f"{self._folder(commit.table)}/{commit.folder_name}"

    def _history(self, table: Table) -> Iterator[Commit]:
        """Yield the table's commits, newest first."""
        for name in folders.list_names_descending(
            self.spark, f"{self._folder(table)}/{_COMMIT_MARKER_DIR}"
        ):
            yield Commit.from_folder_name(table, name)

    def _next_number(self, table: Table) -> int:
        return next((commit.number for commit in self._history(table)), 0) + 1

    def _already_committed(self, attempt: Commit) -> Commit | None:
        """Return this batch's existing commit, if any. Streams only replay their latest batch."""
        if not attempt.batch:
            return None
        stream_commits = (
            commit
            for commit in self._history(attempt.table)
            if commit.stream == attempt.stream
        )
        latest = next(stream_commits, None)
        return latest if latest and latest.batch == attempt.batch else None

    def _live_commits(self, table: Table) -> tuple[Commit | None, list[Commit]]:
        """Return the latest ``replace`` commit, if any, and the delta commits after it."""
        deltas = []
        for commit in self._history(table):
            if commit.mode == REPLACE:
                return commit, deltas
            deltas.append(commit)
        return None, deltas

    def _rows_of(self, commits: list[Commit]) -> DataFrame:
        return self.spark.read.schema(commits[0].table.ddl).parquet(
            *map(self._path, commits)
        )

    def _with_highest_id(self, table: Table) -> DataFrame:
        """Return rows that include the max ID. Deltas give a lower bound to skip older files."""
        df, (_, deltas) = self.read_or_empty(table), self._live_commits(table)
        if not deltas:
            return df
        lower_bound = (
            self._rows_of(deltas).selectExpr(f"max({table.id_column})").first()[0]
        )
        return (
            df
            if lower_bound is None
            else df.filter(f"{table.id_column} >= {lower_bound}")
        )

    def _latest_versions(self, table: Table, deltas: list[Commit]) -> DataFrame:
        versions = (
            self.spark.read.schema(f"{table.ddl}, commit string")
            .option("basePath", self._folder(table))
            .parquet(*map(self._path, deltas))
            .withColumn("commit", expr(f"int(left(commit, {_COMMIT_NUMBER_DIGITS}))"))
        )
        return last_per_key(versions, table.identity, "commit").drop("commit")


def _select_declared_columns(table: Table, df: DataFrame) -> DataFrame:
    input_columns = df.columns
    if input_columns == list(table.columns):
        return df
    require_columns(df, table.required, table.name)
    return df.selectExpr(
        *(
            name if name in input_columns else f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
    )


def _repartition_by_cluster_key(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition by the clustering column, adding ``table.identity`` to split hot keys."""
    column = table.clustered_by or table.dated_by
    if column is None:
        return df
    return df.repartitionByRange(column, *table.identity).sortWithinPartitions(column)


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    required_columns = (name for name in table.columns if name not in table.defaults)
    require_columns(df, required_columns, table.name)
    input_columns = df.columns
    cast_exprs = [
        f"CAST({name if name in input_columns else table.defaults[name]} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return df.selectExpr(
        *cast_exprs, *(name for name in input_columns if name not in table.columns)
    )
