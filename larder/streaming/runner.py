"""Helpers for running streaming queries with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.errors import OutOfOrderError
from larder.schemas import Table
from larder.settings import TriggerSettings
from larder.sources.scratch import scratch_scope
from larder.sources.store import Store

_STATE_COMPACTION_THRESHOLD = 32


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, pacing: TriggerSettings
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    if pacing.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pacing.files_per_batch)
    return reader.parquet(path)


def read_table_stream(store: Store, table: Table, pacing: TriggerSettings) -> DataFrame:
    """Read the table from ``data_dir`` as a streaming DataFrame."""
    # Use a glob pattern so that the path can be either a single file or a directory.
    return read_parquet_stream(
        store.spark, table, f"{store.data_dir}/{{{table.name}.parquet}}", pacing
    )


def run_batches(
    store: Store,
    stream_name: str,
    source: DataFrame,
    handler: Callable[[Store, DataFrame], object],
    output_tables: Sequence[Table],
    pacing: TriggerSettings,
) -> None:
    """Call ``handler`` on each micro-batch of ``source``; it may write each output table once.

    After a restart, Spark replays the unfinished batch with the same rows and batch ID, and the
    store skips any writes that the batch has already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(store.in_batch(stream_name, batch_id), batch_df)
        for table in output_tables:
            if pacing.compact_after or table.is_stream_state:
                store.compact(
                    table, pacing.compact_after or _STATE_COMPACTION_THRESHOLD
                )

    start_and_wait(
        store, stream_name, source.writeStream.foreachBatch(process_batch), pacing
    )


def enforce_line_order(
    stream_name: str, handler: Callable[[Store, DataFrame], object]
) -> Callable[[Store, DataFrame], None]:
    """Wrap ``handler`` to raise before any write unless line numbers increase across batches.

    Spark processes pending files in modification-time order. When deduplication keeps the first
    line per key, out-of-order files would otherwise silently change the result.
    """
    progress_table = Table(
        f"{stream_name}_progress", {"first_line": "bigint", "last_line": "bigint"}
    )

    def validate_and_process(store: Store, lines: DataFrame) -> None:
        line_range = lines.selectExpr(
            "min(line_no) AS first_line", "max(line_no) AS last_line"
        ).first()
        if line_range.first_line is None:
            return
        previous_range = store.read_or_empty(progress_table).first()
        # An identical range means that the batch is being replayed, which is allowed.
        if (
            previous_range not in (None, line_range)
            and line_range.first_line <= previous_range.last_line
        ):
            raise OutOfOrderError(
                f"line {line_range.first_line} arrived after line {previous_range.last_line};"
                " take files that are out of order in one batch, into a new work folder"
            )
        store.replace(
            progress_table,
            store.spark.sql("SELECT ?, ?", list(line_range)).toDF(
                *progress_table.columns
            ),
        )
        handler(store, lines)

    return validate_and_process


def start_and_wait(
    store: Store, stream_name: str, writer: DataStreamWriter, pacing: TriggerSettings
) -> None:
    """Start a streaming query from its checkpoint and wait for it to terminate.

    The checkpoint is stored alongside the tables in ``work_dir`` and must be kept with them.
    """
    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    checkpoint_dir = f"{store.work_dir}/checkpoints/{stream_name}"
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()
