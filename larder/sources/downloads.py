"""Read CSV files from a file system into the downloads table.

A nationwide export can be far too large for a single task or column value. Spark's CSV reader
cannot split it, since titles contain line breaks, and does not support the legacy Korean encodings.
The file is therefore read as raw lines, which is splittable, and regrouped into pieces that each
repeat the header and end on a record boundary. Every piece carries the encodings that decode the
entire file, so a file is accepted or rejected as a whole.

Record boundaries can be found without decoding, since no supported encoding uses a quote, comma or
newline byte inside a multibyte character. The line reader strips the byte-order mark (BOM).
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from larder.errors import LarderError, SettingError
from larder.functions.sql import exprs
from larder.operators.tally import union_by_name
from larder.sources.csv_files import ANY_ENCODING, encodings_that_decode
from larder.sources.scratch import materialize
from larder.vocabulary import REQUIRED_HEADERS

LINES_PER_PIECE = 2000
MAX_RECORD_BYTES = 256 << 20

_BOM_LENGTH = 3
_RUN_KEY = ["kind", "file_name", "block", "run_no"]

# A run is a sequence of consecutive lines, parsed for both possible initial quote states:
#   opens: whether it ends inside a quoted field, given that it starts outside one.
#   stays_open: whether it ends inside a quoted field, given that it starts inside one.
#   closes_at: the byte offset of its first record end (0 if none), given that it starts inside one.
#   header: its first record, which is the CSV header if the run starts a file.
_RUN_SCHEMA = """kind string, file_name string, block bigint, run_no bigint, opens boolean,
    stays_open boolean, closes_at bigint, encodings bigint, bytes bigint, file_size bigint,
    header binary, text binary"""

# A quote opens a field only as its first character; an escaped (doubled) quote does not close it.
_CELL_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_COMPLETE_CELLS_PATTERN = re.compile(
    _CELL_PATTERN + rb"(?:[,\r\n]" + _CELL_PATTERN + rb")*+"
)


def read_downloads(
    spark: SparkSession,
    paths: Mapping[str, str],
    lines_per_piece: int = LINES_PER_PIECE,
    longest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the CSV files at ``paths`` (a file, directory or glob per kind) as a downloads table.

    ``file_id`` is assigned in order of kind and path. A file has one row per ``piece_no``, each
    with the file's ``encodings``. Raises an error naming the file if a quote stays open for more
    than ``longest_record`` bytes.
    """
    if unknown_kinds := sorted(set(paths) - set(REQUIRED_HEADERS)):
        raise SettingError(
            f"there is no kind of download called {', '.join(unknown_kinds)}"
        )
    dfs_by_kind = {
        kind: spark.read.text(path, lineSep="\n") for kind, path in paths.items()
    }
    lines_df = union_by_name(
        df.selectExpr(
            f"'{kind}' AS kind",
            "replace(_metadata.file_path, ':///', ':/') AS file_name",
            "_metadata.file_block_start AS block",
            "_metadata.file_size",
            "binary(value) AS line",
        )
        for kind, df in dfs_by_kind.items()
    )
    runs_df = materialize(
        lines_df.mapInArrow(partial(_split_into_runs, lines_per_piece), _RUN_SCHEMA)
    )
    split_points_df = materialize(_compute_split_points(runs_df.drop("text")))
    _validate_record_sizes(split_points_df, longest_record)

    # Zero-byte files produce no rows, so they appear only in the file listing.
    input_files = sorted(
        (kind, name) for kind, df in dfs_by_kind.items() for name in df.inputFiles()
    )
    file_rows = [
        (n, name.replace(":///", ":/"), kind)
        for n, (kind, name) in enumerate(input_files, 1)
    ]
    files_df = spark.createDataFrame(
        file_rows, "file_id bigint, file_name string, kind string"
    )
    return materialize(
        files_df.join(_pieces(runs_df, split_points_df), ["kind", "file_name"], "right")
        .unionByName(
            files_df.join(
                split_points_df, ["kind", "file_name"], "left_anti"
            ).selectExpr(
                "*", "X'' AS content", "1L AS piece_no", f"{ANY_ENCODING}L AS encodings"
            )
        )
        .select(*files_df.columns, "content", "piece_no", "encodings")
    )


def _split_into_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch))
    )
    for (*block_key, file_size), block_rows in groupby(
        rows, key=itemgetter(0, 1, 2, 3)
    ):
        run_no = 0
        while lines := [line + b"\n" for *_, line in islice(block_rows, length)]:
            text = b"".join(lines)
            header_start = len(text) - len(text.lstrip(b"\r\n"))
            ends, ends_if_quoted = (
                list(_find_record_ends(lines, quoted)) for quoted in (False, True)
            )
            header_end = next((end for end in ends if end > header_start), 0)
            run = dict(
                zip(_RUN_KEY, (*block_key, run_no), strict=True),
                opens=ends[-1:] != [len(text)],
                stays_open=ends_if_quoted[-1:] != [len(text)],
                closes_at=next(iter(ends_if_quoted), 0),
                encodings=encodings_that_decode(text),
                bytes=len(text),
                file_size=file_size,
                header=text[header_start:header_end],
                text=text,
            )
            yield pa.RecordBatch.from_pylist([run])
            run_no += 1


def _find_record_ends(lines: Sequence[bytes], in_quotes: bool) -> Iterator[int]:
    """Yield the byte offsets of line ends outside quotes, given the initial quote state."""
    offset = 0
    for line in lines:
        offset += len(line)
        if b'"' in line:
            in_quotes = not _COMPLETE_CELLS_PATTERN.fullmatch(
                b'"' + line if in_quotes else line
            )
        if not in_quotes:
            yield offset


def _compute_split_points(runs_df: DataFrame) -> DataFrame:
    """Compute the offset (``cut``), if any, at which a piece starts in each run.

    Uses only run metadata, to avoid shuffling the text. A run either resets the quote state to a
    known value, toggles it or preserves it. A line feed was appended to every line, so the file
    size is used to detect whether the last line originally had one.
    """
    file_window = "PARTITION BY kind, file_name"
    ordered_window = f"{file_window} ORDER BY block, run_no"
    over_cumulative = f"OVER ({ordered_window} ROWS UNBOUNDED PRECEDING)"
    over_preceding = (
        f"OVER ({ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    last_reset = f"last(if(opens = stays_open, int(opens) - flips, NULL)) IGNORE NULLS {over_preceding}"
    starts_quoted = f"(coalesce({last_reset}, 0) + flips) % 2 = 1"
    has_extra_newline = (
        f"sum(bytes) {over_cumulative} - file_size IN (1, 1 - {_BOM_LENGTH})"
    )
    return (
        runs_df.selectExpr(
            "*", f"count_if(opens AND NOT stays_open) {over_preceding} AS flips"
        )
        .selectExpr("*", f"int(if({starts_quoted}, nullif(closes_at, 0), 0)) AS cut")
        .selectExpr(
            *_RUN_KEY,
            "cut",
            "bytes",
            f"lead(bytes) OVER ({ordered_window}) IS NULL AND {has_extra_newline} AS padded",
            f"count(cut) {over_cumulative} AS piece_no",
            f"bit_and(encodings) OVER ({file_window}) AS encodings",
            f"coalesce(first(nullif(header, X'')) IGNORE NULLS {over_preceding}, X'') AS header",
        )
    )


def _validate_record_sizes(split_points_df: DataFrame, longest_record: int) -> None:
    unsplit_runs = split_points_df.filter("cut IS NULL").groupBy(
        "kind", "file_name", "piece_no"
    )
    oversized_df = unsplit_runs.agg(F.sum("bytes").alias("bytes")).filter(
        col("bytes") > longest_record
    )
    if row := oversized_df.first():
        raise LarderError(
            f"{row.file_name} has a quote that stays open for {row.bytes} bytes"
        )


def _pieces(runs_df: DataFrame, split_points_df: DataFrame) -> DataFrame:
    """Assemble runs into pieces, each with the header and the bytes up to the next split point."""
    piece_key = ["kind", "file_name", "piece_no"]
    joined_df = runs_df.select(*_RUN_KEY, "text").join(split_points_df, _RUN_KEY)
    joined_df = joined_df.withColumn(
        "text", expr("substr(text, 1, int(bytes) - int(padded))")
    )
    starts_df = joined_df.filter("cut IS NOT NULL").selectExpr(
        *piece_key, "encodings", "concat(header, substr(text, cut + 1)) AS start"
    )
    continuation_expr = (
        "struct(block, run_no, substr(text, 1, coalesce(cut, length(text))) AS text)"
    )
    ends_df = (
        joined_df.filter("cut IS NULL OR cut > 0")
        .groupBy(
            *exprs("kind", "file_name", "piece_no - int(cut IS NOT NULL) AS piece_no")
        )
        .agg(expr(f"sort_array(collect_list({continuation_expr})).text AS ends"))
    )
    content_expr = (
        "coalesce(aggregate(ends, start, (piece, text) -> concat(piece, text)), start)"
    )
    return starts_df.join(ends_df, piece_key, "left").selectExpr(
        *piece_key, "encodings", f"{content_expr} AS content"
    )
