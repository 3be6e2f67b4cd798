"""Convert legacy ARC archives to WARC with payload deduplication.

The first pass extracts capture metadata and payload hashes, and selects one original per hash.
The second pass rewrites each ARC file as one WARC file, preserving record order and replacing
duplicates with revisit records. Payloads are never grouped or shuffled by content, regardless of
how many captures share one.
"""

import hashlib
import ipaddress
from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote_from_bytes
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from larder.functions.sql import exprs
from larder.llm.arc import TRUNCATED, UNREADABLE, ArcRecord, parse_arc_records
from larder.llm.archive_files import (
    compress_gzip_member,
    read_archive_files,
    write_archive_files,
)
from larder.llm.warc import (
    HTTP_RESPONSE,
    extract_http_head,
    sha1_digest,
    build_warc_record,
)
from larder.operators.keyed import join_skewed_lookup
from larder.session import enable_skew_join_optimization
from larder.sources.scratch import materialize, scratch_scope

# Standard WARC profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# ARC v2 header fields with no WARC equivalent, mapped to extension fields.
_EXTENSION_FIELDS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}

_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "ordinal": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_hash": pa.binary(),
    }
)


def convert_arc_to_warc(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    min_revisit_bytes: int = 0,
    precedence: str = "date",
) -> None:
    """Convert each ARC file under ``input_path`` to a ``.warc.gz`` file in a new ``output_dir``.

    Version blocks map to ``warcinfo`` records, HTTP captures to ``response``, other captures to
    ``resource`` and unreadable bytes to ``metadata``, so no data is lost. Incomplete captures are
    marked as truncated. Record ids are derived from file path and record position, so they are
    deterministic across runs. Empty input files produce no output.

    Complete HTTP captures with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: one remains a ``response`` and the rest become ``revisit`` records that refer to
    it. The original is the capture with the lowest ``precedence``, a SQL expression over ``date``,
    ``url``, ``http_head``, ``path`` and ``ordinal``. Nulls sort last, and ties are broken by URL,
    path and position in ascending order.
    """
    enable_skew_join_optimization(spark)
    files_df = read_archive_files(spark, input_path)
    with scratch_scope():
        captures_df = materialize(
            files_df.mapInArrow(_extract_captures, from_arrow_schema(_CAPTURE_SCHEMA))
        )
        candidates_df = captures_df.where(col("payload_bytes") >= min_revisit_bytes)
        files_with_revisits_df = files_df.join(
            materialize(_find_revisits_by_file(candidates_df, precedence)),
            "path",
            "left",
        )
        write_archive_files(
            files_with_revisits_df.mapInArrow(_convert_batches, "content binary"),
            output_dir,
            ".warc.gz",
        )


def _find_revisits_by_file(captures_df: DataFrame, precedence: str) -> DataFrame:
    ranked_df = captures_df.withColumn("rank", expr(precedence))
    original_sql = (
        "min(struct(rank IS NULL AS is_unranked, rank, url, path, ordinal, date))"
    )
    groups_df = ranked_df.groupBy("payload_hash").agg(
        *exprs(f"{original_sql} AS first", "count(*) AS size")
    )
    originals_df = groups_df.where("size > 1").selectExpr(
        "payload_hash",
        "struct(first.path, first.ordinal, first.url, first.date) AS original",
    )
    duplicates_df = join_skewed_lookup(
        captures_df, originals_df, ["payload_hash"]
    ).where("path != original.path OR ordinal != original.ordinal")
    return duplicates_df.groupBy("path").agg(
        expr("collect_list(struct(ordinal, original)) AS revisits")
    )


def _extract_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield metadata and payload hashes for complete HTTP captures.

    Uses SHA-256 because SHA-1 has known collisions.
    """
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = []
            for ordinal, record in enumerate(parse_arc_records(content.as_py())):
                if not record.damage and (http_head := extract_http_head(record.block)):
                    payload = memoryview(record.block)[len(http_head) :]
                    capture_fields = (
                        path,
                        ordinal,
                        _target_uri(record),
                        _format_timestamp(record),
                    )
                    content_fields = (
                        http_head.decode("latin-1"),
                        len(payload),
                        hashlib.sha256(payload).digest(),
                    )
                    rows.append((*capture_fields, *content_fields))
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_CAPTURE_SCHEMA))
            )


def _convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content, revisits in zip(
            batch["path"], batch["content"], batch["revisits"]
        ):
            originals = {
                revisit["ordinal"]: revisit["original"]
                for revisit in revisits.as_py() or ()
            }
            gzip_members = [
                compress_gzip_member(
                    _to_warc_record(
                        record,
                        _record_id(path.as_py(), ordinal),
                        originals.get(ordinal),
                    )
                )
                for ordinal, record in enumerate(parse_arc_records(content.as_py()))
            ]
            if gzip_members:
                yield pa.record_batch({"content": [b"".join(gzip_members)]})


def _to_warc_record(record: ArcRecord, record_id: str, original: dict | None) -> bytes:
    """Convert an ARC record to WARC, producing a revisit record if ``original`` is provided."""
    block = record.block
    if record.damage == UNREADABLE:
        record_type = "metadata"
        fields = {"Content-Type": "application/octet-stream"}
    elif record.is_description:
        record_type = "warcinfo"
        fields = {"Content-Type": "text/plain"}
    else:
        http_head = extract_http_head(block)
        record_type = "response" if http_head else "resource"
        fields = {
            "WARC-Target-URI": _target_uri(record),
            "WARC-IP-Address": _get_ip_address(record),
            "WARC-Payload-Digest": sha1_digest(memoryview(block)[len(http_head) :]),
            "Content-Type": (
                HTTP_RESPONSE
                if http_head
                else _get_header_field(record, "content_type")
            ),
            **{
                warc_field: _get_header_field(record, arc_field)
                for arc_field, warc_field in _EXTENSION_FIELDS.items()
            },
        }
        if original is not None:
            record_type, block = "revisit", http_head
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(original["path"], original["ordinal"])
            fields["WARC-Refers-To-Target-URI"] = original["url"]
            fields["WARC-Refers-To-Date"] = original["date"]
    if record.damage == TRUNCATED:
        fields["WARC-Truncated"] = "unspecified"
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_timestamp(record),
    }
    return build_warc_record({**required_fields, **fields}, block)


def _record_id(path: str, ordinal: int) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{path}#{ordinal}').urn}>"


def _format_timestamp(record: ArcRecord) -> str:
    return f"{record.captured_at.isoformat()}Z"


def _target_uri(record: ArcRecord) -> str:
    return quote_from_bytes(record.fields["url"], safe=punctuation)


def _get_header_field(record: ArcRecord, name: str) -> str | None:
    """Return a header field as printable ASCII, or None if missing, empty or ``-`` (unknown)."""
    value = record.fields.get(name, b"-")
    return (
        None
        if value in (b"", b"-")
        else quote_from_bytes(value, safe=punctuation + " ")
    )


def _get_ip_address(record: ArcRecord) -> str | None:
    try:
        address = ipaddress.ip_address(record.fields["ip"].decode("latin-1"))
    except ValueError:
        return None
    return None if address.is_unspecified else str(address)
