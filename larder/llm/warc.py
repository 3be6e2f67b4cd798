"""Writing and reading WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.archive_files import ArchiveStream, read_archive_files

HTTP_RESPONSE = "application/http;msgtype=response"

# Output columns copied directly from WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "is_intact": pa.bool_(),
    }
)
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000


def extract_http_head(block: bytes) -> bytes:
    """Return the status line and headers, or empty bytes if ``block`` is not an HTTP response."""
    end = block.startswith(b"HTTP/") and _END_OF_HTTP_HEAD.search(block)
    return block[: end.end()] if end else b""


def sha1_digest(data: bytes) -> str:
    """Return the conventional WARC digest: ``sha1:`` followed by the base32-encoded hash."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record with the non-null ``fields``, adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def parse_warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (by lowercase name) and block, skipping lines outside records."""
    stream = ArchiveStream(content)
    while line := stream.line():
        if not line.startswith(b"WARC/"):
            continue
        fields, name = {}, None
        while (line := stream.line().decode(errors="replace")).strip():
            if line[0] in " \t" and name is not None:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        yield fields, stream.take(
            int(length) if length.isdecimal() and len(length) < 19 else 0
        )


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files at or under ``path``, one row per record.

    ``is_intact`` is true if the block matches its declared length and its base32 SHA-1 digest, if
    it has one. Missing fields are null. If ``with_payloads`` is false, ``payload`` is null.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for fields, block in parse_warc_records(content.as_py()):
                    rows.append(
                        {
                            "path": file_path,
                            **_record_to_row(fields, block, with_payloads),
                        }
                    )
                    batch_bytes += len(block)
                    if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return read_archive_files(spark, path).mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    head = extract_http_head(block) if is_http else b""
    digest = fields.get("warc-block-digest", "")
    digest_mismatch = re.fullmatch(
        "sha1:[A-Z2-7]{32}", digest
    ) and digest != sha1_digest(block)
    return {
        **{column: fields.get(name) for column, name in _FIELD_COLUMNS.items()},
        "http_head": head.decode("latin-1"),
        "payload_bytes": len(block) - len(head),
        "payload": block[len(head) :] if with_payload else None,
        "is_intact": fields.get("content-length") == str(len(block))
        and not digest_mismatch,
    }
