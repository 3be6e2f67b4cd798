"""Web archive I/O (uncompressed or gzipped per record) on any Spark-supported file system."""

import io
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring, when

from larder.sources.folders import rename

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 8 << 10


class ArchiveStream:
    """Archive byte stream with incremental decompression. Corrupt gzip data ends the stream."""

    def __init__(self, content: bytes) -> None:
        self._chunks = (
            _decompress_gzip(content)
            if content.startswith(_GZIP_MAGIC)
            else iter([content])
        )
        self._chunk = io.BytesIO()
        self.is_corrupt = False

    def line(self) -> bytes:
        """Read the next line, including its terminator. Return empty bytes at EOF."""
        parts = [self._chunk.readline()]
        while not parts[-1].endswith(b"\n") and self._advance():
            parts.append(self._chunk.readline())
        return b"".join(parts)

    def take(self, length: int) -> bytes:
        """Read up to ``length`` bytes. An oversized length does not allocate extra memory."""
        parts = [self._chunk.read(length)]
        while (length := length - len(parts[-1])) and self._advance():
            parts.append(self._chunk.read(length))
        return b"".join(parts)

    def _advance(self) -> bool:
        try:
            self._chunk = io.BytesIO(next(self._chunks))
        except StopIteration:
            return False
        except zlib.error:
            self.is_corrupt = True
            return False
        return True


def _decompress_gzip(content: bytes) -> Iterator[bytes]:
    """Decompress concatenated gzip members, using small chunks to suit single-record members."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (chunk := content[offset : offset + _CHUNK_BYTES]):
                raise zlib.error("the last gzip member is cut off")
            yield decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)


def compress_gzip_member(record: bytes) -> bytes:
    """Compress a record as a separate gzip member so readers can seek to it."""
    return zlib.compress(record, level=1, wbits=31)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files into ``path`` and ``content`` columns. Each must be under 2 GB."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select("path", "content")


def write_archive_files(archives_df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each gzipped ``content`` value to a ``part-*<suffix>`` file in a new ``output_dir``.

    Uses Spark's text writer so failed or retried tasks leave no partial output. The writer appends
    a line separator to each row, so the last gzip member's trailing zero byte is stripped and then
    restored as the separator. A member of 16 MiB or more does not end in a zero byte, so an empty
    member is appended after it.
    """
    content = col("content")
    empty_member_prefix = lit(compress_gzip_member(b"")[:-1])
    without_last_byte = substring(content, 1, F.length(content) - 1)
    ends_in_zero = substring(content, -1, 1) == lit(b"\0")
    output_col = when(ends_in_zero, without_last_byte).otherwise(
        concat(content, empty_member_prefix)
    )
    writer = archives_df.select(output_col.cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    spark = archives_df.sparkSession
    # An empty first partition produces an empty file, which the binaryFile reader skips.
    output_files_df = spark.read.format("binaryFile").load(output_dir)
    for (file_name,) in output_files_df.select("_metadata.file_name").collect():
        rename(
            spark,
            f"{output_dir}/{file_name}",
            f"{output_dir}/{file_name.removesuffix('.txt')}{suffix}",
        )
