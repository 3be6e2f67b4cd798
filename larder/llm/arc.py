"""ARC v1 and v2 parser. Each record is a header line followed by a block of the declared length."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from larder.llm.archive_files import ArchiveStream

TRUNCATED, UNREADABLE = "truncated", "unreadable"

# Header line patterns by ARC version. Legacy crawlers left spaces in URLs and content types, so
# fields are matched relative to the date and the end of the line.
_SHARED_FIELDS = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_V2_FIELDS = rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_SHARED_FIELDS + _LENGTH_FIELD),
    2: re.compile(_SHARED_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}
_FILEDESC_PREFIX = b"filedesc:"


class ArcRecord(NamedTuple):
    """An ARC record: header ``fields``, content ``block`` and an optional ``damage`` error code."""

    fields: dict[str, bytes]
    block: bytes
    damage: str | None = None

    @property
    def is_description(self) -> bool:
        """Whether this record is the file's version block (``filedesc:``)."""
        return self.fields.get("url", b"").startswith(_FILEDESC_PREFIX)

    @property
    def captured_at(self) -> datetime:
        """Capture time in UTC. Missing seconds default to zero, invalid dates to the Unix epoch."""
        digits = self.fields.get("date", b"").ljust(14, b"0").decode()
        try:
            return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
        except ValueError:
            return datetime(1970, 1, 1)


def parse_arc_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files, uncompressed or gzipped.

    Each version block sets the format of subsequent header lines. A block shorter than its declared
    length is marked ``TRUNCATED``. Unparseable lines are collected into an ``UNREADABLE`` record
    until the next valid header. Corrupt gzip data stops parsing with a final ``UNREADABLE`` record.
    """
    stream = ArchiveStream(content)
    version = 1
    unparsed_lines = []
    while line := stream.line():
        if line.startswith(_FILEDESC_PREFIX):
            header = _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[
                1
            ].fullmatch(line)
        else:
            header = _HEADER_PATTERNS[version].fullmatch(line)
        if header is None:
            if unparsed_lines or line.strip():
                unparsed_lines.append(line)
            continue
        if unparsed_lines:
            yield ArcRecord({}, b"".join(unparsed_lines), UNREADABLE)
            unparsed_lines = []
        length = int(header["length"])
        block = stream.take(length)
        record = ArcRecord(
            header.groupdict(), block, TRUNCATED if len(block) < length else None
        )
        if record.is_description:
            version = 2 if block.startswith(b"2 ") else 1
        yield record
    if unparsed_lines or stream.is_corrupt:
        yield ArcRecord({}, b"".join(unparsed_lines), UNREADABLE)
