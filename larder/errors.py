"""Job exceptions and input validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class LarderError(ValueError):
    """Base exception for inputs or settings that prevent a job from producing a valid result."""


class SettingError(LarderError):
    """A setting has an unsupported value."""


class MissingColumnsError(LarderError):
    """An input is missing required columns."""


class NotEnoughDataError(LarderError):
    """An input is empty or too small for the job."""


class ConcurrentWriteError(LarderError):
    """Two jobs wrote to the same table concurrently."""


class OutOfOrderError(LarderError):
    """A stream received records that precede records it has already processed."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of ``columns``."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing_columns)}"
        )


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise ``NotEnoughDataError`` with ``message`` if ``df`` is empty. Reads at most one row."""
    if df.isEmpty():
        raise NotEnoughDataError(message)
