"""Strict date parsing for the source exports. Invalid dates return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, month, weekday

# Supported year range. This also bounds the length of every daily or monthly series.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
_DATE_PATTERN = (
    r"^[0-9]{4}([-/.]?)[0-9]{2}\1[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def _parse_date_with_pattern(
    column: str, pattern: str, month_at: str, day_at: str
) -> Column:
    year = f"substr({column}, 1, 4)"
    date_parts = (
        f"{year}, substr({column}, {month_at}, 2), substr({column}, {day_at}, 2)"
    )
    return expr(f"""
        CASE WHEN {column} RLIKE r'{pattern}'
                  AND {year} >= '{FIRST_YEAR}' AND {year} <= '{LAST_YEAR}'
             THEN try_cast(concat_ws('-', {date_parts}) AS date) END""")


def parse_compact_date(column: str) -> Column:
    """Parse a trimmed string in strict yyyyMMdd format as a date."""
    return _parse_date_with_pattern(
        column, _COMPACT_DATE_PATTERN, month_at="5", day_at="7"
    )


def parse_date(column: str) -> Column:
    """Parse a trimmed yyyy-MM-dd, yyyy/MM/dd, yyyy.MM.dd or yyyyMMdd string as a date.

    An optional trailing HH:mm:ss is discarded.
    """
    has_separator = f"substr({column}, 5, 1) IN ('-', '/', '.')"
    return _parse_date_with_pattern(
        column,
        _DATE_PATTERN,
        f"if({has_separator}, 6, 5)",
        f"if({has_separator}, 9, 7)",
    )


def calendar_columns(column: str) -> dict[str, Column]:
    """Return ``month`` (1-12) and ``day_of_week`` (Monday=0, Sunday=6) expressions."""
    return {"month": month(column), "day_of_week": weekday(column)}


def format_month(column: str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(column, "yyyy-MM")
