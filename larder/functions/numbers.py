"""Exact reading and rounding of numbers. Text that is no number gives null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# ASCII decimal notation with optional sign, fraction and exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _try_cast_double_sql(column: str) -> str:
    return f"try_cast({column} AS double)"


def _try_cast_decimal_sql(column: str, precision: int, scale: int) -> str:
    # The magnitude is checked first: rounding 1e-999999999 exactly would stall the task.
    size = f"abs({_try_cast_double_sql(column)})"
    sql_type = f"decimal({precision},{scale})"
    return f"""
        CASE WHEN {size} < 1e-{scale + 1} THEN CAST(0 AS {sql_type})
             WHEN {size} <= 1e{precision - scale} THEN try_cast({column} AS {sql_type}) END"""


def parse_decimal(column: str, precision: int, scale: int) -> Column:
    """Trimmed text as a decimal, rounded half up; null if it is no number or does not fit."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN {_try_cast_decimal_sql(column, precision, scale)} END"
    )


def parse_clipped_rate(column: str, ceiling: int) -> Column:
    """Trimmed text as a rate with two places, clipped to the range from 0 to ``ceiling``."""
    return expr(f"""
        CAST(CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN
                 CASE WHEN {_try_cast_double_sql(column)} < 0.001 THEN 0
                      WHEN {_try_cast_double_sql(column)} >= {ceiling} THEN {ceiling}
                      ELSE try_cast({column} AS decimal(5,2)) END
             END AS decimal(5,2))""")


def parse_integer(column: str) -> Column:
    """Trimmed text as an int. ``412.0`` and ``4.12e2`` count; any fraction at all gives null.

    A number is whole exactly if rounding it leaves its significant digits as they were.
    """
    rounded = _try_cast_decimal_sql(column, 10, 0)
    digits_written = f"trim(BOTH '0' FROM regexp_replace({column}, '[eE].*|[+.-]', ''))"
    digits_rounded = f"trim(BOTH '0' FROM string(abs({rounded})))"
    return expr(rf"""
        CASE WHEN {column} RLIKE r'^[0-9]{{1,9}}\z' THEN try_cast({column} AS int)
             WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND {digits_written} = {digits_rounded}
             THEN try_cast({rounded} AS int) END""")


def percentage(part: str, whole: str) -> Column:
    """100 times ``part`` over ``whole`` to one place, halves away from zero; null if whole is 0.

    Uses remainders, since a wide decimal quotient is already rounded at its sixth place.
    """
    dividend = f"(2000 * abs({part}) + abs({whole}))"
    divisor = f"(2 * abs({whole}))"
    tenths = f"({dividend} - {dividend} % {divisor}) / {divisor}"
    per_tenth = f"if(({part} < 0) = ({whole} < 0), 0.1, -0.1)"
    return expr(
        f"CAST(CASE WHEN {whole} != 0 THEN {tenths} * {per_tenth} END AS decimal(38,1))"
    )
