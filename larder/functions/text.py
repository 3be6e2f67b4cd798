"""Whitespace trimming, missing value handling and name normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

from larder.functions.sql import sql_literal_list

# Characters with the Unicode White_Space property. By default, Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values in the source exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "nan", "NaN")

_WHITE_SPACE_SQL = "'" + "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE) + "'"
_DROP_WHITE_SPACE = str.maketrans("", "", WHITE_SPACE)


def _trim_sql(column: str) -> str:
    return f"trim(BOTH {_WHITE_SPACE_SQL} FROM {column})"


def _has_value_sql(expression: str) -> str:
    return f"{expression} NOT IN ({sql_literal_list(MISSING_TOKENS)})"


def trim_white_space(column: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return expr(_trim_sql(column))


def null_if_missing(column: str) -> Column:
    """Replace missing value tokens with null. Expects trimmed input."""
    return expr(f"CASE WHEN {_has_value_sql(column)} THEN {column} END")


def raw_value_or_null(column: str) -> Column:
    """Return the untrimmed value, or null if it matches a missing value token once trimmed."""
    return expr(f"CASE WHEN {_has_value_sql(_trim_sql(column))} THEN {column} END")


def normalize_name(column: str) -> Column:
    """Normalize a name so spelling variants match: apply NFKC, lowercase and remove whitespace.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    names to limit the Python overhead.
    """

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFKC", name)
            .lower()
            .translate(_DROP_WHITE_SPACE),
            na_action="ignore",
        )

    return normalize_udf(column)
