"""Parse, validate and deduplicate the raw meal and contract exports.

``line_no`` may be of any orderable type, but must be unique.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from larder.errors import require_columns
from larder.functions.dates import parse_date, calendar_columns, parse_compact_date
from larder.functions.labels import categorize_title
from larder.functions.numbers import parse_clipped_rate, parse_decimal, parse_integer
from larder.functions.sql import first_matching_label
from larder.functions.text import raw_value_or_null, trim_white_space, null_if_missing
from larder.operators.keyed import first_per_key
from larder.schemas import CONTRACT_FEED, MEAL_FEED, Table
from larder.settings import get_waste_ceiling
from larder.vocabulary import DEFAULT_CATEGORY

MEAL_KEY = ("school_name", "meal_date", "menu_type")
CONTRACT_DATES = ("contract_date", "delivery_start", "delivery_end")
_FREE_TEXT_COLUMNS = ("raw_contract_name", "school_region", "supplier_region")

# Reasons a line fails validation, in order of precedence.
MEAL_DEFECT_RULES = {
    "missing_school": "school_name IS NULL",
    "bad_date": "meal_date IS NULL",
    "missing_menu": "menu_type IS NULL",
    "bad_headcount": "coalesce(actual_meal_cnt, 0) < 1",
}
CONTRACT_DEFECT_RULES = {
    "missing_school": "school_name IS NULL",
    "bad_date": " OR ".join(f"{column} IS NULL" for column in CONTRACT_DATES),
    "bad_amount": "coalesce(contract_amount, 0) <= 0",
}


def parse_meal_lines(feed: DataFrame, waste_unit: str = "percent") -> DataFrame:
    """Parse meal lines into typed columns and add ``defect``, which is null for valid lines."""
    waste_ceiling = get_waste_ceiling(waste_unit)
    parsed = _trim_text_columns(feed, MEAL_FEED).withColumns(
        {
            **{name: null_if_missing(name) for name in ("school_name", "menu_type")},
            "meal_date": parse_compact_date("meal_date"),
            "actual_meal_cnt": parse_integer("actual_meal_cnt"),
            "waste_rate": parse_clipped_rate("waste_rate", waste_ceiling),
        }
    )
    return _with_defect(parsed, MEAL_DEFECT_RULES)


def parse_contract_lines(feed: DataFrame) -> DataFrame:
    """Parse contract lines into typed columns and add ``defect``, which is null for valid lines."""
    parsed = _trim_text_columns(
        feed, CONTRACT_FEED, but=_FREE_TEXT_COLUMNS
    ).withColumns(
        {
            **{
                name: null_if_missing(name) for name in ("school_name", "supplier_name")
            },
            **{name: raw_value_or_null(name) for name in _FREE_TEXT_COLUMNS},
            **{name: parse_date(name) for name in CONTRACT_DATES},
            "contract_amount": parse_decimal("contract_amount", 15, 2),
        }
    )
    return _with_defect(parsed, CONTRACT_DEFECT_RULES)


def clean_meals(feed: DataFrame, waste_unit: str = "percent") -> DataFrame:
    """Return the first valid line for each school, date and menu."""
    valid = parse_meal_lines(feed, waste_unit).filter("defect IS NULL")
    meals = valid.selectExpr("line_no", *MEAL_KEY, "actual_meal_cnt", "waste_rate")
    return first_per_key(meals, MEAL_KEY, "line_no").withColumns(
        calendar_columns("meal_date")
    )


def clean_contracts(
    feed: DataFrame, default_category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Deduplicate valid lines, keeping the first, and derive ``category`` from the title."""
    dedup_key = CONTRACT_FEED.text_columns
    valid = (
        parse_contract_lines(feed)
        .filter("defect IS NULL")
        .selectExpr("line_no", *dedup_key)
    )
    category = categorize_title("raw_contract_name", default_category)
    return first_per_key(valid, dedup_key, "line_no").withColumn("category", category)


def _trim_text_columns(
    feed: DataFrame, table: Table, but: Sequence[str] = ()
) -> DataFrame:
    require_columns(feed, table.required, table.name)
    if missing_columns := [name for name in table.optional if name not in feed.columns]:
        feed = feed.selectExpr(
            "*", *(f"string(NULL) AS {name}" for name in missing_columns)
        )
    return feed.withColumns(
        {name: trim_white_space(name) for name in table.text_columns if name not in but}
    )


def _with_defect(parsed: DataFrame, defect_rules: Mapping[str, str]) -> DataFrame:
    # Emitting the defect from a generator (explode) blocks predicate pushdown, which would
    # otherwise parse every value a second time.
    return parsed.withColumn(
        "defect", explode(array(first_matching_label(defect_rules)))
    )
