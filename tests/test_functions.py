"""Test cell parsing against a pure-Python reference. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from larder.errors import MissingColumnsError, SettingError
from larder.functions.dates import parse_date, parse_compact_date
from larder.functions.labels import risk_level, risk_note, categorize_title
from larder.functions.numbers import (
    parse_clipped_rate,
    parse_decimal,
    percentage,
    parse_integer,
)
from larder.functions.text import (
    raw_value_or_null,
    normalize_name,
    trim_white_space,
    null_if_missing,
)
from larder.operators import cleaning
from larder.schemas import CONTRACT_FEED, MEAL_FEED
from larder.settings import ForecastSettings, RiskThresholds
from tests.awkward import EDGE_CASE_NUMBERS
from tests.exact import parse_number
from tests.support import make_df

EXTREME_NUMBERS = [
    "1e-999999999",
    "1e999999999",
    "0e50",
    "3." + "0" * 60,
    "3." + "0" * 60 + "1",
    "0." + "0" * 50 + "7e51",
    "1.004" + "9" * 40,
    "2147483647",
    "5\n",
    "\x015",
]


def evaluate_expressions(spark, cells, *expressions):
    df = spark.createDataFrame(pa.table({"cell": pa.array(cells, pa.string())}))
    results = df.select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{0,11}(\.[059]{0,5})?([eE][+-]?[0-9]{0,2})?", fullmatch=True
        ),
        min_size=40,
        max_size=80,
    )
)
@example(EDGE_CASE_NUMBERS + EXTREME_NUMBERS)
def test_numbers_are_parsed_exactly(spark, cells):
    expressions = (
        parse_integer("cell"),
        parse_decimal("cell", 15, 2),
        parse_clipped_rate("cell", 100),
    )
    assert evaluate_expressions(spark, cells, *expressions) == [
        parse_number(cell) for cell in cells
    ]


def test_dates_must_be_valid_and_in_supported_format(spark):
    leap_day = date(2024, 2, 29)
    cases = {
        "20240229": (leap_day, leap_day),
        "2024-02-29": (None, leap_day),
        "2024/02/29 23:59:59": (None, leap_day),
        "2024.02.29": (None, leap_day),
        "20240229 00:00:00": (None, leap_day),
        "16780101": (date(1678, 1, 1),) * 2,
        "22611231": (date(2261, 12, 31),) * 2,
    }
    invalid_dates = [
        "20230229",
        "16771231",
        "22620101",
        "2024-02.29",
        "2024-2-9",
        "20240229\n",
        "",
        None,
    ]
    cases |= dict.fromkeys([*invalid_dates, "2024-02-29 25:00:00"], (None, None))
    actual = evaluate_expressions(
        spark, list(cases), parse_compact_date("cell"), parse_date("cell")
    )
    assert dict(zip(cases, actual)) == cases


def test_trimming_removes_only_unicode_white_space(spark):
    cells = ["\t\u3000가 나\u00a0\n", "\u200b가\x1f", " N/A\u2003", "na", None]
    assert evaluate_expressions(spark, cells, trim_white_space("cell")) == [
        "가 나",
        cells[1],
        "N/A",
        "na",
        None,
    ]
    assert evaluate_expressions(spark, cells, raw_value_or_null("cell")) == [
        *cells[:2],
        None,
        "na",
        None,
    ]
    assert evaluate_expressions(spark, ["N/A", "na", ""], null_if_missing("cell")) == [
        None,
        "na",
        None,
    ]


def test_name_variants_normalize_to_same_value(spark):
    variants = ["㈜한빛 Ｆ＆Ｂ", "(주) 한빛f&b", None]
    assert evaluate_expressions(spark, variants, normalize_name("cell")) == [
        "(주)한빛f&b",
        "(주)한빛f&b",
        None,
    ]


def test_first_listed_keyword_determines_category(spark):
    cases = {
        "계란 및 우유": "유제품",
        "수산물 김치 구매": "김치",
        "농산 가공 납품": "가공식품",
        "콩나물 채소": "두류",
        "기타": "미정",
        None: "미정",
    }
    assert evaluate_expressions(
        spark, list(cases), categorize_title("cell", "미정")
    ) == list(cases.values())


def test_stock_exactly_at_threshold_gets_lower_risk_level(spark):
    scale = 10**30
    cases = [(8 * scale - 1, 2), (8 * scale, 1), (12 * scale - 1, 1), (12 * scale, 0)]
    rows = [(Decimal(stock), Decimal(10 * scale)) for stock, _ in cases] + [
        (Decimal(0), Decimal(0))
    ]
    stock_df = spark.createDataFrame(rows, "stock decimal(38,2), demand decimal(38,2)")
    levels = stock_df.select(risk_level("stock", "demand", RiskThresholds())).collect()
    assert [level for (level,) in levels] == [*(level for _, level in cases), 0]


def test_risk_notes_use_configured_thresholds(spark):
    notes = evaluate_expressions(
        spark, ["1", "2"], risk_note("int(cell)", RiskThresholds(0.55, 1.1))
    )
    assert "55~110%" in notes[0] and "55% 미만" in notes[1]


def test_percentage_avoids_double_rounding(spark):
    pairs = [
        (1, 2000),
        (-1, 2000),
        (1, -2000),
        (10**10 - 1, 2 * 10**13),
        (2, 3),
        (0, -5),
        (5, 0),
    ]
    rows = [tuple(map(Decimal, pair)) for pair in pairs]
    df = spark.createDataFrame(rows, "part decimal(25,2), whole decimal(31,2)")
    actual = [pct for (pct,) in df.select(percentage("part", "whole")).collect()]
    assert actual == [
        *(Fraction(tenths, 10) for tenths in (1, -1, -1, 0, 667, 0)),
        None,
    ]


def test_waste_rate_can_be_ratio_or_missing(spark):
    feed_df = make_df(spark, MEAL_FEED, [(1, "가", "20240106", "3.0", "중식", "4.2")])
    meal = cleaning.clean_meals(feed_df, "ratio").first()
    assert (meal.waste_rate, meal.actual_meal_cnt, meal.month, meal.day_of_week) == (
        1,
        3,
        1,
        5,
    )
    assert cleaning.clean_meals(feed_df.drop("waste_rate")).first().waste_rate is None
    with pytest.raises(SettingError, match="permille"):
        cleaning.clean_meals(feed_df, "permille")
    with pytest.raises(MissingColumnsError, match="menu_type"):
        cleaning.clean_meals(feed_df.drop("menu_type"))


def test_contracts_without_title_column_get_default_category(spark):
    feed_df = make_df(
        spark, CONTRACT_FEED, [(1, "가", "나", *["20240105"] * 3, "10", "우유")]
    )
    contract = cleaning.clean_contracts(feed_df.drop("raw_contract_name")).first()
    assert (contract.raw_contract_name, contract.category) == (None, "가공식품")


@pytest.mark.parametrize(
    "make",
    [
        lambda: RiskThresholds(warning=1.3),
        lambda: ForecastSettings(long_lag=1),
        lambda: ForecastSettings(train_share=1),
        lambda: ForecastSettings(train_end=date(2024, 1, 1)),
        lambda: ForecastSettings(
            train_end=date(2024, 1, 1), test_start=date(2024, 1, 1)
        ),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(SettingError):
        make()
