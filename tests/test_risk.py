"""Test the stock balance on a worked example, plus risk and report settings, errors and order."""

import math
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from larder.errors import NotEnoughDataError
from larder.operators import integrity
from larder.plans import reports, risk, supply
from larder.schemas import CATEGORIES, CONTRACTS, MEAL_RECORDS, SCHOOLS
from larder.settings import RiskThresholds
from tests.support import make_df, write_tables

MEAT, KIMCHI = 2, 7

WORKED_EXAMPLE = {
    CATEGORIES: [(MEAT, "육류", 500), (KIMCHI, "김치", 80)],
    MEAL_RECORDS: [
        (1, 1, date(2024, 1, 3), 1000, "중식"),
        (2, 1, date(2024, 1, 3), 494, "석식"),
        (3, 1, date(2024, 2, 1), 1000, "중식"),
        (4, 1, date(2024, 3, 4), 510, "중식"),
        (5, 4, date(2024, 1, 8), 450, "중식"),
        (6, 4, date(2024, 2, 5), 460, "중식"),
        (7, 5, date(2024, 2, 6), 278, "중식"),
    ],
    CONTRACTS: [
        (1, 1, 1, MEAT, *[date(2024, 1, 3)] * 3, 1_700_000),
        (2, 1, 1, MEAT, *[date(2024, 4, 1)] * 3, 50_000),
        (3, 4, 1, KIMCHI, *[date(2024, 1, 8)] * 3, 64_800),
        (4, 5, 1, KIMCHI, *[date(2024, 2, 6)] * 3, 48_928),
    ],
}


@pytest.fixture
def example_dir(tmp_path):
    return write_tables(tmp_path / "example", WORKED_EXAMPLE)


def index_labels_by_month(labels_df):
    return {
        (row.school_id, row.category_id, row.log_date.month): row
        for row in labels_df.collect()
    }


def test_risk_labels_match_worked_example(spark, example_dir):
    labels = index_labels_by_month(risk.risk_labels(spark, example_dir))
    expected = {
        (1, MEAT, 1): (953_000, 0),
        (1, MEAT, 2): (453_000, 1),
        (1, MEAT, 3): (198_000, 2),
        (1, MEAT, 4): (248_000, 0),
        (4, KIMCHI, 1): (28_800, 1),
        (4, KIMCHI, 2): (-8_000, 2),
        (5, KIMCHI, 2): (26_688, 0),
        (5, MEAT, 2): (-139_000, 2),
    }
    assert len(labels) == 13
    for key, expected_values in expected.items():
        assert (
            labels[key].stock_diff,
            labels[key].stockout_risk_level,
        ) == expected_values
    assert labels[1, MEAT, 2].log_date == date(2024, 2, 29)
    ratios = [
        labels[key].demand_ratio
        for key in ((4, KIMCHI, 1), (5, KIMCHI, 2), (1, MEAT, 4))
    ]
    assert ratios == [0.8, 1.2, math.inf]


def test_risk_thresholds_are_configurable(spark, example_dir):
    labels = index_labels_by_month(
        risk.risk_labels(spark, example_dir, thresholds=RiskThresholds(0.91, 1.3))
    )
    assert [labels[1, MEAT, month].stockout_risk_level for month in (1, 2, 3, 4)] == [
        1,
        2,
        2,
        0,
    ]


@pytest.mark.parametrize("short_by, level", [(0, 0), (Decimal("0.01"), 1)])
def test_top_up_is_minimum_amount_to_clear_alert(
    spark, example_dir, tmp_path, short_by, level
):
    plan_df = risk.replenishment_plan(spark, example_dir, as_of=date(2024, 2, 15))
    orders = [
        (
            100 + n,
            row.school_id,
            1,
            row.category_id,
            *[row.log_date] * 3,
            row.top_up - short_by,
        )
        for n, row in enumerate(plan_df.collect())
    ]
    replenished_tables = WORKED_EXAMPLE | {
        CONTRACTS: WORKED_EXAMPLE[CONTRACTS] + orders
    }
    labels = index_labels_by_month(
        risk.risk_labels(
            spark, write_tables(tmp_path / "topped_up", replenished_tables)
        )
    )
    assert [
        labels[key].stockout_risk_level for key in index_labels_by_month(plan_df)
    ] == [level] * 5


def test_replenishment_plan_excludes_inactive_schools(spark, example_dir):
    plan_df = risk.replenishment_plan(spark, example_dir)
    assert index_labels_by_month(plan_df).keys() == {(1, MEAT, 3), (1, KIMCHI, 3)}


def test_monthly_balance_requires_category_with_cost(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, WORKED_EXAMPLE | {CATEGORIES: [(MEAT, "육류", 0)]}
    )
    with pytest.raises(NotEnoughDataError, match="cost per person"):
        risk.monthly_balance(spark, data_dir)


def test_heatmap_requires_known_school(spark, example_dir):
    with pytest.raises(NotEnoughDataError, match="known school"):
        risk.risk_heatmap(spark, example_dir)


def test_top_category_count_is_configurable(spark, example_dir):
    rows = risk.top_category_balance(spark, example_dir, top_n=1).collect()
    assert {(row.category_name, row.category_rank) for row in rows} == {("육류", 1)}


REPORT_SORT_KEYS = {
    reports.meal_ingredient_needs: lambda row: (
        row.meal_date,
        row.school_name,
        row.category,
    ),
    reports.monthly_supply_vs_demand: lambda row: (
        row.month,
        -math.inf if row.ratio_pct is None else row.ratio_pct,
    ),
    reports.logged_risk_alerts: lambda row: (
        row.risk_status != "위험",
        -row.log_date.toordinal(),
    ),
    reports.latest_risk_summary: lambda row: -row.stockout_risk_level,
    supply.monthly_delivery_totals: lambda row: (row.month, -row.total_amount),
    supply.supplier_scorecard: lambda row: -row.total_revenue,
}


@pytest.mark.parametrize("job", REPORT_SORT_KEYS)
def test_reports_are_sorted(spark, sample_dir, job):
    keys = [REPORT_SORT_KEYS[job](row) for row in job(spark, sample_dir).collect()]
    assert len(keys) > 1 and all(
        previous <= current for previous, current in pairwise(keys)
    )


def test_duplicate_business_keys_are_counted(spark):
    schools_df = make_df(
        spark, SCHOOLS, [(1, "가"), (5, "나"), (3, "나"), (4, "나"), (6, "나 ")]
    )
    report = integrity.count_duplicate_keys({SCHOOLS: schools_df}).first()
    assert tuple(report) == ("schools", "school_name", 5, 1, 2, 3)
