"""Test the complex jobs on a tiny dataset against hand-calculated results.

Grain (category 1) costs 10 per person. School 1 serves 30 people in March, 10 in April and 20 in
June, giving a demand of 300, 100 and 200. It has contracts of 150 and 60 starting in March and one
of 630 starting in May. School 2 serves 5 people in March and has a contract of 100.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from larder.plans import quality, reports, risk, supply
from larder.schemas import (
    CATEGORIES,
    CONTRACT_FEED,
    CONTRACTS,
    DELIVERIES,
    INGREDIENTS,
    INVENTORY_LOG,
    MEAL_RECORDS,
    RECIPES,
    SCHOOLS,
    SUPPLIERS,
)
from tests.support import write_tables


def make_date(month, day):
    return date(2024, month, day)


MAR = make_date(3, 31)
APR = make_date(4, 30)
MAY = make_date(5, 31)
JUN = make_date(6, 30)
PRIMARY, MIDDLE = "초등학교", "중학교"


def line(
    line_no, school="가초", supplier="갑", start="2024-09-01", amount="7", title="쌀"
):
    return (line_no, school, supplier, "2024-02-01", start, "2024-03-10", amount, title)


TABLES = {
    SCHOOLS: [(1, "가초", "동", 100, PRIMARY), (2, "나중", "동", 50, MIDDLE)],
    SUPPLIERS: [(1, "갑", None, "동", 1), (2, "을", None, None, 0)],
    CATEGORIES: [(1, "곡류", 10), (2, "양념", 0)],
    INGREDIENTS: [(1, "쌀", "곡류", "kg", 90, 2), (2, "소금", "조미료", "kg", 90, 0)],
    RECIPES: [(1, "중식", 1, 0.5), (2, "간식", 2, 0.125)],
    MEAL_RECORDS: [
        (1, 1, make_date(3, 4), 10, "중식"),
        (2, 1, make_date(3, 20), 20, "중식"),
        (3, 1, make_date(4, 10), 10, "중식"),
        (4, 1, make_date(6, 3), 20, "중식"),
        (5, 2, make_date(3, 4), 5, "간식"),
    ],
    CONTRACTS: [
        (1, 1, 1, 1, make_date(2, 1), make_date(3, 1), make_date(3, 10), 150),
        (2, 1, 2, 1, make_date(2, 1), make_date(3, 22), make_date(4, 20), 60),
        (3, 1, 1, 1, make_date(2, 1), make_date(5, 31), make_date(7, 29), 630),
        (4, 2, 2, 1, make_date(2, 1), make_date(3, 5), make_date(3, 1), 100),
    ],
    DELIVERIES: [
        (1, 1, 1, 1, make_date(3, 10), 12, 4),
        (2, 1, 1, 1, make_date(3, 11), 6, 5),
        (3, 1, 1, 2, make_date(4, 10), 1.5, 3.33),
        (4, 2, 2, 1, make_date(3, 1), 1, 8),
        (5, 1, 1, 9, make_date(3, 12), 99, 99),
        (6, 1, 1, 1, make_date(3, 12), -1, 99),
    ],
    INVENTORY_LOG: [
        (1, 1, 1, make_date(1, 31), 50, 10, 0),
        (2, 1, 1, make_date(2, 29), 5, 10, 2),
        (3, 1, 1, make_date(2, 29), 40, 10, 0, "recount"),
        (4, 1, 1, make_date(3, 15), 9, None, 1),
        (5, 1, 1, MAR, 1, 10, 2),
        (6, 2, 1, MAR, 70, 10, 0),
    ],
    CONTRACT_FEED: [
        line(1),
        line(2),
        line(3, title="잡곡"),
        line(4, school=" ", start="junk"),
        line(5, start="2024-02-30", amount="0"),
        line(6, amount="0.004"),
        line(7, school="없는 학교", supplier=None, amount="11"),
        line(8, school="없는 학교", title="우유", amount="13"),
        line(9, title="우유", amount="17"),
        line(10, start="20240301", amount="150"),
        line(11, supplier="병", amount="0.005"),
    ],
}

EXPECTED_UNORDERED = {
    # Contract 2 has 10 of its 30 days in March. Contract 3 has 1 of its 60 days in May
    # and 30 in June.
    risk.prorated_risk_labels: [
        (1, 1, MAR, 170, 300, -130, 2),
        (1, 1, APR, 40, 100, -190, 2),
        (1, 1, MAY, 10.5, 0, -179.5, 0),
        (1, 1, JUN, 315, 200, -64.5, 2),
        (2, 1, MAR, 100, 50, 50, 1),
    ],
    risk.carry_over_stock: [
        (1, 1, MAR, 0, 210, 300, 0, 90),
        (1, 1, APR, 0, 0, 100, 0, 100),
        (1, 1, MAY, 0, 630, 0, 630, 0),
        (1, 1, JUN, 630, 0, 200, 430, 0),
        (2, 1, MAR, 0, 100, 50, 50, 0),
    ],
    risk.shortage_episodes: [(1, 1, MAR, APR, 2, 190, APR, MAY)],
    # June's stock of 240 is exactly 1.2 times its demand, so the risk level is normal.
    risk.regional_risk_rollup: [
        (MAR, "type", "동", PRIMARY, 210, 300, 0, 1, 1, 1),
        (MAR, "type", "동", MIDDLE, 100, 50, 1, 0, 1, 0),
        (MAR, "region", "동", None, 310, 350, 1, 1, 2, 1),
        (MAR, "all", None, None, 310, 350, 1, 1, 2, 1),
        *(
            (month, *scope, *metrics)
            for scope in [
                ("type", "동", PRIMARY),
                ("region", "동", None),
                ("all", None, None),
            ]
            for month, *metrics in [
                (APR, 0, 100, 0, 1, 1, 1),
                (MAY, 630, 0, 0, 0, 1, 0),
                (JUN, 0, 200, 0, 0, 1, 0),
            ]
        ),
    ],
    # School 2 was at the caution level in March, its last active month, but has no June demand.
    risk.replenishment_plan: [],
    supply.runout_dates: [
        (1, 1, "2024-03", make_date(3, 20), 1, 2, -150),
        (1, 1, "2024-04", make_date(4, 10), 1, 1, -190),
        (2, 1, "2024-03", make_date(3, 4), 1, 1, -50),
    ],
    supply.uncovered_meal_days: [
        (1, 1, "2024-03", 1, 2, make_date(3, 20), 200),
        (2, 1, "2024-03", 1, 1, make_date(3, 4), 50),
    ],
    supply.contract_fulfilment: [
        (1, 1, 1, 780, 48, 30, 48 / 780),
        (1, 2, 1, 60, 5, 0, 5 / 60),
        (2, 2, 1, 100, 0, 0, 0),
    ],
    supply.ingredient_cost_per_person: [
        ("곡류", "2024-03", 2, 1, 50, 50 / 35, 10),
        ("곡류", "2024-04", 1, 0, 16.65, 1.665, 10),
        ("곡류", "2024-06", 1, 0, 33.3, 1.665, 10),
        ("조미료", "2024-03", 1, 0, 5, 5 / 35, None),
    ],
    supply.ingredient_stock_levels: [
        (1, 1, MAR, 18, 15, 3, False),
        (1, 1, APR, 1.5, 5, -0.5, True),
        (1, 1, JUN, 0, 10, -10.5, True),
        (2, 2, MAR, 1, 0.625, 0.375, False),
    ],
    # The 29 February recount lowers the risk level on the same day; eased_date must be later.
    reports.risk_escalations: [
        (1, 1, make_date(2, 29), 2, make_date(1, 31), 0, -45, make_date(3, 15)),
        (1, 1, make_date(3, 15), 1, make_date(2, 29), 0, -31, None),
        (1, 1, MAR, 2, make_date(3, 15), 1, -8, None),
    ],
    reports.supplier_risk_exposure: [(2, "을", 0, 1, 1, 1, 60)],
    quality.contract_load_audit: [
        ("missing_school", 1, None),
        ("bad_date", 1, None),
        ("bad_amount", 1, None),
        ("duplicate", 1, 7),
        ("missing_supplier", 1, 11),
        ("unknown_school", 1, 13),
        ("unknown_category", 1, 17),
        ("already_stored", 1, 150),
        ("repeated_key", 1, 7),
        ("inserted", 2, 7.01),
    ],
}

EXPECTED_ORDERED = {
    reports.meal_ingredient_needs: [
        ("가초", make_date(3, 4), "중식", 10, "쌀", "곡류", 5, "kg"),
        ("나중", make_date(3, 4), "간식", 5, "소금", "조미료", 0.63, "kg"),
        ("가초", make_date(3, 20), "중식", 20, "쌀", "곡류", 10, "kg"),
        ("가초", make_date(4, 10), "중식", 10, "쌀", "곡류", 5, "kg"),
        ("가초", make_date(6, 3), "중식", 20, "쌀", "곡류", 10, "kg"),
    ],
    reports.monthly_supply_vs_demand: [
        ("가초", "곡류", "2024-03", 210, 300, 70),
        ("나중", "곡류", "2024-03", 100, 50, 200),
        ("가초", "곡류", "2024-05", 630, 0, None),
    ],
    reports.logged_risk_alerts: [
        ("가초", "동", "곡류", 1, 10, "위험", None, MAR),
        ("가초", "동", "곡류", 5, 10, "위험", None, make_date(2, 29)),
        ("가초", "동", "곡류", 9, None, "주의", None, make_date(3, 15)),
    ],
    reports.latest_risk_summary: [(2, "위험", 1, MAR), (0, "정상", 1, MAR)],
    supply.monthly_delivery_totals: [
        ("가초", "동", "2024-03", 78, 2),
        ("나중", "동", "2024-03", 8, 1),
        ("가초", "동", "2024-04", 5, 1),
    ],
    supply.supplier_scorecard: [("갑", "동", 2, 3, 86), ("을", None, 1, 1, 5)],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


def normalize_rows(rows):
    """Convert rows to tuples, with numbers as rounded floats so they compare across types."""
    return [
        tuple(
            round(float(v), 9) if isinstance(v, (int, float, Decimal)) else v
            for v in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("job", EXPECTED_UNORDERED)
def test_job_returns_expected_rows(spark, tiny_dir, job):
    assert Counter(normalize_rows(job(spark, tiny_dir).collect())) == Counter(
        normalize_rows(EXPECTED_UNORDERED[job])
    )


@pytest.mark.parametrize("job", EXPECTED_ORDERED)
def test_job_returns_expected_rows_in_order(spark, tiny_dir, job):
    assert normalize_rows(job(spark, tiny_dir).collect()) == normalize_rows(
        EXPECTED_ORDERED[job]
    )


def test_replenishment_plan_as_of_earlier_month(spark, tiny_dir):
    plan = (
        risk.replenishment_plan(spark, tiny_dir, as_of=make_date(3, 8))
        .orderBy("school_id")
        .collect()
    )
    assert normalize_rows(plan) == [
        (1, 1, MAR, 2, 300, -90, 450, 1),
        (2, 1, MAR, 1, 50, 50, 10, 2),
    ]
