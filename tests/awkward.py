"""Small edge-case tables for the tests. All names and corrupted values are synthetic."""

import random
import unicodedata
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from larder.plans.reports import DEFAULT_SCHOOL

LARGE_ID = 2**40
START_DATE = date(2023, 11, 20)

SCHOOLS = [
    (1, DEFAULT_SCHOOL, "가도", 900, "고등학교"),
    (2, "나초등학교", "가도", 0, "초등학교"),
    (5, " 나초등학교\u3000", "나도", 310, "초등학교"),
    (7, "다중학교", "나도", -4, "분교"),
    (8, "빈학교", "다시", 10, "중학교"),
    (LARGE_ID, "O'Hara 중학교", "가도", 450, "중학교"),
]
SUPPLIERS = [
    (1, "한빛 F&B", "000-0000-0000", "가도", 1),
    (3, " 한빛 F&B", None, None, 0),
    (4, "(주)두리", None, "나도", 2),
    (6, "NA", None, None, 1),
    (LARGE_ID, "세모상사", None, None, 1),
]
CATEGORIES = [
    (1, "육류", "735.50"),
    (2, " 김치", "0.01"),
    (3, "가공식품", 385),
    (4, "소모품", 0),
    (5, "곡류", -20),
    (LARGE_ID, "기타.`잡화`", "99999999.99"),
]
INGREDIENTS = [
    (1, "등심", "육류", "kg", 3, 20),
    (2, "현미", "곡류", "kg", 2**31 - 1, 0),
    (3, "어묵", "가공식품", "kg", 1, -1),
    (4, "깍두기", "김치", "kg", 0, 5),
    (5, "수세미", "없는분류", "개", -2, 5),
    (LARGE_ID, "오리살", "육류", "kg", 12, "0.01"),
]
RECIPES = [
    (1, "중식", 1, "0.0655"),
    (2, "중식", 2, "0.0925"),
    (3, "중식", LARGE_ID, "0.0050"),
    (4, "석식", 1, "0.0700"),
    (5, " 석식", 1, "0.0001"),
    (6, "석식", 3, "0.2500"),
    (7, "석식", 4, "0.0335"),
    (8, "조식", 2, 0),
    (9, "조식", 5, -1),
    (10, "중식", 99, "0.5"),
]

SCHOOL_IDS = [1, 1, 1, 2, 5, 7, LARGE_ID, 99]
SUPPLIER_IDS = [1, 3, 3, 4, LARGE_ID, 99]
CATEGORY_IDS = [1, 1, 1, 2, 3, 4, 5, LARGE_ID, 99]
SCHOOL_NAMES = [
    DEFAULT_SCHOOL,
    DEFAULT_SCHOOL,
    "나초등학교",
    "다중학교",
    "O'Hara 중학교",
    "새똠학교",
]
SUPPLIER_NAMES = [
    "한빛 F&B",
    "한빛 f&b",
    "한빛 Ｆ＆Ｂ",
    "한빛F&B",
    "㈜두리",
    "새 상회",
    "새상회",
    "세모상사",
]
TITLES = [
    "한우 구매",
    "수산물 김치 구매",
    "3월 우유 및 계란",
    "농산 가공 납품",
    "햅쌀",
    ' 양념, "소스"\r\n추가분 ',
    "기타 " * 500 + "닭",
]
MISSING_VALUES = [
    None,
    "",
    " ",
    "NA",
    "N/A",
    " NULL",
    "null",
    "None",
    "nan",
    "NaN\u00a0",
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-1",
        "+7",
        "007",
        "3.0",
        "3.",
        ".5",
        "3.5",
        "1e2",
        "1500e-2",
        "1.25E+06",
        "0.004",
    ),
    *(
        "0.005",
        "99.995",
        "100.001",
        "1,204",
        "12%",
        "１２",
        "inf",
        "Infinity",
        "1d",
        "0x10",
        "e5",
    ),
    *("2147483648", "9999999999999.994", "9999999999999.995", "1 2", "."),
]
EDGE_CASE_DATES = [
    *(
        "20240229",
        "20230229",
        "20241301",
        "20240100",
        "16771231",
        "22620101",
        "2024011",
        "없음",
    ),
    *(
        "202401011",
        "2024-01-05",
        "2024/01/05",
        "2024.01.05 23:59:59",
        "2024-01/05",
        "2024-1-5",
    ),
    *(
        "20240105 09:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05T09:00:00",
        "２０２４０１０５",
    ),
]


def _shuffle_and_assign_ids(rng, rows):
    """Prefix each row with a unique, non-contiguous random ID, so that ID order is shuffled."""
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(LARGE_ID), len(rows)), rows)
    ]


def _random_date(rng):
    return START_DATE + timedelta(days=rng.randrange(170))


def _maybe_corrupt(rng, value, edge_cases=()):
    draw = rng.random()
    if draw < 0.03:
        return rng.choice(MISSING_VALUES)
    if draw < 0.12 and edge_cases:
        return rng.choice(edge_cases)
    if draw < 0.2:
        return (
            rng.choice(["\t", "\u3000", ""])
            + value
            + rng.choice([" ", "\u00a0", "\u2003\n"])
        )
    return value


def _generate_meals(rng):
    menus = ["중식", "중식", "석식", " 석식", "조식", "간식"]
    keys = dict.fromkeys(
        (rng.choice(SCHOOL_IDS), _random_date(rng), rng.choice(menus))
        for _ in range(600)
    )
    headcounts = [0, -3, *range(90, 120)]
    waste_rates = [None, 0, "7.25", 101]
    rows = [
        (school, day, rng.choice(headcounts), menu, rng.choice(waste_rates))
        for school, day, menu in keys
        if (school, day.month) != (2, 1)
    ]
    return [*rows, (7, START_DATE, 2**31 - 1, "야식", 100, "행사")]


def _generate_contracts(rng):
    titles_by_key = {}
    for _ in range(260):
        start = _random_date(rng) + timedelta(days=rng.choice([0, 0, 0, 60]))
        end = start + timedelta(days=rng.choice([-5, -1, 0, 1, 6, 30, 61, 800]))
        amount = rng.choice([0, "-700.05", "0.01", *[rng.randrange(10**8) / 100] * 12])
        ids = rng.choice(SCHOOL_IDS), rng.choice(SUPPLIER_IDS), rng.choice(CATEGORY_IDS)
        titles_by_key[(*ids, start, start, end, amount)] = rng.choice([None, *TITLES])
    end_dates = (START_DATE + timedelta(days=n) for n in range(40, 52))
    max_amount_rows = [
        (8, 1, 2, START_DATE, START_DATE, end, "9999999999999.99") for end in end_dates
    ]
    return [(*key, title) for key, title in titles_by_key.items()] + max_amount_rows


def _generate_deliveries(rng):
    rows = []
    for _ in range(700):
        day = _random_date(rng)
        entry_delay = timedelta(
            days=rng.choice([0, 7, 8, 40]), seconds=rng.choice([0, 86399])
        )
        row = (
            rng.choice(SCHOOL_IDS),
            rng.choice([1, 1, 2, 3, 4, 5, LARGE_ID, 99]),
            rng.choice(SUPPLIER_IDS),
            day,
            rng.choice(
                [0, -1, "0.01", *(rng.randrange(2500) / 100 for _ in range(12))]
            ),
            rng.choice(
                [0, "0.49", "0.50", *(rng.randrange(10**6) / 100 for _ in range(12))]
            ),
            None,
            datetime.combine(day, time(), UTC) + entry_delay,
        )
        rows.append(tuple(None if rng.random() < 0.02 else value for value in row))
    boundary_values = [
        ("100", "99999999.99"),
        ("100000", "100000"),
        ("100000.01", "99999.99"),
    ]
    duplicates = [(1, 1, 3, START_DATE, "2.5", "1000.01")] * 300
    return [
        *rows,
        *rng.sample(rows, 40),
        *duplicates,
        *((2, 2, 1, START_DATE, *pair) for pair in boundary_values),
    ]


def _generate_inventory_log(rng):
    log_dates = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    log_dates += [START_DATE + timedelta(days=9 * n) for n in range(10)]
    keys = dict.fromkeys(
        (rng.choice(SCHOOL_IDS), rng.choice(CATEGORY_IDS), rng.choice(log_dates))
        for _ in range(900)
    )
    risk_levels = [-1, 0, 0, 1, 1, 2, 2, 2, 5]
    return [
        (
            *key,
            rng.randrange(-50, 10**4),
            rng.choice([None, -1, "812.5"]),
            rng.choice(risk_levels),
            "수기",
        )
        for key in keys
    ]


def _generate_meal_lines(rng, count):
    nfd_name = unicodedata.normalize("NFD", "다중학교")
    lines = [
        (
            _maybe_corrupt(rng, rng.choice(SCHOOL_NAMES), [nfd_name, "o'hara 중학교"]),
            _maybe_corrupt(
                rng, f"{_random_date(rng) + timedelta(days=45):%Y%m%d}", EDGE_CASE_DATES
            ),
            _maybe_corrupt(rng, str(rng.randrange(80, 400)), EDGE_CASE_NUMBERS),
            _maybe_corrupt(
                rng, rng.choice(["중식", "중식", "석식", "조식"]), ["간식", "특식" * 80]
            ),
            _maybe_corrupt(rng, str(rng.randrange(2000) / 100), EDGE_CASE_NUMBERS),
        )
        for _ in range(count)
    ]
    return lines + lines[:1] * (count // 2)


def _generate_contract_lines(rng, existing_contracts):
    def make_line(school, supplier, dates, amount, title):
        date_format = rng.choice(
            ["%Y-%m-%d", "%Y/%m/%d", "%Y.%m.%d 08:30:00", "%Y%m%d"]
        )
        return (
            _maybe_corrupt(rng, school),
            _maybe_corrupt(rng, supplier),
            *(
                _maybe_corrupt(rng, day.strftime(date_format), EDGE_CASE_DATES)
                for day in dates
            ),
            _maybe_corrupt(rng, str(amount), EDGE_CASE_NUMBERS),
            _maybe_corrupt(rng, title),
            _maybe_corrupt(rng, "가도"),
            _maybe_corrupt(rng, "나도"),
        )

    random_terms = [
        (
            rng.choice(SCHOOL_NAMES),
            rng.choice(SUPPLIER_NAMES),
            [_random_date(rng) for _ in range(3)],
            Decimal(rng.randrange(10**9)) / 1000,
        )
        for _ in range(150)
    ]
    existing_terms = [
        (DEFAULT_SCHOOL, "한빛 F&B", row[3:6], row[6])
        for row in existing_contracts
        if row[0] == 1
    ]
    lines = [
        make_line(*rng.choice(random_terms), rng.choice(TITLES)) for _ in range(600)
    ]
    return (
        lines
        + lines[:60]
        + [make_line(*contract, "돼지 구매") for contract in existing_terms]
    )
