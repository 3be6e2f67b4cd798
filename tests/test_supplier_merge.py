"""Test supplier deduplication on a dataset small enough to verify by hand."""

from datetime import date

from larder.plans import loads
from larder.schemas import (
    CATEGORIES,
    CONTRACT_FEED,
    CONTRACTS,
    DELIVERIES,
    SCHOOLS,
    SUPPLIERS,
)
from larder.sources.store import Store
from tests.support import get_report_folder, write_tables

DAY = date(2024, 3, 1)


def make_contract(contract_id, supplier_id, amount):
    return (contract_id, 1, supplier_id, 1, DAY, DAY, DAY, amount)


def line(line_no, supplier, amount):
    return (line_no, "가초", supplier, *["2024-03-01"] * 3, str(amount), "쌀")


TABLES = {
    SCHOOLS: [(1, "가초", "가람도", 10, "초등학교")],
    CATEGORIES: [(1, "곡류", 10)],
    SUPPLIERS: [
        (1, "AB Food", None, None, 1),
        (2, "ab food", None, None, 1),
        (3, "홀로", None, None, 0),
    ],
    CONTRACTS: [
        make_contract(1, 1, 100),
        make_contract(2, 2, 100),
        make_contract(3, 2, 200),
        # These contracts reference unknown supplier ids, some of which the load later assigns.
        *(make_contract(10 + n, 4 + n // 2, 5) for n in range(400)),
    ],
    CONTRACT_FEED: [
        line(1, "ＡＢ Food", 200),
        line(2, "ＡＢ Food", 300),
        line(3, "ＡＢ Food", 400),
        line(4, "새상회", 50),
        line(5, "새 상회", 50),
    ],
    DELIVERIES: [(1, 1, 1, 1, DAY, 1, 1), (2, 1, 1, 2, DAY, 1, 1), (3,), (4, 1, 1, 9)],
}


def test_merge_deduplicates_name_variants_and_is_idempotent(spark, tmp_path, work_dir):
    data_dir = write_tables(tmp_path, TABLES)

    def collect_tables():
        dfs = Store(spark, data_dir, work_dir).read_all(
            SUPPLIERS, CONTRACTS, DELIVERIES
        )
        return [sorted(df.collect(), key=lambda row: row[0]) for df in dfs]

    summary_df = loads.merge_duplicate_suppliers(spark, data_dir, work_dir)

    assert sorted(map(tuple, summary_df.collect())) == [
        ("abfood", "ab food", 2, 4, 1000, 2, 300),
        ("새상회", "새 상회", 1, 1, 50, 1, 50),
        ("홀로", "홀로", 0, 0, 0, 0, 0),
    ]
    suppliers, contracts, deliveries = merged_tables = collect_tables()
    assert [row.supplier_name for row in suppliers] == ["ab food", "홀로", "새 상회"]
    assert [row[:3] for row in contracts[:2]] == [(1, 1, 2), (3, 1, 2)] and len(
        contracts
    ) == 405
    assert [row.supplier_id for row in deliveries] == [2, 2, None, 9]
    report_folder = get_report_folder(
        work_dir, "merge_duplicate_suppliers", "removed_supply_contracts"
    )
    removed_df = spark.read.parquet(str(report_folder)).select(
        "contract_id", "replaced_by"
    )
    assert removed_df.count() == 3 and (2, 1) in removed_df.collect()

    loads.merge_duplicate_suppliers(spark, data_dir, work_dir)
    assert collect_tables() == merged_tables
