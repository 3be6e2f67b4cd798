"""Tests for reading downloaded CSV files. All files, valid or malformed, are synthetic."""

import random

import pytest

from larder.errors import LarderError, SettingError
from larder.plans import intake
from larder.schemas import SOURCE_FILES
from larder.sources.downloads import read_downloads
from tests.support import to_csv_bytes, read_report, write_tables

MEAL_HEADER = ["학교명", "급식일자", "급식인원수", "식사명"]
CELLS = [
    "똠양꿍",
    " 가, 나 ",
    '"큰" 솥',
    "한\n줄\n\n더",
    "윗줄\r\n아랫줄",
    "",
    "N/A",
    "1,204",
]


def make_contract_records(count):
    rng = random.Random(3)
    return [[str(n), *rng.choices(CELLS, k=8)] for n in range(count)]


def collect_cells(records_df):
    ordered_df = records_df.orderBy("file_id", "row_no").drop(
        "file_id", "row_no", "kind"
    )
    return [[cell or "" for cell in row] for row in ordered_df.collect()]


def test_unusable_files_are_skipped_and_reported_with_reason(spark, tmp_path, work_dir):
    utf16_content = "학교명".encode("utf-16")
    cases = [
        ("meals", to_csv_bytes([MEAL_HEADER]), ("utf-8", "ok", None, 0)),
        (
            "meals",
            to_csv_bytes([MEAL_HEADER, ["가"], []], "euc-kr"),
            ("euc-kr", "ok", None, 1),
        ),
        (
            "meals",
            to_csv_bytes([MEAL_HEADER, ["똠"]], "cp949"),
            ("cp949", "ok", None, 1),
        ),
        ("meals", b"", ("utf-8", "empty", None, None)),
        ("meals", b"\xef\xbb\xbf\r\n\n", ("utf-8", "empty", None, None)),
        ("meals", utf16_content, (None, "undecodable", None, None)),
        (
            "meals",
            to_csv_bytes([MEAL_HEADER[1:3]]),
            ("utf-8", "missing_columns", "학교명,식사명", None),
        ),
        ("menus", utf16_content, (None, "unknown_kind", None, None)),
    ]
    files = [(n, "a.csv", kind, content) for n, (kind, content, _) in enumerate(cases)]
    data_dir = write_tables(tmp_path, {SOURCE_FILES: files})

    inspection_rows = (
        intake.inspect_source_files(spark, data_dir).orderBy("file_id").collect()
    )
    assert [row[2:] for row in inspection_rows] == [expected for *_, expected in cases]
    records = intake.read_meal_files(spark, data_dir, work_dir).collect()
    assert {row.file_id for row in records} == {1, 2}
    report_rows = read_report(work_dir, "read_meal_files", "unusable_files")
    reasons = {row["file_id"]: row["status"] for row in report_rows}
    assert reasons == {
        "3": "empty",
        "4": "empty",
        "5": "undecodable",
        "6": "missing_columns",
    }


def test_reader_row_counts_match_inspection(spark, larger_sample_dir):
    readers = (
        intake.read_meal_files,
        intake.read_contract_files,
        intake.read_school_files,
    )
    total_df = intake.inspect_source_files(spark, larger_sample_dir).selectExpr(
        "sum(data_rows)"
    )
    assert (
        sum(read(spark, larger_sample_dir).count() for read in readers)
        == total_df.first()[0]
    )


def read_from_disk(spark, folder, contents, lines_per_chunk):
    for index, content in enumerate(contents):
        (folder / f"{index:03} 급식.csv").write_bytes(content)
    return read_downloads(spark, {"meals": str(folder)}, lines_per_chunk)


def test_quote_in_unquoted_field_does_not_inflate_chunks(spark, tmp_path):
    content = (
        to_csv_bytes([MEAL_HEADER]) + '가,1,2,12" 피자\n'.encode() + b"a,b,c,d\n" * 1000
    )
    chunks_df = read_from_disk(spark, tmp_path, [content], 50)
    assert chunks_df.selectExpr("count(*)", "max(length(content)) < 500").first() == (
        21,
        True,
    )


def test_unterminated_quote_raises_with_file_name(spark, tmp_path):
    (tmp_path / "open.csv").write_bytes(
        to_csv_bytes([MEAL_HEADER]) + b'"' + b"a,b,c,d\n" * 1000
    )
    with pytest.raises(LarderError, match="open.csv has a quote that stays open"):
        read_downloads(spark, {"meals": str(tmp_path)}, 50, longest_record=4000)


def test_unknown_download_kind_is_rejected(spark, tmp_path):
    with pytest.raises(SettingError, match="menus"):
        read_downloads(spark, {"menus": str(tmp_path)})
