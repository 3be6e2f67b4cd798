"""Test helpers for building small tables and comparing results."""

import csv
import io
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from larder.schemas import CONTRACT_FEED, MEAL_FEED, SOURCE_FILES, STORE_TABLES
from larder.settings import ForecastSettings

ALL_TABLES = (SOURCE_FILES, MEAL_FEED, CONTRACT_FEED, *STORE_TABLES)

# For testing the pipeline around the random forest. The full-size model is tested separately.
SMALL_FOREST = ForecastSettings(trees=3, max_depth=6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow(table, rows):
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    arrays = {}
    for index, (name, sql_type) in enumerate(table.columns.items()):
        values = [row[index] if index < len(row) else None for row in rows]
        if sql_type.startswith("decimal"):
            arrow_type = pa.decimal128(*map(int, sql_type[8:-1].split(",")))
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        else:
            arrow_type = _ARROW_TYPES[sql_type]
        arrays[name] = pa.array(values, arrow_type)
    return pa.table(arrays)


def make_df(spark, table, rows):
    """Create a DataFrame from tuples using the table's schema."""
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(folder, rows_by_table):
    """Write all twelve tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = to_arrow(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    return str(folder)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.register(
                table.name, pq.read_table(f"{data_dir}/{table.name}.parquet")
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_as_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match in any order, with floats within ``tolerance``."""

    def get_exact_fields(row):
        return [
            (name, value is None, 0 if value is None else value)
            for name, value in sorted(row.items())
            if name not in float_columns
        ]

    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=get_exact_fields), sorted(expected, key=get_exact_fields)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert get_exact_fields(actual_row) == get_exact_fields(expected_row)
        for name in float_columns:
            assert actual_row[name] == expected_row[name] or math.isclose(
                actual_row[name],
                expected_row[name],
                rel_tol=tolerance,
                abs_tol=tolerance,
            ), (name, actual_row, expected_row)


def to_csv_bytes(records, encoding="utf-8", line_terminator="\n"):
    """Serialize records to CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode(encoding)


def get_report_folder(work_dir, job, name):
    """Return the folder of the named report from the job's latest run."""
    report_folders = Path(work_dir, "reports", job).glob(f"*/{name}")
    return max(report_folders, key=lambda path: path.stat().st_mtime)


def read_report(work_dir, job, name):
    """Read a CSV report in file order. Every part file must start with a byte-order mark."""
    rows = []
    for part_file in sorted(get_report_folder(work_dir, job, name).glob("*.csv")):
        content = part_file.read_bytes()
        assert content.startswith(b"\xef\xbb\xbf")
        rows += csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return rows
