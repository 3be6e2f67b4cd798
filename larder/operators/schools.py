"""Build the school master by merging the school register with the student counts.

Every function takes the records of both registers in one DataFrame and resolves each name by
aggregation. This avoids join fan-out on names that are shared by many districts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, lit

from larder.functions.labels import school_type
from larder.functions.numbers import parse_integer
from larder.functions.sql import exprs
from larder.functions.text import trim_white_space
from larder.operators.keyed import with_exists_flag
from larder.operators.tally import aggregate_to_rows

_HAS_NAME = "school_name != ''"
_IN_SCOPE = "school_type IS NOT NULL"
_NOT_EXCLUDED = "excluded = 'N'"
_FIRST_INFO = (
    f"min(struct(file_id, row_no, region, school_type)) FILTER (WHERE {_IN_SCOPE})"
)
_FIRST_COUNT = (
    f"min(struct(file_id, row_no, student_cnt)) FILTER (WHERE {_NOT_EXCLUDED})"
)


def _normalize_records(records: DataFrame) -> DataFrame:
    name = coalesce(trim_white_space("school_name"), lit(""))
    return records.withColumns(
        {"school_name": name, "school_type": school_type("school_kind")}
    )


def merge_registers(records: DataFrame) -> DataFrame:
    """Return one row per school name, using its first in-scope entry and first non-excluded count.

    The student count defaults to 0 if it is missing or invalid.
    """
    first_records = (
        _normalize_records(records)
        .filter(_HAS_NAME)
        .groupBy("school_name")
        .agg(*exprs(f"{_FIRST_INFO} AS info", f"{_FIRST_COUNT} AS counted"))
        .filter("info IS NOT NULL")
        .withColumn("students", trim_white_space("counted.student_cnt"))
    )
    student_count = greatest(parse_integer("students"), lit(0)).alias("student_cnt")
    return first_records.select(
        "school_name", "info.region", student_count, "info.school_type"
    )


def count_out_of_scope_kinds(records: DataFrame) -> DataFrame:
    """Count the register entries for each school kind that does not map to a school type."""
    unmapped = _normalize_records(records).filter(
        f"kind = 'school_info' AND {_HAS_NAME} AND NOT {_IN_SCOPE}"
    )
    return unmapped.groupBy("school_kind").agg(expr("count(*) AS row_count"))


def find_name_collisions(records: DataFrame) -> DataFrame:
    """Return the school names that occur with more than one (region, school type) pair."""
    variants = (
        _normalize_records(records)
        .filter(f"{_HAS_NAME} AND ({_IN_SCOPE} OR {_NOT_EXCLUDED})")
        .groupBy("school_name", "region", "school_type")
        .agg(*exprs("count(*) AS entries", f"{_FIRST_INFO} AS info"))
    )
    name_stats = variants.groupBy("school_name").agg(
        *exprs(
            f"sum(if({_IN_SCOPE}, entries, 0)) AS info_rows",
            f"count_if({_IN_SCOPE}) AS variants",
            f"sum(if({_IN_SCOPE}, 0, entries)) AS count_rows",
            "min(info).region AS kept_region",
            "min(info).school_type AS kept_type",
        )
    )
    return name_stats.filter("variants > 1")


def count_register_outcomes(records: DataFrame, schools: DataFrame) -> DataFrame:
    """Count each register's records by their outcome in a school master load."""
    name_stats = (
        _normalize_records(records)
        .groupBy("school_name")
        .agg(
            *exprs(
                "count_if(kind = 'school_info') AS entries",
                f"count_if({_IN_SCOPE}) AS in_scope",
                "count_if(kind = 'school_counts') AS counts",
                f"count_if({_NOT_EXCLUDED}) AS counted",
                f"({_FIRST_INFO}).region AS region",
            )
        )
    )
    is_new = "in_scope > 0 AND is_stored IS NULL"
    # Maps (register, outcome) to (filter on the per-name rows, record count expression).
    outcomes = {
        ("school_info", "missing_name"): (f"NOT {_HAS_NAME}", "entries"),
        ("school_info", "unmapped_kind"): (_HAS_NAME, "entries - in_scope"),
        ("school_info", "duplicate"): (f"{_HAS_NAME} AND in_scope > 0", "in_scope - 1"),
        ("school_info", "already_stored"): (
            f"{_HAS_NAME} AND in_scope > 0 AND is_stored",
            "1",
        ),
        ("school_info", "missing_region"): (
            f"{_HAS_NAME} AND {is_new} AND region IS NULL",
            "1",
        ),
        ("school_info", "inserted"): (
            f"{_HAS_NAME} AND {is_new} AND region IS NOT NULL",
            "1",
        ),
        ("school_counts", "missing_name"): (f"NOT {_HAS_NAME}", "counts"),
        ("school_counts", "excluded"): (_HAS_NAME, "counts - counted"),
        ("school_counts", "duplicate"): (f"{_HAS_NAME} AND counted > 0", "counted - 1"),
        ("school_counts", "no_school"): (
            f"{_HAS_NAME} AND counted > 0 AND in_scope = 0",
            "1",
        ),
        ("school_counts", "used"): (
            f"{_HAS_NAME} AND counted > 0 AND in_scope > 0",
            "1",
        ),
    }
    return aggregate_to_rows(
        with_exists_flag(name_stats, schools, ["school_name"], "is_stored"),
        (
            (
                f"'{kind}' AS kind",
                f"'{outcome}' AS outcome",
                f"coalesce(sum({count_expr}) FILTER (WHERE {condition}), 0) AS row_count",
            )
            for (kind, outcome), (condition, count_expr) in outcomes.items()
        ),
    )
