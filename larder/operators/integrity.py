"""Validate stored tables against their declared constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from larder.functions.labels import categorize_title
from larder.functions.sql import exprs
from larder.operators.loading import with_category
from larder.operators.tally import union_by_name, aggregate_to_rows
from larder.schemas import Table

Tables = Mapping[Table, DataFrame]


def summarize_tables(tables: Tables) -> DataFrame:
    """Return the row count and id range of each table."""
    return union_by_name(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"min({table.id_column}) AS min_id",
            f"max({table.id_column}) AS max_id",
        )
        for table, df in tables.items()
    )


def count_rule_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each check constraint. A null result counts as a violation."""

    def build_check_exprs(table: Table, column: str, rule: str) -> tuple[str, ...]:
        is_violation = f"({rule}) IS NOT TRUE"
        return (
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            "count(*) AS rows_checked",
            f"count_if({is_violation}) AS violations",
            f"min({table.id_column}) FILTER (WHERE {is_violation}) AS first_id",
        )

    return union_by_name(
        aggregate_to_rows(
            df, (build_check_exprs(table, *check) for check in table.checks.items())
        )
        for table, df in tables.items()
        if table.checks
    )


def count_orphans(tables: Tables) -> DataFrame:
    """For each foreign key, count the rows that reference an id missing from the parent table.

    Rows are pre-aggregated by id before joining to the parents, so a hot key cannot skew the join.
    """
    child_tables = [table for table in tables if table.parents]
    parent_tables = dict.fromkeys(
        parent for table in child_tables for parent in table.parents
    )
    foreign_keys_sql = ", ".join(
        f"('{table.name}', '{parent.id_column}')"
        for table in child_tables
        for parent in table.parents
    )

    def count_references(table: Table) -> DataFrame:
        fk_cols = [parent.id_column for parent in table.parents]
        grouped = (
            tables[table]
            .unpivot([], fk_cols, "column_name", "id")
            .groupBy("column_name", "id")
        )
        return grouped.agg(*exprs(f"'{table.name}' AS table_name", "count(*) AS uses"))

    parent_ids = union_by_name(
        tables[parent].selectExpr(
            f"'{parent.id_column}' AS column_name",
            f"{parent.id_column} AS id",
            "true AS is_known",
        )
        for parent in parent_tables
    )
    references = union_by_name(map(count_references, child_tables)).join(
        parent_ids, ["column_name", "id"], "left"
    )
    all_foreign_keys = references.sparkSession.sql(
        f"SELECT *, 0L AS uses FROM VALUES {foreign_keys_sql} AS links(table_name, column_name)"
    )
    is_orphan = "id IS NOT NULL AND is_known IS NULL"
    return (
        union_by_name([references, all_foreign_keys])
        .groupBy("table_name", "column_name")
        .agg(
            *exprs(
                "sum(uses) AS rows_checked",
                "sum(if(id IS NULL, uses, 0)) AS null_rows",
                f"sum(if({is_orphan}, uses, 0)) AS orphan_rows",
                f"count_if({is_orphan}) AS orphan_ids",
            )
        )
    )


def count_duplicate_keys(tables: Tables) -> DataFrame:
    """Count the duplicate business keys and the resulting surplus rows in each table."""
    return union_by_name(
        df.groupBy(*table.key)
        .agg(*exprs("count(*) AS copies", f"min({table.id_column}) AS id"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{','.join(table.key)}' AS key_columns",
            "coalesce(sum(copies), 0) AS rows_checked",
            "count_if(copies > 1) AS repeated_keys",
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
            "min(id) FILTER (WHERE copies > 1) AS first_id",
        )
        for table, df in tables.items()
        if table.key
    )


def find_category_conflicts(contracts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return contracts whose title maps by keyword to a known category other than the stored one."""
    categorized = contracts.withColumnRenamed(
        "category_id", "stored_category_id"
    ).withColumn("category", categorize_title("raw_contract_name", default=None))
    return (
        with_category(categorized, categories)
        .filter("category_id != stored_category_id")
        .selectExpr(
            "contract_id",
            "school_id",
            "raw_contract_name",
            "contract_amount",
            "stored_category_id",
            "category_id AS title_category_id",
        )
    )
