"""Data quality checks on the source feeds, and the impact of each issue on a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from larder.functions.labels import keyword_bitmask
from larder.functions.sql import exprs, sql_literal
from larder.functions.text import normalize_name, trim_white_space, null_if_missing
from larder.operators.cleaning import MEAL_KEY
from larder.operators.demand import filter_usable_recipes
from larder.operators.keyed import last_per_key, join_skewed_lookup
from larder.operators.tally import union_by_name, aggregate_to_rows
from larder.schemas import Table
from larder.sources.scratch import materialize
from larder.vocabulary import DEFAULT_CATEGORY, TITLE_KEYWORDS

# HyperLogLog sketches with 2^14 buckets estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def find_duplicate_meals(parsed_lines: DataFrame) -> DataFrame:
    """Return meals that appear on multiple valid lines, with the line kept by deduplication."""
    by_headcount = (
        parsed_lines.filter("defect IS NULL")
        .groupBy(*MEAL_KEY, "actual_meal_cnt")
        .agg(*exprs("count(*) AS copies", "min(line_no) AS line_no"))
    )
    meals = by_headcount.groupBy(*MEAL_KEY).agg(
        *exprs(
            "sum(copies) AS line_count",
            "count(*) AS distinct_headcounts",
            "min(actual_meal_cnt) AS min_headcount",
            "max(actual_meal_cnt) AS max_headcount",
            "min(line_no) AS kept_line_no",
            "min_by(actual_meal_cnt, line_no) AS kept_headcount",
        )
    )
    return meals.filter("line_count > 1")


def find_unmatched_schools(
    meals: DataFrame, contracts: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return cleaned meal and contract totals for school names missing from the master table."""
    school_refs = union_by_name(
        [
            meals.selectExpr("school_name", "meal_date AS day", "actual_meal_cnt"),
            contracts.selectExpr(
                "school_name", "delivery_start AS day", "contract_amount"
            ),
        ]
    )
    totals = school_refs.groupBy("school_name").agg(
        *exprs(
            "count(actual_meal_cnt) AS meal_rows",
            "coalesce(sum(actual_meal_cnt), 0) AS headcount",
            "count(contract_amount) AS contract_rows",
            "CAST(coalesce(sum(contract_amount), 0) AS decimal(38,2)) AS contract_amount",
            "min(day) AS first_date",
            "max(day) AS last_date",
        )
    )
    master_names = schools.select(trim_white_space("school_name").alias("school_name"))
    return totals.join(master_names, "school_name", "left_anti")


def suggest_school_matches(unmatched: DataFrame, schools: DataFrame) -> DataFrame:
    """Match the output of ``find_unmatched_schools`` to stored schools by normalized name.

    If several stored schools share a normalized name, the one with the highest id is suggested.
    """
    candidates = schools.select(
        normalize_name("school_name").alias("form"),
        "school_id",
        expr("school_name AS stored_name"),
    )
    normalized = unmatched.withColumn("form", normalize_name("school_name"))
    return join_skewed_lookup(
        normalized, last_per_key(candidates, ["form"], "school_id"), ["form"]
    ).drop("form")


def find_menus_without_recipes(meals: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return cleaned meal totals for each menu that has no usable recipe."""
    unmatched_meals = meals.join(
        filter_usable_recipes(recipes), "menu_type", "left_anti"
    )
    return unmatched_meals.groupBy("menu_type").agg(
        *exprs(
            "count(*) AS meal_rows",
            "count(DISTINCT school_name) AS school_count",
            "sum(actual_meal_cnt) AS headcount",
            "min(meal_date) AS first_date",
            "max(meal_date) AS last_date",
        )
    )


def find_supplier_name_variants(feed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return supplier names that normalize to the same value, with the preferred spelling."""
    trimmed_name = trim_white_space("supplier_name").alias("supplier_name")
    feed_names = feed.select(trimmed_name).select(
        null_if_missing("supplier_name"), lit(1)
    )
    all_names = suppliers.select(trimmed_name, expr("0 AS lines")).union(feed_names)
    variants = materialize(
        all_names.filter("supplier_name != ''")
        .groupBy("supplier_name")
        .agg(*exprs("min(lines) = 0 AS is_registered", "sum(lines) AS feed_lines"))
        .withColumn("normal_form", normalize_name("supplier_name"))
    )
    sort_key = "struct(NOT is_registered, -feed_lines, supplier_name)"
    variant_groups = (
        variants.groupBy("normal_form")
        .agg(
            *exprs(
                "count(*) AS spellings",
                f"min({sort_key}).supplier_name AS preferred_name",
            )
        )
        .filter("spellings > 1")
    )
    return join_skewed_lookup(variants, variant_groups, ["normal_form"]).selectExpr(
        "supplier_name", "normal_form", "is_registered", "feed_lines", "preferred_name"
    )


def compute_keyword_coverage(feed: DataFrame) -> DataFrame:
    """Count the titles each keyword rule classifies, and its ambiguous and shadowed matches.

    Each title is scanned once to build a bitmask of matching keywords. The rules are then
    evaluated on the few distinct bitmasks, where the lowest set bit takes precedence.
    """
    bitmask_counts = feed.groupBy(
        keyword_bitmask("raw_contract_name").alias("found")
    ).count()

    def build_rule_exprs(
        rule_no: int, keyword_sql: str, category: str, **conditions: str
    ) -> tuple[str, ...]:
        return (
            f"{rule_no} AS rule_no",
            f"string({keyword_sql}) AS keyword",
            f"{sql_literal(category)} AS category",
            *(
                f"coalesce(sum(if({condition}, count, 0)), 0) AS {name}"
                for name, condition in conditions.items()
            ),
        )

    rules = []
    for bit, (keyword, category) in enumerate(TITLE_KEYWORDS.items()):
        conflict_mask = sum(
            1 << n
            for n, other in enumerate(TITLE_KEYWORDS.values())
            if other != category
        )
        is_first_match = f"(found & -found) = {1 << bit}"
        rules.append(
            build_rule_exprs(
                bit + 1,
                sql_literal(keyword),
                category,
                decided_lines=is_first_match,
                ambiguous_lines=f"{is_first_match} AND (found & {conflict_mask}) != 0",
                shadowed_lines=f"NOT {is_first_match} AND (found & {1 << bit}) != 0",
            )
        )
    fallback = {
        "decided_lines": "found = 0",
        "ambiguous_lines": "false",
        "shadowed_lines": "false",
    }
    return aggregate_to_rows(
        bitmask_counts,
        [
            *rules,
            build_rule_exprs(len(rules) + 1, "NULL", DEFAULT_CATEGORY, **fallback),
        ],
    )


def profile_columns(feed: DataFrame, table: Table) -> DataFrame:
    """Return each text column's maximum length and missing, padded and approx. distinct counts."""
    trimmed_cols = {
        f"{name}_value": trim_white_space(name) for name in table.text_columns
    }
    cleaned = feed.withColumns(trimmed_cols).withColumns(
        {name: null_if_missing(name) for name in trimmed_cols}
    )
    return aggregate_to_rows(
        cleaned,
        (
            (
                f"'{table.name}' AS table_name",
                f"'{name}' AS column_name",
                "count(*) AS line_count",
                f"count(*) - count({name}_value) AS missing_count",
                f"count_if({name}_value != {name}) AS padded_count",
                f"max(char_length({name})) AS max_length",
                f"hll_sketch_estimate(hll_sketch_agg({name}_value, {SKETCH_BITS}))"
                " AS approx_distinct",
            )
            for name in table.text_columns
        ),
    )
