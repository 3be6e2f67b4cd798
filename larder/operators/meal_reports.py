"""Reports on the stored meals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, expr

from larder.functions.dates import format_month
from larder.functions.numbers import percentage
from larder.functions.sql import exprs
from larder.operators.balance import (
    aggregate_monthly_headcount,
    aggregate_monthly_supply,
)
from larder.session import get_shuffle_partitions
from larder.sources.scratch import materialize


def compute_demand_per_meal(
    meals: DataFrame, schools: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Compute ingredient demand for each meal, sorted by date, school and category.

    One row per meal and category is range-partitioned before the ingredient join fans out.
    Including the meal id prevents skew when many records share a school and date. As long as the
    recipes are small enough to broadcast, the final sort needs no further shuffle.
    """
    sort_cols = ["meal_date", "school_name", "category", "meal_record_id"]
    recipe_items = recipes.join(ingredients, "ingredient_id")
    meal_categories = (
        meals.join(
            materialize(recipe_items.select("menu_type", "category").distinct()),
            "menu_type",
        )
        .join(schools, "school_id")
        .select(*sort_cols, "menu_type", "actual_meal_cnt")
        .repartitionByRange(get_shuffle_partitions(meals.sparkSession), *sort_cols)
    )
    return (
        meal_categories.join(recipe_items, ["menu_type", "category"])
        .orderBy(sort_cols)
        .selectExpr(
            "school_name",
            "meal_date",
            "menu_type",
            "actual_meal_cnt",
            "ingredient_name",
            "category",
            "CAST(actual_meal_cnt * qty_per_meal AS decimal(18,2)) AS estimated_demand",
            "unit",
        )
    )


def compute_supply_coverage(
    contracts: DataFrame, meals: DataFrame, schools: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute supply as a percentage of demand for each contracted month, lowest coverage first."""
    monthly_totals = (
        aggregate_monthly_supply(contracts)
        .join(aggregate_monthly_headcount(meals), ["school_id", "log_date"], "left")
        .join(schools, "school_id")
        .join(categories, "category_id")
        .withColumn(
            "demand_cost", expr("coalesce(actual_meal_cnt, 0) * cost_per_person")
        )
    )
    return monthly_totals.select(
        "school_name",
        "category_name",
        format_month("log_date").alias("month"),
        expr("CAST(supply_cost AS decimal(38,0)) AS supply_cost"),
        expr("CAST(demand_cost AS decimal(38,0)) AS demand_cost"),
        percentage("supply_cost", "demand_cost").alias("ratio_pct"),
    ).orderBy("month", asc_nulls_first("ratio_pct"), "school_name", "category_name")


def summarize_waste_and_attendance(meals: DataFrame, schools: DataFrame) -> DataFrame:
    """Summarize waste and attendance by region, school type, menu and month.

    The waste rate is weighted by headcount, and attendance is diners per enrolled student.
    """
    school_months = (
        meals.filter("actual_meal_cnt > 0")
        .groupBy("school_id", "menu_type", expr("last_day(meal_date) AS month_end"))
        .agg(
            *exprs(
                "count(*) AS meals",
                "sum(actual_meal_cnt) AS diners",
                "sum(waste_rate * actual_meal_cnt) AS waste",
                "sum(actual_meal_cnt) FILTER (WHERE waste_rate IS NOT NULL) AS weighed_diners",
            )
        )
    )
    enrollment_filter = "FILTER (WHERE student_cnt > 0)"
    return (
        school_months.join(schools, "school_id")
        .groupBy(
            "region",
            "school_type",
            "menu_type",
            format_month("month_end").alias("month"),
        )
        .agg(
            *exprs(
                "sum(meals) AS meal_rows",
                "sum(diners) AS headcount",
                "double(sum(waste)) / sum(weighed_diners) AS waste_rate",
                f"sum(diners) {enrollment_filter} / sum(meals * student_cnt) {enrollment_filter} AS attendance",
            )
        )
    )
