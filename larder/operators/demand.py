"""Compute daily ingredient demand and forecasting features from cleaned meals and recipes."""

from pyspark.sql import DataFrame

from larder.errors import require_columns
from larder.functions.dates import calendar_columns
from larder.functions.sql import exprs
from larder.functions.text import trim_white_space
from larder.operators.keyed import repartition_by_school, with_exists_flag

DEMAND_SERIES = ("school_id", "ingredient_id")
DEMAND_KEY = (*DEMAND_SERIES, "base_date")
TARGET = "estimated_demand"
TRAILING_ROWS = 7
SATURDAY = 5


def filter_usable_recipes(recipes: DataFrame) -> DataFrame:
    """Keep recipe rows with a positive quantity and trim their ``menu_type``."""
    return recipes.filter("qty_per_meal > 0").select(
        trim_white_space("menu_type").alias("menu_type"),
        "ingredient_id",
        "qty_per_meal",
    )


def with_recipe_flag(meals: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add ``has_recipe`` to ``meals``: true if the menu has a usable recipe, otherwise null."""
    return with_exists_flag(
        meals, filter_usable_recipes(recipes), ["menu_type"], "has_recipe"
    )


def compute_daily_demand(
    meals: DataFrame, recipes: DataFrame, max_meal_rows: int = 0
) -> DataFrame:
    """Compute demand per school, ingredient and day.

    ``meals`` must be cleaned and have ``school_id``, ``student_cnt`` and ``has_recipe``. Demand is
    summed across a day's menus, but headcount is not, since the same people eat each menu.

    Meals are repartitioned by school before the recipe join fans them out, so this aggregation and
    the windows in ``with_lag_features`` need no further shuffle. A school has at most one row per
    day and planned menu. ``max_meal_rows``, an upper bound on the meal row count, only sets the
    number of partitions, so that per-task memory does not grow with the input.
    """
    require_columns(
        meals, ("school_id", "student_cnt", "has_recipe"), "the meals for the forecast"
    )
    eligible_meals = meals.filter("school_id IS NOT NULL AND has_recipe").selectExpr(
        "school_id",
        "meal_date AS base_date",
        "menu_type",
        "actual_meal_cnt",
        "student_cnt",
    )
    usable_recipes = filter_usable_recipes(recipes)
    (max_ingredients,) = (
        usable_recipes.groupBy("menu_type").count().selectExpr("max(count)").first()
    )
    repartitioned = repartition_by_school(
        eligible_meals, max_meal_rows * (max_ingredients or 0)
    )
    by_day = repartitioned.join(usable_recipes, "menu_type").groupBy(*DEMAND_KEY)
    return by_day.agg(
        *exprs(
            "max(actual_meal_cnt) AS actual_meal_cnt",
            "max(student_cnt) AS student_cnt",
            f"CAST(sum(actual_meal_cnt * qty_per_meal) AS decimal(38,4)) AS {TARGET}",
        )
    ).withColumns(calendar_columns("base_date"))


def with_lag_features(demand: DataFrame, long_lag: int = 3) -> DataFrame:
    """Add lag and rolling mean features, which are null where there is insufficient history.

    Lags count rows, not days, so holidays leave no gaps. No feature leaks the current row's target.
    """
    series_window = "PARTITION BY school_id, ingredient_id ORDER BY base_date"
    trailing_window = (
        f"{series_window} ROWS BETWEEN {TRAILING_ROWS} PRECEDING AND 1 PRECEDING"
    )
    return demand.selectExpr(
        *DEMAND_KEY,
        f"double({TARGET}) AS {TARGET}",
        "actual_meal_cnt",
        "student_cnt",
        "month",
        "day_of_week",
        f"int(day_of_week >= {SATURDAY}) AS is_weekend",
    ).selectExpr(
        "*",
        f"lag({TARGET}, 1) OVER ({series_window}) AS lag_1",
        f"lag({TARGET}, {long_lag}) OVER ({series_window}) AS lag_{long_lag}",
        f"avg({TARGET}) OVER ({trailing_window}) AS rolling_7_mean",
    )


def insufficient_history_predicate(long_lag: int) -> str:
    """Return a SQL predicate matching rows with too little history to compute every feature."""
    return f"lag_{long_lag} IS NULL"


def filter_complete_features(features: DataFrame, long_lag: int = 3) -> DataFrame:
    """Keep the rows from ``with_lag_features`` that have every feature populated."""
    return features.filter(f"NOT {insufficient_history_predicate(long_lag)}")
