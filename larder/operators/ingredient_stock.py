"""Compare accepted deliveries with the ingredient demand of stored meals, in physical units.

Demand is a meal's headcount times a recipe's quantity, both positive, for a known school and
ingredient. Meals are aggregated by day or month before the recipe join fans them out.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from larder.functions.dates import format_month
from larder.functions.sql import exprs
from larder.operators.keyed import repartition_by_school, last_per_key
from larder.operators.tally import union_by_name

_STOCK_KEY = ("school_id", "ingredient_id")
_MENU_KEY = ("school_id", "menu_type")
_QUANTITY_TYPE = "decimal(38,4)"


class StockInputs(NamedTuple):
    """Input tables for computing each school's ingredient supply and demand."""

    deliveries: DataFrame
    meals: DataFrame
    recipes: DataFrame
    schools: DataFrame
    ingredients: DataFrame

    def planned_meals(self) -> DataFrame:
        """Return meals with a positive headcount, a known school and a usable recipe."""
        served_meals = self.meals.filter("actual_meal_cnt > 0").join(
            self.schools, "school_id", "left_semi"
        )
        return served_meals.join(self.portions(), "menu_type", "left_semi")

    def servings(self, day_expr: str) -> DataFrame:
        """Aggregate ``diners`` and ``meal_rows`` by school, menu and ``day_expr`` (SQL)."""
        grouped = self.planned_meals().groupBy(*_MENU_KEY, expr(f"{day_expr} AS day"))
        return grouped.agg(
            *exprs("sum(actual_meal_cnt) AS diners", "count(*) AS meal_rows")
        )

    def arrivals(self, day_expr: str) -> DataFrame:
        """Sum the ``delivered`` quantity by school, ingredient and ``day_expr`` (SQL)."""
        grouped = self.deliveries.groupBy(*_STOCK_KEY, expr(f"{day_expr} AS day"))
        return grouped.agg(expr("sum(quantity) AS delivered"))

    def portions(self) -> DataFrame:
        """Return recipe rows with a positive quantity of a known ingredient."""
        positive_qty_recipes = self.recipes.filter("qty_per_meal > 0")
        return positive_qty_recipes.join(self.ingredients, "ingredient_id", "left_semi")

    def by_ingredient(
        self, ingredient_totals: DataFrame, menu_totals: DataFrame
    ) -> DataFrame:
        """Union ingredient totals with menu totals expanded to one row per recipe ingredient.

        Repartitioning by school before the recipe join fans out avoids a shuffle afterwards.
        """
        renamed = ingredient_totals.withColumnRenamed(
            "ingredient_id", "own_ingredient_id"
        )
        combined = repartition_by_school(union_by_name([renamed, menu_totals])).join(
            self.portions(), "menu_type", "left"
        )
        return combined.withColumn(
            "ingredient_id", coalesce("own_ingredient_id", "ingredient_id")
        )


def compute_monthly_levels(inputs: StockInputs) -> DataFrame:
    """Compute the running balance of deliveries minus demand and flag stock below the minimum."""
    monthly_deliveries = inputs.arrivals("last_day(delivery_date)")
    cumulative_window = (
        "PARTITION BY school_id, ingredient_id ORDER BY day ROWS UNBOUNDED PRECEDING"
    )
    return (
        inputs.by_ingredient(monthly_deliveries, inputs.servings("last_day(meal_date)"))
        .withColumn("needed", expr("diners * qty_per_meal"))
        .groupBy(*_STOCK_KEY, "day")
        .agg(*exprs(_sum_quantity_sql("delivered"), _sum_quantity_sql("needed")))
        .selectExpr(
            "*", f"sum(delivered - needed) OVER ({cumulative_window}) AS stock_diff"
        )
        .join(inputs.ingredients, "ingredient_id")
        .selectExpr(
            *_STOCK_KEY,
            "day AS log_date",
            "delivered",
            "needed",
            "stock_diff",
            "greatest(stock_diff, 0) < min_stock AS below_minimum",
        )
    )


def compute_recipe_costs(inputs: StockInputs, categories: DataFrame) -> DataFrame:
    """Compute monthly demand cost per category, using each school's price as of the meal date.

    Prices and meals are unioned into one time series per school and ingredient, and the price is
    forward-filled. This avoids comparing each demand row with multiple deliveries.
    """
    deliveries_by_day = inputs.deliveries.groupBy(
        *_STOCK_KEY, expr("delivery_date AS day")
    )
    prices = deliveries_by_day.agg(expr("max_by(unit_price, delivery_id) AS price"))
    fill_window = """PARTITION BY school_id, ingredient_id ORDER BY day, price NULLS LAST
                ROWS UNBOUNDED PRECEDING"""
    by_portion = (
        inputs.by_ingredient(prices, inputs.servings("meal_date"))
        .selectExpr(
            "*", f"last(price) IGNORE NULLS OVER ({fill_window}) AS latest_price"
        )
        .filter("diners IS NOT NULL")
        .groupBy(
            "ingredient_id", "qty_per_meal", expr("trunc(day, 'month') AS month_start")
        )
        .agg(
            *exprs(
                "sum(meal_rows) AS needs",
                "sum(if(latest_price IS NULL, meal_rows, 0)) AS unpriced",
                "sum(diners * latest_price) AS cost_per_unit",
            )
        )
    )
    costs = (
        by_portion.join(inputs.ingredients, "ingredient_id")
        .groupBy("category", "month_start")
        .agg(
            *exprs(
                "sum(needs) AS need_rows",
                "sum(unpriced) AS unpriced_rows",
                "CAST(coalesce(sum(cost_per_unit * qty_per_meal), 0) AS decimal(38,2)) AS cost",
            )
        )
    )
    monthly_headcount = (
        inputs.meals.filter("actual_meal_cnt > 0")
        .groupBy(expr("trunc(meal_date, 'month') AS month_start"))
        .agg(expr("sum(actual_meal_cnt) AS diners"))
    )
    assumed_costs = categories.selectExpr(
        "category_name AS category", "category_id", "cost_per_person AS assumed_cost"
    )
    return (
        costs.join(monthly_headcount, "month_start")
        .join(
            last_per_key(assumed_costs, ["category"], "category_id"), "category", "left"
        )
        .select(
            "category",
            format_month("month_start").alias("month"),
            "need_rows",
            "unpriced_rows",
            "cost",
            expr("double(cost) / diners AS cost_per_person"),
            "assumed_cost",
        )
    )


def compute_fifo_usage(inputs: StockInputs) -> DataFrame:
    """Compute used, unmet, expired and closing quantities per school and ingredient under FIFO.

    No queue of lots is needed: the remaining stock always comes from the latest deliveries, so
    expiry only caps it at the quantity delivered within the shelf life. This reduces to a fold
    over each series' events. There are only a few per day, so the date range bounds their number.
    """
    # Events on the same day are processed in this order: delivery, expiry, usage.
    delivery_type, expiry_type, usage_type = range(3)

    def build_events_sql(
        array_expr: str, day_expr: str, event_type: int, quantity_expr: str
    ) -> str:
        event_fields = f"3 * ({day_expr}) + {event_type} AS time, CAST({quantity_expr} AS {_QUANTITY_TYPE}) AS quantity"
        return f"transform({array_expr}, row -> struct({event_fields}))"

    expired_lots = "filter(lots, row -> row.day + life <= closing_day)"
    delivery_events = build_events_sql(
        "lots", "row.day", delivery_type, "row.delivered"
    )
    expiry_events = build_events_sql(
        expired_lots, "row.day + life", expiry_type, "row.delivered"
    )
    usage_events = build_events_sql(
        "menu.meals", "row.day", usage_type, "row.diners * menu.qty_per_meal"
    )
    zero = f"CAST(0 AS {_QUANTITY_TYPE})"
    final_state = f"""
        aggregate(
            sort_array(concat({delivery_events}, {expiry_events}, flatten(transform(menus, menu -> {usage_events})))),
            struct({zero} AS stock, {zero} AS in_date, {zero} AS used),
            (now, next) -> CASE pmod(next.time, 3)
                WHEN {delivery_type} THEN struct(now.stock + next.quantity AS stock,
                                          now.in_date + next.quantity AS in_date, now.used AS used)
                WHEN {expiry_type} THEN struct(least(now.stock, now.in_date - next.quantity) AS stock,
                                          now.in_date - next.quantity AS in_date, now.used AS used)
                ELSE struct(greatest(now.stock - next.quantity, 0) AS stock, now.in_date AS in_date,
                            now.used + least(now.stock, next.quantity) AS used) END)"""
    return (
        _collect_deliveries_and_meals(inputs)
        .selectExpr("*", f"inline(array({final_state}))")
        .selectExpr(
            *_STOCK_KEY,
            "delivered",
            "used",
            "needed - used AS unmet",
            "delivered - used - stock AS expired",
            "stock AS closing_stock",
        )
    )


def _collect_deliveries_and_meals(inputs: StockInputs) -> DataFrame:
    """Collect daily deliveries and daily meals by menu into one row per school and ingredient."""
    delivery_day = "bigint(unix_date(delivery_date))"
    meal_day = "bigint(unix_date(meal_date))"
    lots_expr = "sort_array(collect_list(struct(day, delivered))) AS lots"
    meals_expr = "sort_array(collect_list(struct(day, diners))) AS meals"
    supply = (
        inputs.arrivals(delivery_day)
        .groupBy(*_STOCK_KEY)
        .agg(*exprs(lots_expr, _sum_quantity_sql("delivered")))
    )
    menus = (
        inputs.servings(meal_day)
        .groupBy(*_MENU_KEY)
        .agg(*exprs(meals_expr, "sum(diners) AS diners"))
    )
    all_days = union_by_name(
        [
            inputs.deliveries.selectExpr(f"{delivery_day} AS day"),
            inputs.planned_meals().selectExpr(f"{meal_day} AS day"),
        ]
    )
    return (
        inputs.by_ingredient(supply, menus)
        .withColumn("needed", expr("diners * qty_per_meal"))
        .groupBy(*_STOCK_KEY)
        .agg(
            *exprs(
                "flatten(collect_list(lots)) AS lots",
                "collect_list(struct(qty_per_meal, meals)) FILTER (WHERE needed > 0) AS menus",
                _sum_quantity_sql("delivered"),
                _sum_quantity_sql("needed"),
            )
        )
        .join(inputs.ingredients, "ingredient_id")
        .withColumn("life", expr("greatest(shelf_life, 0)"))
        .withColumn("closing_day", all_days.selectExpr("max(day) + 1").scalar())
    )


def _sum_quantity_sql(column: str) -> str:
    return f"CAST(coalesce(sum({column}), 0) AS {_QUANTITY_TYPE}) AS {column}"
