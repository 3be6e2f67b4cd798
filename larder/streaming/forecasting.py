"""Streaming forecast jobs: feature table maintenance and scoring with a saved model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.operators import demand, forecast
from larder.operators.keyed import find_rows_to_insert, prune_by_batch_ids
from larder.operators.least_squares import INTERCEPT, LinearModel
from larder.plans import steps
from larder.plans.forecasting import demand_features
from larder.schemas import MEAL_FEED, MEAL_RECORDS, RECIPES, Table
from larder.settings import ForecastSettings, TriggerSettings
from larder.sources.store import Store
from larder.streaming.runner import (
    read_table_stream,
    enforce_line_order,
    run_batches,
    start_and_wait,
    read_parquet_stream,
)

# Deduplication state: the retained line for each meal the feature stream has processed.
SEEN_MEALS = Table(
    "seen_meals",
    {
        "school_id": "bigint",
        "meal_date": "date",
        "menu_type": "string",
        "actual_meal_cnt": "int",
        "student_cnt": "int",
    },
    key=MEAL_RECORDS.key,
    dated_by="meal_date",
    clustered_by="school_id",
    is_stream_state=True,
)

DEMAND_MODEL = Table(
    "demand_model", {"term": "string", "coefficient": "double"}, key=("term",)
)

_DEMAND_COLUMNS = {
    "school_id": "bigint",
    "ingredient_id": "bigint",
    "base_date": "date",
    demand.TARGET: "double",
}

PREDICTIONS = Table(
    "demand_predictions",
    {**_DEMAND_COLUMNS, "predicted_demand": "double"},
    key=demand.DEMAND_KEY,
)


def define_feature_table(name: str, settings: ForecastSettings) -> Table:
    """Return a feature table definition whose schema depends on ``settings.long_lag``."""
    feature_types = {
        feature: "double" if feature.startswith(("lag_", "rolling_")) else "int"
        for feature in settings.features
    }
    return Table(
        name,
        {**_DEMAND_COLUMNS, **feature_types},
        key=demand.DEMAND_KEY,
        is_stream_state=True,
    )


def stream_demand_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Update the feature table as meal lines arrive, recomputing rows that follow a late meal."""
    store = Store(spark, data_dir, work_dir)
    table = define_feature_table("demand_features", settings)
    update_features = partial(
        _recompute_features, store.read(RECIPES), table, settings.long_lag
    )
    source = read_table_stream(store, MEAL_FEED, pacing)
    handler = enforce_line_order(table.name, update_features)
    run_batches(store, table.name, source, handler, [SEEN_MEALS, table], pacing)
    return store.read_or_empty(table)


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pacing: TriggerSettings = TriggerSettings(),
    settings: ForecastSettings = ForecastSettings(),
    inbox: str | None = None,
) -> DataFrame:
    """Score feature rows with the saved linear model as their Parquet files arrive in ``inbox``.

    The first run trains and saves the model. Without an ``inbox``, the held-out test set is
    scored, which exercises the production scoring path. Returns all predictions so far.
    """
    store = Store(spark, data_dir, work_dir)
    holdout_table = define_feature_table("held_out_features", settings)
    if not store.exists(DEMAND_MODEL):
        features = demand_features(spark, data_dir, store.work_dir, settings)
        model, split = forecast.train_linear(features, settings)
        store.replace(holdout_table, features.filter(split.is_test))
        store.replace(
            DEMAND_MODEL,
            forecast.describe_linear(model, features.filter(split.is_train)),
        )

    source = read_parquet_stream(
        spark, holdout_table, inbox or store.snapshot_folder(holdout_table), pacing
    )
    predictions = (
        load_model(store).score(source, "predicted_demand").select(*PREDICTIONS.columns)
    )
    output_dir = f"{store.work_dir}/{PREDICTIONS.name}"
    writer = predictions.writeStream.format("parquet").option("path", output_dir)
    start_and_wait(store, "forecast_scoring", writer, pacing)
    return spark.read.schema(PREDICTIONS.ddl).parquet(output_dir)


def load_model(store: Store) -> LinearModel:
    """Load the saved linear model from its table, which has one row per term."""
    coefficients = dict(store.read(DEMAND_MODEL).collect())
    intercept = coefficients.pop(INTERCEPT)
    return LinearModel(tuple(coefficients), (intercept, *coefficients.values()))


def _recompute_features(
    recipes: DataFrame, table: Table, long_lag: int, store: Store, lines: DataFrame
) -> None:
    """Recompute each school's features from the date of its earliest new meal.

    Of the earlier meals, only those within the lookback window of each menu type are needed.
    """
    meals = steps.prepare_meals(store, lines).filter("school_id IS NOT NULL")
    meals_with_recipe = meals.join(
        demand.filter_usable_recipes(recipes), "menu_type", "left_semi"
    )
    seen_meals = prune_by_batch_ids(store.read_or_empty(SEEN_MEALS), meals, "school_id")
    new_meals = find_rows_to_insert(meals_with_recipe, seen_meals, SEEN_MEALS)
    inserted = store.append(SEEN_MEALS, new_meals.select(*SEEN_MEALS.columns))

    affected_schools = inserted.groupBy("school_id").agg(
        expr("min(meal_date) AS since")
    )
    recency_window = (
        "PARTITION BY school_id, menu_type, meal_date < since ORDER BY meal_date DESC"
    )
    pruned_meals = prune_by_batch_ids(store.read(SEEN_MEALS), inserted, "school_id")
    meals_in_window = (
        pruned_meals.join(affected_schools, "school_id")
        .selectExpr(
            "*", "true AS has_recipe", f"row_number() OVER ({recency_window}) AS age"
        )
        .filter(f"meal_date >= since OR age <= {max(demand.TRAILING_ROWS, long_lag)}")
    )
    history = demand.with_lag_features(
        demand.compute_daily_demand(meals_in_window, recipes, pruned_meals.count()),
        long_lag,
    )
    features = demand.filter_complete_features(history, long_lag).join(
        affected_schools, "school_id"
    )
    store.upsert(table, features.filter("base_date >= since").drop("since"))
