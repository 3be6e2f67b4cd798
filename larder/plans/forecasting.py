"""Jobs that derive ingredient demand from the meal export and forecast it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.metering import RowCounter
from larder.operators import cleaning, date_split, demand, forecast, loading
from larder.operators.forecast import Contest
from larder.plans import steps
from larder.schemas import MEAL_FEED, RECIPES, SCHOOLS
from larder.session import run_concurrently
from larder.settings import ForecastSettings
from larder.sources.reports import Reports
from larder.sources.scratch import materialize
from larder.sources.store import Store


def daily_ingredient_demand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute demand per school, ingredient and day from the meal export and the recipes."""
    store = Store(spark, data_dir, work_dir)
    meals = _read_meal_feed(store)
    recipes = store.read(RECIPES)
    with RowCounter("ingredient demand") as counter:
        flagged_meals = steps.flag_plannable_meals(meals, recipes, counter)
        daily = materialize(
            demand.compute_daily_demand(
                flagged_meals, recipes, _count_meal_feed_rows(store)
            )
        )
    steps.require_matching_recipe(daily, meals, recipes)
    return daily


def demand_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Add lag features, a rolling mean and a weekend flag to the daily ingredient demand."""
    history = _history(Store(spark, data_dir, work_dir), settings)
    return demand.filter_complete_features(history, settings.long_lag)


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Summarize the train/test split, which is chronological to prevent data leakage."""
    store = Store(spark, data_dir, work_dir)
    recipes = store.read(RECIPES)
    meals = demand.with_recipe_flag(_read_meal_feed(store), recipes)
    daily = demand.compute_daily_demand(meals, recipes, _count_meal_feed_rows(store))
    history = demand.with_lag_features(daily, settings.long_lag)
    return date_split.describe_split(
        demand.filter_complete_features(history, settings.long_lag), settings
    )


def linear_demand_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Fit the linear demand model on the training set and return its coefficients."""
    features = demand_features(spark, data_dir, work_dir, settings)
    model, split = forecast.train_linear(features, settings)
    return forecast.describe_linear(model, features.filter(split.is_train))


def per_ingredient_demand_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Fit and evaluate one linear model per ingredient, since their units and quantities differ."""
    features = demand_features(spark, data_dir, work_dir, settings)
    return forecast.score_models_per_ingredient(features, settings)


def recursive_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast each school's demand per ingredient for the five weekdays after the last meal."""
    history = _history(Store(spark, data_dir, work_dir), settings)
    model, _ = forecast.train_linear(
        demand.filter_complete_features(history, settings.long_lag), settings
    )
    return forecast.forecast_ahead(history, model, settings.long_lag)


def compare_forecast_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compare the linear and random forest models on the test set and write the result as CSV."""
    store = Store(spark, data_dir, work_dir)
    comparison = _run_model_comparison(store, settings, kept=()).comparison()
    Reports(store, "compare_forecast_models").csv("model_comparison", comparison)
    return comparison


def forecast_prediction_pairs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return actual and predicted demand on the test set for both models, for a scatter plot."""
    store = Store(spark, data_dir, work_dir)
    return _run_model_comparison(
        store, settings, kept=demand.DEMAND_KEY
    ).prediction_pairs()


def forecast_error_by_ingredient(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compare the best model with a naive last-value baseline for each ingredient."""
    store = Store(spark, data_dir, work_dir)
    return _run_model_comparison(
        store, settings, kept=("ingredient_id", "lag_1")
    ).errors_by_ingredient()


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Backtest both models on each of the last three months to check if their ranking is stable."""
    return forecast.backtest(
        demand_features(spark, data_dir, work_dir, settings), settings
    )


def forecast_ingredient_demand(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train both models, score all feature rows with the better one and write the result as CSV."""
    store = Store(spark, data_dir, work_dir)
    evaluation = _run_model_comparison(store, settings)
    return publish_forecast(
        evaluation, Reports(store, "forecast_ingredient_demand")
    ).selectExpr(
        *demand.DEMAND_KEY,
        demand.TARGET,
        f"{evaluation.split.is_test} AS is_test",
        f"'{evaluation.winner}' AS model",
        "predicted_demand",
    )


def publish_forecast(evaluation: Contest, reports: Reports) -> DataFrame:
    """Write the model comparison and the best model's predictions, and return the predictions."""
    predictions = evaluation.predictions()
    run_concurrently(
        predictions.sparkSession,
        partial(reports.csv, "model_comparison", evaluation.comparison()),
        partial(reports.csv, "predictions", predictions),
    )
    return predictions


def _read_meal_feed(store: Store) -> DataFrame:
    feed, schools = store.read_all(MEAL_FEED, SCHOOLS)
    return loading.with_school(cleaning.clean_meals(feed), schools, "student_cnt")


def _count_meal_feed_rows(store: Store) -> int:
    return store.read(MEAL_FEED).count()


def _history(store: Store, settings: ForecastSettings) -> DataFrame:
    meals = _read_meal_feed(store)
    return steps.build_demand_history(
        store, meals, settings.long_lag, _count_meal_feed_rows(store)
    )


def _run_model_comparison(
    store: Store, settings: ForecastSettings, kept: Sequence[str] | None = None
) -> Contest:
    features = demand.filter_complete_features(
        _history(store, settings), settings.long_lag
    )
    return forecast.hold_contest(features, settings, kept=kept)
