"""Predict each series' risk level one month ahead."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from larder.operators.balance import BALANCE_KEY, SERIES_WINDOW, CUMULATIVE_WINDOW
from larder.operators.date_split import split_by_date
from larder.settings import ForecastSettings
from larder.sources.scratch import materialize
from larder.vocabulary import AT_RISK, RISK_STATUSES

_NUM_TREES = 16
_MAX_DEPTH = 6

# Monetary features are normalized by the series' mean monthly demand to date, so that schools of
# different sizes are comparable.
_FEATURES = {
    "level": "stockout_risk_level",
    "previous_level": "coalesce(level_before, stockout_risk_level)",
    "stock": "try_divide(double(stock_diff), usual_demand)",
    "supply": "try_divide(double(supply_cost), usual_demand)",
    "demand": "try_divide(double(demand_cost), usual_demand)",
    "previous_supply": "try_divide(double(supply_before), usual_demand)",
    "usual_cover": "try_divide(usual_supply, usual_demand)",
    "usual_next_stock": "try_divide(double(stock_diff) + usual_supply, usual_demand) - 1",
    "months_since_supply": "months_between(log_date, last_supplied)",
    "calendar_month": "month(log_date)",
}


def build_labeled_examples(risk: DataFrame) -> DataFrame:
    """Build features and a ``next_level`` label for rows with data in the next calendar month.

    Features use only the current row and earlier rows of the same series.
    """
    windowed = risk.selectExpr(
        "*",
        f"lead(log_date) OVER ({SERIES_WINDOW}) AS next_date",
        f"lead(stockout_risk_level) OVER ({SERIES_WINDOW}) AS next_level",
        f"lag(stockout_risk_level) OVER ({SERIES_WINDOW}) AS level_before",
        f"lag(supply_cost) OVER ({SERIES_WINDOW}) AS supply_before",
        f"avg(double(supply_cost)) OVER ({CUMULATIVE_WINDOW}) AS usual_supply",
        f"avg(double(demand_cost)) OVER ({CUMULATIVE_WINDOW}) AS usual_demand",
        f"max(if(supply_cost > 0, log_date, NULL)) OVER ({CUMULATIVE_WINDOW}) AS last_supplied",
    )
    return windowed.filter("next_date = last_day(log_date + 1)").selectExpr(
        *BALANCE_KEY,
        "stockout_risk_level",
        "next_level",
        *(f"coalesce(double({sql}), 0D) AS {name}" for name, sql in _FEATURES.items()),
    )


def predict_next_level(risk: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Train a random forest classifier on the earlier months and predict the later ones."""
    examples = materialize(build_labeled_examples(risk))
    split = split_by_date(examples, "log_date", settings)
    # Declare the class count so every level gets a probability, even if absent from training data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(RISK_STATUSES)}}
    labeled = examples.select(
        "*", expr("double(next_level)").alias("label", metadata=label_metadata)
    )
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labeled)
    model = RandomForestClassifier(
        numTrees=_NUM_TREES,
        maxDepth=_MAX_DEPTH,
        featureSubsetStrategy="0.6",
        seed=settings.seed,
    ).fit(assembled.filter(split.is_train))
    risk_probability = least(vector_to_array("probability")[AT_RISK], lit(1.0))
    return model.transform(assembled.filter(split.is_test)).select(
        *BALANCE_KEY,
        "stockout_risk_level",
        "next_level",
        expr("int(prediction) AS predicted_level"),
        risk_probability.alias("risk_probability"),
    )
