"""Test the models against NumPy least squares and against baselines on held-out dates."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from larder.operators import title_model
from larder.plans import forecasting, forecasting_sql
from larder.schemas import CATEGORIES, CONTRACTS
from larder.settings import ForecastSettings
from larder.sources.store import Store
from tests.exact import KEY
from tests.support import query_duckdb


def rmse(predicted, actual_pdf):
    return np.sqrt(np.mean((predicted - actual_pdf.estimated_demand) ** 2))


def test_lag_and_split_dates_are_configurable(spark, sample_dir):
    split_dates = {"train_end": date(2024, 9, 30), "test_start": date(2024, 11, 1)}
    settings = ForecastSettings(long_lag=9, **split_dates)
    splits_df = forecasting.chronological_split(spark, sample_dir, settings=settings)
    train, test = splits_df.orderBy("first_date").collect()
    demand_pdf = pd.DataFrame(
        query_duckdb(sample_dir, forecasting_sql.DAILY_DEMAND)
    ).sort_values("base_date")
    eligible_dates = demand_pdf.base_date[demand_pdf.groupby(KEY[:2]).cumcount() >= 9]
    assert train.row_count == (eligible_dates <= settings.train_end).sum()
    assert test.row_count == (eligible_dates >= settings.test_start).sum()


def to_cleaned_contracts(contracts_df):
    return contracts_df.selectExpr(
        "contract_id AS line_no", "raw_contract_name", "'가공식품' AS category"
    )


def test_category_suggestions_are_accurate_for_unseen_titles(spark, larger_sample_dir):
    contracts_df, categories_df = Store(spark, larger_sample_dir).read_all(
        CONTRACTS, CATEGORIES
    )
    tokenized_df, suggestions = title_model.with_words(contracts_df), []
    for fold in range(4):
        test_df, train_df = (
            tokenized_df.where(f"pmod(hash(words), 4) {op} {fold}").drop("words")
            for op in ("=", "!=")
        )
        suggestions_df = title_model.suggest_categories(
            to_cleaned_contracts(test_df), train_df, categories_df
        )
        suggestions += suggestions_df.collect()
    true_labels = dict(contracts_df.select("contract_id", "category_id").collect())
    predictions = [row for row in suggestions if row.suggested_category_id is not None]
    assert len(predictions) > 0.75 * len(suggestions) and any(
        row.differs_from_default for row in predictions
    )
    assert (
        np.mean(
            [
                row.suggested_category_id == true_labels[row.line_no]
                for row in predictions
            ]
        )
        > 0.95
    )
