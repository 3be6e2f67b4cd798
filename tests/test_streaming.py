"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from larder.plans import forecasting
from larder.settings import TriggerSettings
from larder.streaming import forecasting as forecast_streams
from larder.streaming import loads
from tests.exact import KEY, fit_least_squares, build_feature_table
from tests.support import assert_same_rows, collect_as_dicts

ONE_FILE_AT_A_TIME = TriggerSettings(files_per_batch=1, compact_after=2)


def assert_distinct_ids(store, table):
    df = store.read(table)
    assert df.select(table.id_column).distinct().count() == df.count()


def test_held_out_rows_are_scored_once_by_saved_model(spark, sample_dir, work_dir):
    forecast_streams.stream_forecast_scoring(
        spark, sample_dir, work_dir, TriggerSettings(files_per_batch=2)
    )
    scored_df = forecast_streams.stream_forecast_scoring(spark, sample_dir, work_dir)
    features_pdf = build_feature_table(sample_dir)
    test_pdf = features_pdf[features_pdf.is_test]
    predicted = fit_least_squares(features_pdf[~features_pdf.is_test])(test_pdf).clip(0)
    expected_pdf = test_pdf[[*KEY, "estimated_demand"]].assign(
        predicted_demand=predicted
    )
    assert_same_rows(
        collect_as_dicts(scored_df), expected_pdf.to_dict("records"), tolerance=1e-6
    )


def test_scoring_processes_only_new_input_files(spark, sample_dir, tmp_path, work_dir):
    input_dir = str(tmp_path / "inbox")
    features_df = forecasting.demand_features(spark, sample_dir)
    for month in (6, 7):
        features_df.filter(f"month = {month}").write.mode("append").parquet(input_dir)
        scored_df = forecast_streams.stream_forecast_scoring(
            spark, sample_dir, work_dir, inbox=input_dir
        )
        assert scored_df.count() == spark.read.parquet(input_dir).count() > 0
