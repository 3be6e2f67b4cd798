"""Reference implementations that compute expected results without Spark, shared across tests."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pandas as pd

from larder.plans import forecasting_sql
from larder.settings import ForecastSettings
from tests.support import query_duckdb

FEATURES = list(ForecastSettings().features)
KEY = ["school_id", "ingredient_id", "base_date"]


def parse_number(text):
    """Parse a string into an (integer, amount, rate) tuple, with None for invalid conversions."""
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None, None, None
    with localcontext(prec=200, Emax=10**17, Emin=-(10**17), rounding=ROUND_HALF_UP):
        value, cent = Decimal(text), Decimal("0.01")
        is_int = -(2**31) <= value < 2**31 and value == value.to_integral_value()
        fits_decimal = abs(value) < Decimal("9999999999999.995")
        rate = Decimal(min(max(value, 0), 100)).quantize(cent)
        return (
            int(value) if is_int else None,
            value.quantize(cent) if fits_decimal else None,
            rate,
        )


def build_feature_table(data_dir):
    """Return the demand features with an ``is_test`` flag for the default train/test split."""
    features_df = pd.DataFrame(query_duckdb(data_dir, forecasting_sql.DEMAND_FEATURES))
    dates = sorted(features_df.base_date.unique())
    return features_df.assign(
        is_test=features_df.base_date >= dates[len(dates) * 4 // 5]
    )


def fit_least_squares(train_df):
    """Fit ordinary least squares on ``train_df`` and return a prediction function."""

    def build_design_matrix(df):
        return np.column_stack([np.ones(len(df)), df[FEATURES].to_numpy(float)])

    weights = np.linalg.lstsq(
        build_design_matrix(train_df), train_df.estimated_demand.to_numpy()
    )[0]
    return lambda df: build_design_matrix(df) @ weights
