"""Shared helpers for supervised models: feature assembly, holdout split and linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, when, zeroifnull

from starmart.functions.storm_ids import extract_season

HOLDOUT_SEASON_INTERVAL = 5

# A minimal ridge penalty that keeps the system solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


def is_held_out() -> Column:
    """Flag test set storms. Whole seasons are held out, as neighbouring storms are correlated."""
    return extract_season("storm_id") % HOLDOUT_SEASON_INTERVAL == 0


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a feature vector, filling nulls with 0."""
    return array_to_vector(
        array(*[zeroifnull(value.cast("double")) for value in features])
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to `[low, high]`, so that a single outlier cannot dominate a fit."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fit_linear(
    training: DataFrame, label: str, weight: str = ""
) -> LinearRegressionModel:
    """Regress `label` on `features` by least squares, using the one-pass normal equation solver."""
    regression = LinearRegression(
        labelCol=label, weightCol=weight, solver="normal", regParam=_RIDGE_PENALTY
    )
    return regression.fit(training)
