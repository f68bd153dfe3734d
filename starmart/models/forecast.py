"""One-year-ahead forecasts of births per name, based on birth history and recent storms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, greatest, lit, log1p, sqrt

from starmart.analytics.effects import NAME_YEAR_KEY
from starmart.analytics.storms import get_max_category_by_name_and_year
from starmart.models.fitting import clamp, assemble_features, fit_linear
from starmart.workspace import materialize

TEST_YEARS = 5

# Year ranges, relative to the latest known year, over which births are averaged as lag features.
_LAG_WINDOWS = {
    "year_2": (-1, -1),
    "year_3": (-2, -2),
    "years_4_5": (-4, -3),
    "years_6_10": (-9, -5),
}
_STORM_LAGS = (1, 2)

# Maximum absolute year-over-year change in a forecast, on the log scale.
_MAX_GROWTH = 5.0


def _build_examples(storms: DataFrame, yearly_births: DataFrame) -> DataFrame:
    """Build an example for each year following one with births, with features from prior years."""
    name_window = Window.partitionBy("birth_name").orderBy("birth_year")

    def sum_births(start: int, end: int) -> Column:
        return coalesce(
            F.sum("births").over(name_window.rangeBetween(start, end)), lit(0)
        )

    examples = yearly_births.select(
        "birth_name",
        (col("birth_year") + 1).alias("birth_year"),
        col("births").alias("previous_births"),
        sum_births(1, 1).alias("births"),
        *[
            (sum_births(start, end) / (end - start + 1)).alias(lag_col)
            for lag_col, (start, end) in _LAG_WINDOWS.items()
        ],
    )
    for lag in _STORM_LAGS:
        lagged_storms = get_max_category_by_name_and_year(storms, [lag])
        examples = examples.join(
            lagged_storms.toDF(*NAME_YEAR_KEY, f"storm_{lag}"),
            list(NAME_YEAR_KEY),
            "left",
        )
    return examples


def _build_features() -> Column:
    """Build the feature vector, including the log ratio of each lag window to the latest year.

    The latest count is mostly noise for rare names and mostly trend for common ones, so each ratio
    also gets an interaction term with rarity.
    """
    log_births = log1p("previous_births")
    rarity = 1 / sqrt("previous_births")
    log_ratios = [log1p(lag_col) - log_births for lag_col in _LAG_WINDOWS]
    storm_categories = [col(f"storm_{lag}") for lag in _STORM_LAGS]
    return assemble_features(
        [
            log_births,
            rarity,
            *log_ratios,
            *[log_ratio * rarity for log_ratio in log_ratios],
            *storm_categories,
            *[category.isNotNull() for category in storm_categories],
        ]
    )


def forecast_births(storms: DataFrame, yearly_births: DataFrame) -> DataFrame:
    """Forecast the last `TEST_YEARS` one year ahead, using a growth model trained on earlier years.

    Falls back to the previous year's births if there is no training data.
    """
    year = col("birth_year")
    all_examples = materialize(
        _build_examples(storms, yearly_births), "forecast_examples"
    )
    first_unobserved_year = all_examples.agg(F.max(year)).first()[0] or 0
    examples = all_examples.filter(year < first_unobserved_year).withColumns(
        {
            "features": _build_features(),
            "growth": log1p("births") - log1p("previous_births"),
        }
    )
    is_test_year = year >= first_unobserved_year - TEST_YEARS
    training = examples.filter(~is_test_year)
    held_out = examples.filter(is_test_year)
    if training.isEmpty():
        predictions = held_out.withColumn("prediction", lit(0.0))
    else:
        predictions = fit_linear(training, "growth").transform(held_out)
    growth = clamp(col("prediction"), -_MAX_GROWTH, _MAX_GROWTH)
    forecast = greatest(expm1(log1p("previous_births") + growth), lit(0.0))
    return predictions.select(
        *NAME_YEAR_KEY, "previous_births", "births", forecast.alias("forecast_births")
    )
