"""Counterfactual estimates of births with a storm's name, had the storm not occurred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    struct,
    when,
)

from starmart.analytics.storms import filter_named_storms
from starmart.models.fitting import clamp
from starmart.operators.joins import lookup_join
from starmart.workspace import materialize

COVERAGE = 0.9
MIN_DONORS = 50

# Year offsets from the season: two pre-periods for a name's level and trend, then the outcome.
_PERIODS = {
    "births_earlier": (-6, -4),
    "births_before": (-3, -1),
    "births_after": (1, 3),
}

# Features used to match similar names, ordered from coarsest to finest.
_MATCHING_FEATURES = ("magnitude", "size", "trend")


def estimate_counterfactual_births(
    storms: DataFrame, yearly_births: DataFrame
) -> DataFrame:
    """Estimate each named storm's effect on births with its name over the next three years.

    Names never used for a storm form the donor pool for each season. Their growth, relative to all
    donors in that season, is estimated per stratum of similar size and trend. A storm name's
    `expected_births` comes from the finest stratum with enough donors. That stratum's quantiles
    give `gained_low` and `gained_high`: if the storm had no effect, this interval contains zero
    with probability `COVERAGE`. Names with zero `births_before` get no estimate.
    """
    storms = materialize(
        filter_named_storms(storms).select(
            "storm_id", "storm_name", "season", "peak_category"
        ),
        "storms",
    )
    histories = materialize(
        _sum_births_by_period(storms, yearly_births), "name_histories"
    )
    has_prior_births = col("births_before") > 0
    donors = histories.filter(has_prior_births & col("is_used").isNull())
    season_growth = donors.groupBy("season").agg(
        (F.sum("births_after") / F.sum("births_before")).alias("season_growth")
    )

    def with_features(names: DataFrame) -> DataFrame:
        baseline = when(has_prior_births, col("births_before") * col("season_growth"))
        return lookup_join(names, season_growth, ["season"]).withColumns(
            {"baseline": baseline, **_build_matching_features()}
        )

    treated = lookup_join(storms, histories, ["storm_name", "season"]).fillna(
        0, list(_PERIODS)
    )
    matched = _with_finest_stratum(
        with_features(treated), _compute_strata_stats(with_features(donors))
    )

    def estimate_births(stat: str) -> Column:
        return col("baseline") * col("similar")[stat]

    actual = col("births_after")
    return matched.select(
        *storms.columns,
        "births_before",
        "births_after",
        estimate_births("mean").alias("expected_births"),
        (actual - estimate_births("mean")).alias("births_gained"),
        (actual - estimate_births("high")).alias("gained_low"),
        (actual - estimate_births("low")).alias("gained_high"),
        when(col("baseline").isNotNull(), col("similar.donors")).alias("donor_count"),
    )


def _sum_births_by_period(storms: DataFrame, yearly_births: DataFrame) -> DataFrame:
    """Sum each name's births over the `_PERIODS` around every season with a named storm."""
    offset = col("year_offset")
    offsets = [
        year for start, end in _PERIODS.values() for year in range(start, end + 1)
    ]
    # Repartition by name before the 9x explode, so the aggregation needs no further shuffle.
    exploded = (
        yearly_births.repartition("birth_name")
        .withColumn("year_offset", explode(lit(offsets)))
        .withColumn("season", col("birth_year") - offset)
        .filter(col("season").isin(storms.agg(collect_set("season")).first()[0]))
    )
    period_totals = exploded.groupBy(
        col("birth_name").alias("storm_name"), "season"
    ).agg(
        *[
            F.sum(when(offset.between(*years), col("births")).otherwise(0)).alias(
                period
            )
            for period, years in _PERIODS.items()
        ]
    )
    storm_names = storms.select("storm_name", lit(True).alias("is_used")).distinct()
    return period_totals.join(storm_names, "storm_name", "left")


def _build_matching_features() -> dict[str, Column]:
    log_births = log2(col("births_before") + 1)
    log_growth = log_births - log2(col("births_earlier") + 1)
    return {
        "magnitude": least(floor(log_births / 3), lit(3)),
        "size": floor(log_births),
        "trend": clamp(floor(2 * log_growth + 0.5), -3, 3),
    }


def _compute_strata_stats(donors: DataFrame) -> DataFrame:
    """Aggregate donor growth at each rollup level of `_MATCHING_FEATURES` (a few hundred rows)."""
    growth = col("births_after") / col("baseline")
    tail_probability = (1 - COVERAGE) / 2
    quantiles = percentile_approx(
        growth, [tail_probability, 1 - tail_probability], 1000
    )
    mean = F.sum("births_after") / F.sum("baseline")
    stats = struct(
        count("*").alias("donors"),
        mean.alias("mean"),
        least(quantiles[0], mean).alias("low"),
        greatest(quantiles[1], mean).alias("high"),
    )
    strata = (
        donors.filter(col("baseline") > 0)
        .rollup(*_MATCHING_FEATURES)
        .agg(stats.alias("learned"))
    )
    is_eligible = (col("learned.donors") >= MIN_DONORS) | col(
        _MATCHING_FEATURES[0]
    ).isNull()
    return materialize(strata.filter(is_eligible), "donor_classes")


def _with_finest_stratum(names: DataFrame, strata: DataFrame) -> DataFrame:
    """Add a `similar` column with the statistics of each name's finest available stratum."""
    global_stats = (
        strata.filter(col(_MATCHING_FEATURES[0]).isNull()).select("learned").scalar()
    )
    names = names.withColumn("similar", global_stats)
    for depth in range(1, len(_MATCHING_FEATURES) + 1):
        level_stats = strata
        for finer_feature in _MATCHING_FEATURES[depth:]:
            level_stats = level_stats.filter(col(finer_feature).isNull()).drop(
                finer_feature
            )
        names = lookup_join(names, level_stats, _MATCHING_FEATURES[:depth])
        names = names.withColumn("similar", coalesce("learned", "similar")).drop(
            "learned"
        )
    return names
