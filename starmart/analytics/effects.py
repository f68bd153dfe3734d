"""The effect of a storm on the popularity of its name for babies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    least,
    lit,
    soundex,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starmart.analytics.storms import filter_named_storms
from starmart.functions.text import is_full_match
from starmart.operators.aggregates import compute_exact_median
from starmart.operators.joins import (
    materialize_distinct_keys,
    is_broadcastable,
    prefilter_by_join_keys,
    lookup_join,
)
from starmart.quality.names import sum_births_by
from starmart.workspace import materialize, run_concurrently

# Comparison years as offsets from a storm's season. The season itself is excluded.
COMPARISON_YEAR_OFFSETS = (-3, -2, -1, 1, 2, 3)
EVENT_STUDY_YEARS = range(-5, 6)

NAME_YEAR_KEY = ("birth_name", "birth_year")


def explode_year_offsets(storms: DataFrame, offsets: Iterable[int]) -> DataFrame:
    """Explode named storms by `year_offset` and add the `birth_name` and `birth_year` join keys."""
    exploded = filter_named_storms(storms).withColumn(
        "year_offset", explode(lit(list(offsets)))
    )
    return exploded.withColumns(
        {
            "birth_name": col("storm_name"),
            "birth_year": col("season") + col("year_offset"),
        }
    )


def pool_non_storm_names(births: DataFrame, storms: DataFrame) -> DataFrame:
    """Set `birth_name` to null for non-storm names, if the storm names can be broadcast.

    Births for storm names and totals across all names stay exact, while partial aggregation by
    name collapses most of the table before the shuffle.
    """
    storm_names = materialize_distinct_keys(storms, ["storm_name"])
    if not is_broadcastable(storm_names):
        return births
    joined = births.join(
        broadcast(storm_names), col("birth_name") == col("storm_name"), "left"
    )
    return joined.withColumn("birth_name", col("storm_name")).drop("storm_name")


def drop_non_storm_names(births: DataFrame, storms: DataFrame) -> DataFrame:
    """Filter out the rows that `pool_non_storm_names` would pool, before a join with storms."""
    storm_names = storms.select(col("storm_name").alias("birth_name"))
    return prefilter_by_join_keys(births, storm_names, ["birth_name"])


def sum_before_and_after(value: Column, prefix: str) -> list[Column]:
    """Sum `value` separately over the years before and after the season, defaulting to 0."""
    periods = {"before": col("year_offset") < 0, "after": col("year_offset") > 0}
    return [
        coalesce(F.sum(when(in_period, value)), lit(0)).alias(f"{prefix}_{period}")
        for period, in_period in periods.items()
    ]


def _with_birth_counts(storm_years: DataFrame, yearly: DataFrame) -> DataFrame:
    """Add the name's yearly `births` (0 if missing) and the total `all_births` (null if missing)."""
    totals = sum_births_by(yearly, "birth_year").withColumnRenamed(
        "births", "all_births"
    )
    with_births = lookup_join(storm_years, yearly, NAME_YEAR_KEY).fillna(0, ["births"])
    return lookup_join(with_births, totals, ["birth_year"])


def compute_name_effect(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Compare each storm name's share of births in the three years before and after its season."""
    period_totals = (
        _with_birth_counts(
            explode_year_offsets(storms, COMPARISON_YEAR_OFFSETS), yearly
        )
        .groupBy("storm_id", "storm_name", "season", "peak_category", "states_hit")
        .agg(
            *sum_before_and_after(col("births"), "births"),
            *sum_before_and_after(col("all_births"), "all"),
        )
    )
    share_before = try_divide("births_before", "all_before")
    share_after = try_divide("births_after", "all_after")
    return period_totals.withColumns(
        {
            "share_before": share_before,
            "share_after": share_after,
            "share_ratio": try_divide(share_after, share_before),
        }
    ).drop("all_before", "all_after")


def aggregate_effect_by_category(effects: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_name_effect` by peak category and landfall status."""
    group_keys = ["peak_category", "reached_land"]
    materialized = materialize(
        effects.withColumn("reached_land", col("states_hit") > 0), "effects"
    )
    valid_effects = materialized.filter(col("share_ratio").isNotNull())
    totals = valid_effects.groupBy(*group_keys).agg(
        count("*").alias("storm_count"),
        F.sum("births_before").alias("births_before"),
        F.sum("births_after").alias("births_after"),
        avg("share_ratio").alias("mean_ratio"),
        count_if(col("births_after") < col("births_before")).alias(
            "fewer_births_count"
        ),
    )
    medians = compute_exact_median(
        valid_effects, group_keys, "share_ratio", "median_ratio"
    )
    return totals.join(medians, group_keys).select(
        *totals.columns[:-1], "median_ratio", "fewer_births_count"
    )


def compare_hit_and_other_states(storms: DataFrame, births: DataFrame) -> DataFrame:
    """Compare the change in namesake births in the states a storm hit with all other states."""
    state_births = sum_births_by(births, *NAME_YEAR_KEY, "birth_state_code")
    storm_years = explode_year_offsets(
        storms.filter(col("states_hit") > 0), COMPARISON_YEAR_OFFSETS
    )
    was_hit = array_contains("hit_states", col("birth_state_code"))
    period_totals = (
        lookup_join(storm_years, state_births, NAME_YEAR_KEY)
        .groupBy("storm_id", "storm_name")
        .agg(
            *sum_before_and_after(when(was_hit, col("births")), "hit"),
            *sum_before_and_after(when(~was_hit, col("births")), "other"),
        )
    )
    change_ratios = [
        try_divide(f"{prefix}_after", f"{prefix}_before") for prefix in ("hit", "other")
    ]
    return period_totals.withColumn("contrast", try_divide(*change_ratios))


def compute_event_study(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Average storm names' yearly shares by category, indexed to the year before the storm."""
    share = col("births") / col("all_births")
    baseline_share = F.max(when(col("year_offset") == -1, share)).over(
        Window.partitionBy("storm_id")
    )
    return (
        _with_birth_counts(explode_year_offsets(storms, EVENT_STUDY_YEARS), yearly)
        .withColumn("index", try_divide(share, baseline_share))
        .groupBy("peak_category", "year_offset")
        .agg(
            count("index").alias("storm_count"),
            avg("index").alias("mean_index"),
            F.sum(when(col("index").isNotNull(), col("births"))).alias("births"),
        )
        .filter(col("storm_count") > 0)
    )


def match_controls(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Match each storm name to the non-storm name with the nearest prior-year birth count."""
    storms, yearly = run_concurrently(
        storms.sparkSession,
        lambda: materialize(
            filter_named_storms(storms).select("storm_id", "storm_name", "season"),
            "storms",
        ),
        lambda: materialize(yearly.select(*NAME_YEAR_KEY, "births"), "yearly_births"),
    )
    namesake_births = drop_non_storm_names(yearly, storms)
    treated = lookup_join(
        explode_year_offsets(storms, [-1]), namesake_births, NAME_YEAR_KEY, "inner"
    )
    with_controls = lookup_join(
        treated, _find_nearest_controls(storms, yearly), ["birth_year", "births"]
    )
    matched = pairs = materialize(
        with_controls.withColumn("next_year", col("season") + 1), "controls"
    )
    for name_column, births_column in (
        ("storm_name", "births_after"),
        ("control_name", "control_after"),
    ):
        join_keys = [name_column, "next_year"]
        matched = lookup_join(
            matched,
            prefilter_by_join_keys(
                yearly.toDF(*join_keys, births_column), pairs, join_keys
            ),
            join_keys,
        )
    has_control = col("control_name").isNotNull()
    return matched.select(
        "storm_id",
        "storm_name",
        col("births").alias("births_before"),
        zeroifnull("births_after").alias("births_after"),
        "control_name",
        "control_before",
        when(has_control, zeroifnull("control_after")).alias("control_after"),
    )


def _find_nearest_controls(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Find the nearest control name for each distinct birth count in each year.

    Sorts only a year's distinct counts (fewer than sqrt(2n) for n births) rather than its names.
    """
    storm_names = storms.select(
        col("storm_name").alias("birth_name"), lit(True).alias("is_used")
    )
    distinct_counts = (
        yearly.join(storm_names.distinct(), "birth_name", "left")
        .groupBy("birth_year", "births")
        .agg(F.min(when(col("is_used").isNull(), col("birth_name"))).alias("candidate"))
    )
    candidate = when(col("candidate").isNotNull(), struct("candidate", "births"))

    def find_nearest(sort_order: Column) -> Column:
        window = Window.partitionBy("birth_year").orderBy(sort_order)
        nearest = last(candidate, ignorenulls=True).over(window)
        scored_candidate = struct(
            F.abs(nearest["births"] - col("births")).alias("gap"),
            nearest["candidate"].alias("control_name"),
            nearest["births"].alias("control_before"),
        )
        return when(nearest.isNotNull(), scored_candidate)

    controls = distinct_counts.withColumn(
        "best", least(find_nearest(asc("births")), find_nearest(desc("births")))
    )
    return controls.select(
        "birth_year", "births", "best.control_name", "best.control_before"
    )


def compute_sound_alike_effect(storms: DataFrame, yearly: DataFrame) -> DataFrame:
    """Sum births before and after each storm for other names with the same Soundex code.

    Aggregating by code and subtracting the storm name's births avoids a pairwise join of names.
    """
    alpha_pattern = "[a-z]+"
    eligible_storms = storms.filter(is_full_match("storm_name", alpha_pattern))
    soundex_code = soundex("birth_name").alias("sound_code")
    eligible_births = yearly.filter(is_full_match("birth_name", alpha_pattern)).select(
        "*", soundex_code
    )
    storms, soundex_births = run_concurrently(
        storms.sparkSession,
        lambda: materialize(
            eligible_storms.select("storm_id", "storm_name", "season"), "storms"
        ),
        lambda: materialize(eligible_births, "coded_births"),
    )
    soundex_year_key = ["sound_code", "birth_year"]
    soundex_totals = sum_births_by(soundex_births, *soundex_year_key).withColumnRenamed(
        "births", "all_alike"
    )
    names = soundex_births.select(
        "sound_code", col("birth_name").alias("storm_name")
    ).distinct()

    namesake_births = drop_non_storm_names(soundex_births.drop("sound_code"), storms)
    storm_years = lookup_join(
        explode_year_offsets(storms, COMPARISON_YEAR_OFFSETS),
        namesake_births,
        NAME_YEAR_KEY,
    )
    storm_years = storm_years.withColumn("sound_code", soundex("storm_name"))
    period_totals = (
        lookup_join(storm_years, soundex_totals, soundex_year_key)
        .groupBy("storm_id", "storm_name", "sound_code")
        .agg(*sum_before_and_after(col("all_alike") - zeroifnull("births"), "alike"))
    )
    with_name_counts = lookup_join(
        period_totals, names.groupBy("sound_code").count(), ["sound_code"]
    )
    with_name_counts = lookup_join(
        with_name_counts,
        names.withColumn("itself", lit(1)),
        ["sound_code", "storm_name"],
    )
    return with_name_counts.select(
        "storm_id",
        "storm_name",
        "sound_code",
        (zeroifnull("count") - zeroifnull("itself")).alias("alike_names"),
        "alike_before",
        "alike_after",
    )
