"""Analytics jobs that read from a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import (
    crossings,
    effects,
    estimates,
    names,
    namesakes,
    placebos,
    spelling,
    storms,
    tracks,
)
from starmart.plans.names import parse_name_lines
from starmart.plans.storms import WIND_COLUMN, build_storm_phases, storms_by_name_dim
from starmart.plans.wind_scale import with_wind_category
from starmart.quality.names import load_base_births
from starmart.quality.storms import load_base_points
from starmart.sources.landing import read_landed
from starmart.sources.parquet import write_parquet
from starmart.workspace import resolve_table_dir


def _load_storm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return storms.storm_summary(load_base_points(spark, data_dir))


def _load_yearly_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.aggregate_yearly_births(load_base_births(spark, data_dir))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return storms_by_name_dim(read_landed(spark, data_dir, "storm_tracks"))


def _load_namesake_births(spark: SparkSession, data_dir: str) -> DataFrame:
    births = load_base_births(spark, data_dir)
    return effects.pool_non_storm_names(births, _load_observations(spark, data_dir))


def _load_yearly_namesake_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.aggregate_yearly_births(_load_namesake_births(spark, data_dir))


def _load_parsed_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_name_lines(read_landed(spark, data_dir, "name_lines"))


def _load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "state_list")


def storm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each storm in one row: name, lifetime, peak intensity and number of states hit."""
    return _load_storm_summary(spark, data_dir).drop("hit_states")


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storms, hurricanes, landfalls and cyclone energy by basin and season."""
    return storms.summarize_seasons(load_base_points(spark, data_dir))


def state_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the storms that reached each state, pivoted by hurricane category."""
    return storms.pivot_state_categories(
        load_base_points(spark, data_dir), _load_states(spark, data_dir)
    )


def state_damage_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hurricane's intensity over each state, with the wind scale's expected damage."""
    return storms.build_damage_outlook(
        load_base_points(spark, data_dir), _load_states(spark, data_dir)
    )


def concurrent_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of storms that were active in the same basin at the same time."""
    return storms.find_concurrent_storms(_load_storm_summary(spark, data_dir))


def storm_name_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storm name reuse, since earlier storms of the same name confound the name effect."""
    return storms.compute_name_reuse(_load_storm_summary(spark, data_dir))


def storm_state_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each storm's passages over states, with times, intensity and whether it came by sea."""
    return tracks.find_state_passages(load_base_points(spark, data_dir))


def storm_path_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect storm tracks with state borders, including states crossed between reports."""
    borders = read_landed(spark, data_dir, "state_borders")
    return crossings.compute_state_crossings(load_base_points(spark, data_dir), borders)


def storm_track_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's distance travelled, speed and time over land."""
    return tracks.compute_track_motion(load_base_points(spark, data_dir))


def storm_track_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing six-hourly reports in track gaps of up to a day."""
    return tracks.interpolate_gaps(load_base_points(spark, data_dir))


def rapid_intensification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the track points where wind speed had risen by at least 30 knots within a day."""
    return tracks.detect_rapid_intensification(load_base_points(spark, data_dir))


def landfall_chance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability per grid cell that a storm at sea reaches a state within 20 reports."""
    return tracks.compute_landfall_probabilities(load_base_points(spark, data_dir))


def national_name_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national births, share and rank by name, year and gender, with prior-year values."""
    return names.compute_national_trends(load_base_births(spark, data_dir))


def top_names_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most popular names for each state, year and gender."""
    return names.get_top_names(
        load_base_births(spark, data_dir), _load_states(spark, data_dir)
    )


def name_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each name's first, peak and last year, longest run, state count and gender split."""
    return names.summarize_lifecycles(load_base_births(spark, data_dir))


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name concentration and diversity metrics for each state and year."""
    return names.compute_diversity(load_base_births(spark, data_dir))


def state_naming_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naming similarity between states per decade, to identify comparable states."""
    return names.compute_state_similarity(
        load_base_births(spark, data_dir), _load_states(spark, data_dir)
    )


def name_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baby names into groups of spelling variants."""
    return spelling.cluster_spelling_variants(load_base_births(spark, data_dir))


def storm_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baby names at edit distance 1 from a storm name, which the exact name join misses."""
    return spelling.find_near_matches(
        _load_storm_summary(spark, data_dir), load_base_births(spark, data_dir)
    )


def storm_name_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each storm name's popularity for babies after the storm."""
    effect = effects.compute_name_effect(
        _load_storm_summary(spark, data_dir),
        _load_yearly_namesake_births(spark, data_dir),
    )
    return effect.drop("states_hit")


def storm_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the name effect by peak category and landfall status."""
    effect = effects.compute_name_effect(
        _load_storm_summary(spark, data_dir),
        _load_yearly_namesake_births(spark, data_dir),
    )
    return effects.aggregate_effect_by_category(effect)


def storm_effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of each storm's effect against similarly popular non-storm names."""
    return placebos.compute_effect_significance(
        _load_storm_summary(spark, data_dir), _load_yearly_births(spark, data_dir)
    )


def storm_hit_state_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change in namesake births in the states a storm hit with all other states."""
    return effects.compare_hit_and_other_states(
        _load_storm_summary(spark, data_dir), _load_namesake_births(spark, data_dir)
    )


def storm_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storm names' popularity from five years before to five years after, by category."""
    return effects.compute_event_study(
        _load_storm_summary(spark, data_dir),
        _load_yearly_namesake_births(spark, data_dir),
    )


def storm_matched_control_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each storm name to a similarly popular non-storm name as a control."""
    return effects.match_controls(
        _load_storm_summary(spark, data_dir), _load_yearly_births(spark, data_dir)
    )


def storm_sound_alike_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each storm's effect on phonetically similar baby names."""
    return effects.compute_sound_alike_effect(
        _load_storm_summary(spark, data_dir), _load_yearly_births(spark, data_dir)
    )


def namesakes_in_hit_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the babies given a storm's name in each state it hit, that year and the next."""
    return namesakes.count_namesakes_in_hit_states(
        with_wind_category(_load_observations(spark, data_dir), WIND_COLUMN),
        _load_namesake_births(spark, data_dir),
        _load_states(spark, data_dir),
    )


def namesake_births_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of births matching a storm's name and year, by decade, gender and category."""
    observations = with_wind_category(_load_observations(spark, data_dir), WIND_COLUMN)
    return namesakes.build_births_cube(
        observations, _load_namesake_births(spark, data_dir)
    )


def name_debuts_after_storm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that first appeared in a state shortly after a storm of the same name."""
    return namesakes.find_debuts_after_storm(
        _load_storm_summary(spark, data_dir), _load_namesake_births(spark, data_dir)
    )


def name_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report name join coverage: whether each name appears in storms, births or both."""
    return namesakes.compute_match_coverage(
        _load_observations(spark, data_dir), load_base_births(spark, data_dir)
    )


def latest_storm_before_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most recent storm of the same name for each name and birth year."""
    return namesakes.join_latest_storm_before_birth(
        _load_storm_summary(spark, data_dir), _load_yearly_births(spark, data_dir)
    )


def name_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years when a name's births halved or doubled, with any recent storm of that name."""
    return namesakes.detect_shocks(
        _load_storm_summary(spark, data_dir), _load_yearly_births(spark, data_dir)
    )


def approx_distinct_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct name counts per state and decade by rolling up persisted sketches."""
    sketches = estimates.name_sketches(load_base_births(spark, data_dir))
    persisted_sketches = write_parquet(
        sketches, resolve_table_dir(spark, "name_sketches", output_dir)
    )
    return estimates.roll_up_sketches(persisted_sketches)


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of name popularity per year and gender."""
    return estimates.popularity_quantiles(load_base_births(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names with the most input lines, which will dominate the main fact table."""
    return estimates.frequent_names(_load_parsed_name_lines(spark, data_dir))


def approx_name_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main fact table's row count before building it, to size the run."""
    phases = build_storm_phases(_load_observations(spark, data_dir))
    return estimates.name_join_size(_load_parsed_name_lines(spark, data_dir), phases)


def births_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible weighted sample of name counts that covers every state and decade."""
    return estimates.stratified_sample(load_base_births(spark, data_dir))
