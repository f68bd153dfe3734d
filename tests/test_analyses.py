"""Tests for the analytics jobs on synthetic cases small enough to verify by hand."""

from __future__ import annotations

from starmart.analytics import jobs
from tests.landed import at_hour, make_name_line, make_track_row
from tests.support import assert_same_rows, collect_sorted_rows


def test_name_share_uses_total_births_and_excludes_storm_season(spark, land):
    anna_births = {1997: 500, 1998: 10, 2000: 30, 2001: 500, 2004: 10, 2005: 500}
    data_dir = land(
        name_lines=[
            make_name_line("Anna", year, count) for year, count in anna_births.items()
        ]
        + [make_name_line("Bo", 1999, 60), make_name_line("Carl", 2002, 90)],
        storm_tracks=[make_track_row()],
    )
    expected = [("KV012001", "anna", 2001, 1, 40, 10, 0.4, 0.1, 0.25)]
    assert_same_rows(jobs.storm_name_effect(spark, data_dir), expected)


def test_name_debut_is_counted_when_any_name_has_earlier_records(spark, land):
    data_dir = land(
        name_lines=[
            make_name_line("Bo", 1990, 5),
            make_name_line("Anna", 2002, 7),
            make_name_line("Anna", 2001, 9, state="BB"),
        ],
        storm_tracks=[make_track_row(state="AA")],
    )
    expected = [("KV012001", "AA", "anna", 2001, 2002, 7, True, False)]
    assert (
        collect_sorted_rows(jobs.name_debuts_after_storm(spark, data_dir)) == expected
    )


def test_cube_total_does_not_double_count_across_categories(spark, land):
    data_dir = land(
        name_lines=[make_name_line("Anna", 2001, 5)],
        storm_tracks=[
            make_track_row(0, wind=70),
            make_track_row(6, wind=70, state="AA"),
            make_track_row(12, wind=100),
        ],
    )
    totals_df = jobs.namesake_births_cube(spark, data_dir).filter(
        "decade IS NULL AND gender IS NULL"
    )
    assert collect_sorted_rows(totals_df.drop("decade", "gender")) == [
        (None, 1, 5),
        (1, 1, 5),
        (3, 1, 5),
    ]


def test_state_passage_spans_time_gaps_but_ends_at_offshore_point(spark, land):
    state_by_hour = {0: "AA", 6: None, 12: "AA", 5000: "AA", 5006: "BB"}
    data_dir = land(
        storm_tracks=[
            make_track_row(hour, state=state) for hour, state in state_by_hour.items()
        ]
    )
    passages_df = jobs.storm_state_passages(spark, data_dir)
    assert collect_sorted_rows(
        passages_df.select("passage_no", "storm_state_code", "last_at", "from_sea")
    ) == [
        (1, "AA", at_hour(0), False),
        (2, "AA", at_hour(5000), True),
        (3, "BB", at_hour(5006), False),
    ]


def test_rapid_intensification_is_detected_on_each_day_of_long_track(spark, land):
    data_dir = land(
        storm_tracks=[make_track_row(24 * day, wind=30 * day) for day in range(70)]
    )
    intensification_df = jobs.rapid_intensification(spark, data_dir).select(
        "base_at", "gain_kt"
    )
    assert collect_sorted_rows(intensification_df) == [
        (at_hour(24 * day), 30) for day in range(69)
    ]


def test_gap_fill_interpolates_across_date_line_and_skips_gaps_over_one_day(
    spark, land
):
    data_dir = land(
        storm_tracks=[
            make_track_row(0, latitude="10.0N", longitude="179.5E", wind=60),
            make_track_row(18, latitude="13.0N", longitude="177.5W", wind=90),
            make_track_row(48),
        ]
    )
    expected = [
        ("KV012001", at_hour(6), 11.0, -179.5, 70.0),
        ("KV012001", at_hour(12), 12.0, -178.5, 80.0),
    ]
    assert_same_rows(jobs.storm_track_gap_fill(spark, data_dir), expected)


def test_landfall_probability_compounds_over_twenty_steps(spark, land):
    location = {"latitude": "0.5S", "longitude": "0.5W"}
    data_dir = land(
        storm_tracks=[
            make_track_row(0, **location),
            make_track_row(6, **location),
            make_track_row(12, state="AA"),
        ]
    )
    assert_same_rows(
        jobs.landfall_chance_grid(spark, data_dir), [(-2, -2, 2, 1 - 0.5**20)]
    )


def test_same_basin_storms_sharing_an_interval_endpoint_are_concurrent(spark, land):
    intervals = {
        "KV012001": (0, 12),
        "KV022001": (12, 24),
        "KV032001": (30, 36),
        "SC012001": (0, 36),
    }
    data_dir = land(
        storm_tracks=[
            make_track_row(hour, id=storm_id)
            for storm_id, interval in intervals.items()
            for hour in interval
        ]
    )
    expected = [("KV012001", "KV022001", at_hour(12), at_hour(12), 0, True)]
    assert collect_sorted_rows(jobs.concurrent_storms(spark, data_dir)) == expected


def test_states_without_shared_names_have_zero_similarity(spark, land):
    counts = [("Anna", 3, "AA"), ("Bo", 4, "AA"), ("Anna", 50, "BB"), ("Carl", 5, "CC")]
    data_dir = land(
        name_lines=[
            make_name_line(name, 2001, count, state) for name, count, state in counts
        ]
    )
    expected = [
        (2000, "AA", "BB", 1, 0.6),
        (2000, "AA", "CC", 0, 0.0),
        (2000, "BB", "CC", 0, 0.0),
    ]
    assert_same_rows(jobs.state_naming_similarity(spark, data_dir), expected)
