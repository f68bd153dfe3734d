"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
import os

import pytest

from starmart.catalog import JOBS
from tests.landed import at_hour, make_name_line, make_name_revision, make_track_row
from tests.support import assert_same_rows, collect_sorted_rows


def make_box_polygon(south, west, north, east):
    return [(south, west), (south, east), (north, east), (north, west)]


@pytest.fixture
def run(spark, land):
    return lambda job, **tables: JOBS[job](spark, land(**tables))


def test_storm_dim_and_fact_ids_follow_natural_key_order(run):
    tracks = [
        make_track_row(id="B", wind=100, state="BB"),
        make_track_row(id="B", wind=110, state="AA"),
        make_track_row(id="B", wind=40, type="TS"),
        make_track_row(id="A", name="ZOE", state="CC", date="2002-01-01"),
        make_track_row(id="A", name="ZOE", state="CC"),
        make_track_row(id="A", name="UNNAMED", state="AA"),
    ]
    assert collect_sorted_rows(run("storms_location_dim", storm_tracks=tracks)) == [
        (0, "A", "zoe", 2002, "HU", "CC"),
        (1, "B", "anna", 2001, "HU", "AA"),
        (2, "B", "anna", 2001, "HU", "BB"),
    ]
    assert collect_sorted_rows(run("storms_severity_dim", storm_tracks=tracks)) == [
        (0, "A", "zoe", 2001, 1, 70.0),
        (1, "A", "zoe", 2002, 1, 70.0),
        (2, "B", "anna", 2001, None, 40.0),
        (3, "B", "anna", 2001, 3, 110.0),
    ]
    assert collect_sorted_rows(run("storms_metadata_fact", storm_tracks=tracks)) == [
        (0, "A", "zoe", 2001, 0, 1, 0, "CC"),
        (1, "A", "zoe", 2002, 1, 1, 0, "CC"),
        (2, "B", "anna", 2001, 2, None, None, None),
        (3, "B", "anna", 2001, 3, 3, 1, "AA"),
        (4, "B", "anna", 2001, 3, 3, 2, "BB"),
    ]


def test_track_point_deduplication_keeps_greatest_row_per_timestamp(run):
    tracks = [
        *(
            make_track_row(0, wind=wind, pressure=mbar)
            for wind, mbar in [(-99, 1010), (9, 1000), (10, 900)]
        ),
        make_track_row(6, pressure=-999, name="Z"),
        make_track_row(6, pressure=950, name="B"),
        make_track_row(6, pressure=950, name="a"),
        make_track_row(12, state="ZZ", latitude="30N"),
        make_track_row(12, state="AA", latitude="9S"),
        make_track_row(12, state="AA", latitude="5S"),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(run("storm_track_points", storm_tracks=tracks))
    ] == [
        (at_hour(0), "anna", "HU", 20.0, -70.0, 10, 900, None, None),
        (at_hour(6), "b", "HU", 20.0, -70.0, 70, 950, None, 1),
        (at_hour(12), "anna", "HU", -5.0, -70.0, 70, 980, "AA", 1),
    ]


def test_effect_analyses_for_single_storm(run):
    births = {
        2000: {
            ("Anna", "AA"): 10,
            ("Anna", "BB"): 10,
            ("Bo", "AA"): 25,
            ("Cy", "AA"): 15,
        },
        2002: {("Anna", "AA"): 2, ("Anna", "BB"): 8, ("Bo", "AA"): 50},
        2003: {("Cy", "AA"): 5},
    }
    tables = {
        "name_lines": [
            make_name_line(n, year, c, s)
            for year in births
            for (n, s), c in births[year].items()
        ],
        "storm_tracks": [make_track_row(0, state="AA"), make_track_row(6, state="AA")],
    }
    assert_same_rows(
        run("storm_event_study", **tables),
        [(1, -1, 1, 1.0, 20), (1, 1, 1, 0.5, 10), (1, 2, 1, 0.0, 0)],
    )
    storm = ("KV012001", "anna")
    assert_same_rows(
        run("storm_hit_state_contrast", **tables), [(*storm, 10, 2, 10, 8, 0.25)]
    )
    assert_same_rows(
        run("storm_matched_control_names", **tables), [(*storm, 20, 10, "bo", 25, 50)]
    )


def test_placebos_have_half_to_twice_the_births_and_equal_changes_tie(run):
    changes = {
        "Anna": (9, 3),
        "TooRare": (4, 1),
        "TooCommon": (19, 1),
        "Tied": (18, 6),
        "Gone": (5, 0),
        "Bo": (9, 1),
        **{f"Up{n}": (9, 4 + n) for n in range(7)},
    }
    lines = [
        make_name_line(name, year, n)
        for name in changes
        for year, n in zip((1998, 2004), changes[name])
    ]
    tracks = [make_track_row(), make_track_row(id="KV011950", name="BO")]
    result_df = run("storm_effect_significance", name_lines=lines, storm_tracks=tracks)
    assert_same_rows(result_df, [("KV012001", "anna", 2001, 9, 3, 9, 1, 7, 0.6)])


def test_name_diversity_and_lifecycle_metrics(run):
    lines = [
        *(
            make_name_line(name, 2000, count)
            for name, count in [("Anna", 3), ("Bo", 2), ("Cy", 2)]
        ),
        make_name_line("Anna", 2000, 1, gender="M"),
        make_name_line("Anna", 2001, 4, state="BB"),
        make_name_line("Anna", 2003, 2),
    ]
    assert_same_rows(
        run("name_diversity", name_lines=lines),
        [
            ("AA", 2000, 3, 8, math.sqrt(8), 1, 0.5),
            ("AA", 2003, 1, 2, 1.0, 1, 1.0),
            ("BB", 2001, 1, 4, 1.0, 1, 1.0),
        ],
    )
    anna, *_ = collect_sorted_rows(run("name_lifecycle", name_lines=lines))
    assert anna == ("anna", 2000, 2003, 2000, 4, 10, 2, 2, 0.9)


def test_track_state_agreement_and_damage_outlook(run):
    tables = {
        "state_borders": [("AA", 1, make_box_polygon(19, -71, 21, -69))],
        "storm_tracks": [
            make_track_row(0, state="AA", wind=50),
            make_track_row(6, state="AA"),
            make_track_row(12, state="AA", latitude="30N", wind=80),
            make_track_row(18),
            make_track_row(24, state="BB", type="TS"),
        ],
    }
    assert collect_sorted_rows(run("track_state_agreement", **tables)) == [
        ("AA", 2, 1, 1),
        ("BB", 0, 1, 0),
    ]
    damage = "Power outages that could last a few to several days."
    assert collect_sorted_rows(run("state_damage_outlook", **tables)) == [
        ("KV012001", "AA", "Upper Ash", at_hour(6), 80, 1, damage)
    ]


def test_name_revision_impact(run):
    lines = [make_name_line(name, 2001, 10) for name in ("Anna", "Bo", "Cy")] + [
        make_name_line("Anna", 2002, 10)
    ]
    changes = [
        ("Anna", 99),
        ("Anna", 12),
        ("Bo", None),
        ("Cy", 10),
        ("Di", 4),
        ("Ed", None),
    ]
    revisions = [
        make_name_revision(n, n, births, name)
        for n, (name, births) in enumerate(changes)
    ]
    result_df = run("name_revision_impact", name_lines=lines, name_revisions=revisions)
    assert collect_sorted_rows(result_df) == [(2001, 1, 1, 1, 30, 26)]


def test_path_crossings_interpolate_between_points_and_across_antimeridian(run):
    borders = [
        ("AA", 1, make_box_polygon(0, 1, 2, 3)),
        ("AA", 2, make_box_polygon(0, 2, 2, 4)),
        ("AA", 3, [(1, 8), (2, 9), (1, 10), (0, 9)]),
        ("BB", 1, make_box_polygon(0, 3, 2, 6)),
        ("CC", 1, make_box_polygon(0, -179, 2, -177)),
        ("CC", 2, [(1, 7), (3, 6), (3, 8)]),
    ]
    paths = {
        "KV012001": [(0, "0E"), (12, "12E")],
        "KV022001": [(0, "178E"), (4, "178W"), (10, "178W")],
        "KV032001": [(0, "2E")],
        "KV042001": [(0, "90E"), (180, "90W")],
    }
    tracks = [
        make_track_row(
            hour, id=storm_id, latitude="1N", longitude=longitude, state="BB"
        )
        for storm_id, path in paths.items()
        for hour, longitude in path
    ]
    assert_same_rows(
        run("storm_path_crossings", state_borders=borders, storm_tracks=tracks),
        [
            ("KV012001", "AA", 1.0, 5.0, False),
            ("KV012001", "BB", 3.0, 3.0, True),
            ("KV022001", "CC", 3.0, 7.0, False),
            ("KV042001", "CC", 91.0, 2.0, False),
        ],
    )


def test_analyses_read_materialized_base_tables_from_landing_dir(spark, land):
    data_dir = land(
        name_lines=[
            make_name_line("Anna", 2000, 5),
            make_name_line("Anna", 2000, 6),
            make_name_line("Anna", 2002, 7),
        ],
        storm_tracks=[make_track_row()],
        track_archive_lines=[
            ("KV", 1, "KV011920, OLD, 1,"),
            ("KV", 2, "19200801, 0600, , HU, 20.0N, 70.0W, 70, 980,"),
        ],
    )
    rows_from_raw = collect_sorted_rows(JOBS["storm_name_effect"](spark, data_dir))
    for base_job in ("name_counts", "storm_track_points"):
        JOBS[base_job](spark, data_dir, data_dir)
    from_materialized_df = JOBS["storm_name_effect"](spark, data_dir)
    assert collect_sorted_rows(from_materialized_df) == rows_from_raw
    assert not any(
        file.endswith(("lines.parquet", "tracks.parquet"))
        for file in from_materialized_df.inputFiles()
    )

    JOBS["archive_track_points"](spark, data_dir, data_dir)
    assert collect_sorted_rows(
        JOBS["storm_summary"](spark, data_dir).select("season")
    ) == [(1920,), (2001,)]
    os.utime(f"{data_dir}/name_lines.parquet")
    with pytest.raises(RuntimeError, match="older than name_lines"):
        JOBS["name_lifecycle"](spark, data_dir)
