"""Test out-of-order, replayed and interrupted merges, using synthetic data."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from starmart.definitions import load_query
from starmart.feeds import jobs, severity
from starmart.feeds.name_revisions import NameCountTable, get_valid_revisions
from starmart.feeds.pair_loads import IncrementalPairTable
from starmart.feeds.track_updates import TrackPointTable, get_valid_updates
from starmart.quality.names import load_landed_births, name_counts
from starmart.quality.storms import load_landed_points
from starmart.sources import folders
from starmart.sources.landing import read_landed
from tests.landed import (
    at_hour,
    make_name_line,
    make_name_revision,
    make_track_row,
    make_track_update,
)
from tests.support import (
    assert_matches_sql,
    query_definition,
    get_file_mtimes,
    sort_rows,
    collect_sorted_rows,
)


def make_out_of_order_batches(feed_df):
    """Split a feed at the median `issued_at` and return the batches (newer, older, newer)."""
    median_issued_at = feed_df.orderBy("issued_at").collect()[feed_df.count() // 2][
        "issued_at"
    ]
    is_newer = col("issued_at") > lit(str(median_issued_at)).cast("timestamp_ntz")
    return feed_df.filter(is_newer), feed_df.filter(~is_newer), feed_df.filter(is_newer)


def load_and_count_revisions(spark, data_dir, path):
    target = NameCountTable(spark, str(path))
    target.load(name_counts(load_landed_births(spark, data_dir)))
    source_dfs = [
        read_landed(spark, data_dir, name) for name in ("name_revisions", "state_list")
    ]
    return target, get_valid_revisions(*source_dfs)


def test_revision_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    target, revisions_df = load_and_count_revisions(spark, awkward_dir, tmp_path)
    for batch_df in make_out_of_order_batches(revisions_df):
        target.merge(batch_df)
    assert_matches_sql(target.read(), awkward_dir, load_query("name_counts_upsert"))


def test_revision_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, land, tmp_path, monkeypatch
):
    data_dir = land(
        name_lines=[make_name_line("Anna", year, 5) for year in (2000, 2001, 2002)],
        name_revisions=[
            make_name_revision(1, 0, -3, year=2000),
            make_name_revision(2, 0, 9, year=2001),
            make_name_revision(3, 0, None, year=2002),
        ],
    )
    target, revisions_df = load_and_count_revisions(spark, data_dir, tmp_path)
    initial_rows = collect_sorted_rows(target.read())
    initial_mtimes = get_file_mtimes(tmp_path).items()
    with monkeypatch.context() as patch:
        patch.setattr(folders, "put_marker", lambda *_: None)
        target.merge(revisions_df)
    assert collect_sorted_rows(target.read()) == initial_rows
    target.merge(revisions_df)
    assert initial_mtimes < get_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.rglob("birth_year=2000"))) == 1
    current_df = target.read().select("birth_year", "births", "revision_id")
    assert collect_sorted_rows(current_df) == [(2000, 5, None), (2001, 9, 2)]


def test_history_skips_no_op_revisions(spark, land):
    revisions = [
        (1, 5),
        (2, 8),
        (2, 7),
        (900, 7),
        (2000, None),
        (3000, None),
        (4000, 7),
    ]
    data_dir = land(
        name_lines=[make_name_line("Anna", 2001, 5)],
        name_revisions=[
            make_name_revision(revision_id, *change)
            for revision_id, change in enumerate(revisions)
        ],
    )
    history_df = jobs.name_count_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df.select("version", "births", "valid_from", "valid_to")
    ) == [
        (1, 5, None, at_hour(2)),
        (2, 7, at_hour(2), at_hour(2000)),
        (3, 7, at_hour(4000), None),
    ]


def test_track_update_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    target = TrackPointTable(spark, str(tmp_path))
    target.load(load_landed_points(spark, awkward_dir))
    for batch_df in make_out_of_order_batches(
        read_landed(spark, awkward_dir, "track_updates")
    ):
        target.merge(batch_df)
    assert_matches_sql(target.read(), awkward_dir, load_query("track_points_upsert"))


def test_interrupted_merge_leaves_track_points_unchanged(
    spark, land, tmp_path, monkeypatch
):
    data_dir = land(
        storm_tracks=[make_track_row(state="AA")],
        track_updates=[make_track_update(1, 1, wind=100)],
    )
    updates_df = read_landed(spark, data_dir, "track_updates")
    target = TrackPointTable(spark, str(tmp_path))
    target.load(load_landed_points(spark, data_dir))
    columns = ("wind_kt", "category", "storm_state_code", "update_id")
    with monkeypatch.context() as patch:
        patch.setattr(folders, "put_marker", lambda *_: None)
        target.merge(updates_df)
    assert collect_sorted_rows(target.read().select(*columns)) == [(70, 1, "AA", None)]
    target.merge(updates_df)
    assert collect_sorted_rows(target.read().select(*columns)) == [(100, 3, "AA", 1)]


def test_replayed_severity_upsert_writes_no_rows(spark, awkward_dir, tmp_path):
    merged_rows = collect_sorted_rows(
        jobs.severity_dim_upsert(spark, awkward_dir, str(tmp_path)).drop("is_new")
    )
    target = severity.open_severity_table(spark, str(tmp_path / "updated_severity"))
    version = target.next_version()
    updates_df = get_valid_updates(read_landed(spark, awkward_dir, "track_updates"))
    assert severity.upsert_severity(
        target, severity.updates_to_observations(updates_df)
    ) == len(merged_rows)
    assert target.written_in(version).isEmpty()
    assert collect_sorted_rows(target.read()) == merged_rows


def test_incremental_pair_load_is_append_only_and_idempotent(spark, table, tmp_path):
    rows = [(0, "anna", 1), (1, "anna", 2)]
    names_df = table("baby_name_id bigint, birth_name string, load_no int", rows)
    storms_df = table("storm_meta_id bigint, storm_name string, load_no int", rows)
    target = IncrementalPairTable(spark, str(tmp_path))
    mtimes_per_load = []
    for load_no in (1, 2, 2):
        target.add(load_no, names_df, storms_df)
        mtimes_per_load.append(get_file_mtimes(tmp_path).items())
    assert mtimes_per_load[0] < mtimes_per_load[1] == mtimes_per_load[2]
    assert collect_sorted_rows(target.read().drop("birth_name")) == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 0, 2),
        (1, 1, 2),
    ]


def test_archive_points_are_validated_like_tracks_and_geocoded_like_updates(
    spark, small_dir, land
):
    flattened_rows = [
        row[2:] + (None,)
        for row in query_definition(small_dir, "track_archive_flatten")
    ]
    points = query_definition(land(storm_tracks=flattened_rows), "storm_track_points")
    feed_dir = land(
        state_borders=read_landed(spark, small_dir, "state_borders").collect(),
        track_updates=[
            make_track_update(n, 0, latitude=p[4], longitude=p[5])
            for n, p in enumerate(points)
        ],
    )
    state_by_update_id = {
        row[0]: row[3] for row in query_definition(feed_dir, "track_state_geocode")
    }
    assert any(state_by_update_id.values())
    expected = [
        (*point[:8], state_by_update_id[n], point[9]) for n, point in enumerate(points)
    ]
    assert collect_sorted_rows(
        jobs.archive_track_points(spark, small_dir)
    ) == sort_rows(expected)
