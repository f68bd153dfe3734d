"""Test streams with late-arriving files, restarts and replayed batches, using synthetic rows."""

from __future__ import annotations

from functools import partial

import pytest

from starmart import workspace
from starmart.definitions import load_query
from starmart.operators import joins
from starmart.sources import folders, keyed_table
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.landing import LANDED_SCHEMAS
from starmart.sources.raw_files import write_storm_csv
from starmart.streaming import deliveries, inbox, jobs, updates
from tests.landed import (
    STATES,
    at_hour,
    make_name_line,
    make_track_row,
    make_track_update,
)
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def open_stream(spark, tmp_path):
    return lambda stream_cls, **options: stream_cls(
        spark, str(tmp_path / "stream"), **options
    )


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


@pytest.fixture
def deliver(spark, table, arrivals):
    """Return a helper that appends updates, restarts a stream to process them, and reads its output."""

    def run(stream, *rows):
        table(LANDED_SCHEMAS["track_updates"], rows).write.parquet(
            str(arrivals), mode="append"
        )
        for query in stream.start(inbox.track_update_stream(spark, str(arrivals))):
            query.awaitTermination()
        return stream.read()

    return run


def test_updates_are_deduplicated_and_invalid_rows_quarantined(open_stream, deliver):
    stream = open_stream(updates.CleanUpdates)
    deliver(
        stream,
        make_track_update(1, 0),
        make_track_update(1, 0),
        make_track_update(2, 0, latitude=91.0),
    )
    result = deliver(stream, make_track_update(1, 0), make_track_update(3, -90_000))
    assert collect_sorted_rows(result.select("update_id")) == [(1,), (3,)]
    assert collect_sorted_rows(stream.quarantined().select("update_id", "reason")) == [
        (2, "bad_position")
    ]


def test_most_duplicates_are_dropped_before_shuffle(
    spark, table, open_stream, arrivals
):
    duplicates = table(
        LANDED_SCHEMAS["track_updates"], [make_track_update(1, 0)] * 5000
    )
    duplicates.write.parquet(str(arrivals), mode="append")
    stream = open_stream(updates.BasinDays)
    (query,) = stream.start(inbox.track_update_stream(spark, str(arrivals)))
    query.awaitTermination()
    assert collect_sorted_rows(stream.read().select("report_count")) == [(1,)]
    (dedupe,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe.customMetrics["numDroppedDuplicateRows"] < 100


def test_skewed_name_join_is_distributed_across_tasks(
    spark, table, open_stream, arrivals, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    for file_index in range(8):
        lines = (f"AA,F,2001,Anna,{births}\n" for births in range(5, 2005))
        (arrivals / f"{file_index}.TXT").write_text("".join(lines))
    storms = table(
        "storm_id string, storm_name string, season int, peak_category int",
        [("KV012001", "anna", 2001, 1)],
    )
    stream = open_stream(deliveries.NamesakeLines)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        source_df = inbox.name_line_stream(spark, str(arrivals))
        (query,) = stream.start(
            source_df, storms, table(LANDED_SCHEMAS["state_list"], STATES)
        )
        query.awaitTermination()
    rows_per_task = dict(
        stream.read().groupBy("_metadata.file_name").count().collect()
    ).values()
    assert sum(rows_per_task) == 16_000 and max(rows_per_task) <= 8_000


def test_storm_status_applies_upserts_and_deletes(open_stream, deliver):
    stream = open_stream(updates.StormStatus)

    def apply_updates(*rows):
        return collect_sorted_rows(
            deliver(stream, *rows).select("point_count", "peak_wind_kt", "observed_at")
        )

    assert apply_updates(
        make_track_update(1, 1, 0, wind=120), make_track_update(2, 7, 6)
    ) == [(2, 120, at_hour(6))]
    assert apply_updates(
        make_track_update(3, 9, 0, wind=50), make_track_update(4, 9, 6, change="delete")
    ) == [(1, 50, at_hour(0))]
    assert (
        apply_updates(
            make_track_update(5, 8, 6), make_track_update(6, 10, 0, change="delete")
        )
        == []
    )


def test_late_report_merges_two_hurricane_spells(open_stream, deliver):
    stream = open_stream(updates.HurricaneSpells)

    def apply_updates(*rows):
        return collect_sorted_rows(
            deliver(stream, *rows).select("started_at", "ended_at", "report_count")
        )

    assert apply_updates(make_track_update(1, 0, 0), make_track_update(2, 24, 24)) == [
        (at_hour(0), at_hour(0), 1),
        (at_hour(24), at_hour(24), 1),
    ]
    assert apply_updates(make_track_update(3, 12, 12), make_track_update(1, 0, 0)) == [
        (at_hour(0), at_hour(24), 3)
    ]


def test_earlier_issued_report_replaces_existing_alert(open_stream, deliver):
    stream = open_stream(updates.CategoryAlerts)
    deliver(stream, make_track_update(1, 10, wind=90))
    alerts = deliver(
        stream,
        make_track_update(2, 5, wind=64),
        make_track_update(3, 20, change="delete"),
    )
    assert collect_sorted_rows(alerts.select("alert_level", "update_id")) == [
        (1, 2),
        (2, 1),
    ]


def test_severity_surrogate_keys_are_stable_across_batches(
    spark, table, open_stream, arrivals
):
    stream = open_stream(deliveries.SeverityDimension)

    def ingest_batch(batch_name, *rows):
        write_storm_csv(
            table(LANDED_SCHEMAS["storm_tracks"], rows), str(arrivals / batch_name)
        )
        stream.start(inbox.storm_file_stream(spark, str(arrivals)))[
            0
        ].awaitTermination()
        return collect_sorted_rows(
            stream.read().select("severity_id", "storm_id", "max_sustained_wind_kt")
        )

    assert ingest_batch("first", make_track_row(id="Z", wind=None)) == [(0, "Z", None)]
    updated_rows = ingest_batch(
        "second", make_track_row(id="Z", wind=30), make_track_row(id=None)
    )
    assert updated_rows == [(0, "Z", 30), (1, None, 70)]


def test_storm_stream_handles_varying_headers_and_cleans_up_scratch_files(
    spark, open_stream, arrivals
):
    stream = open_stream(deliveries.SeverityDimension)
    scratch_root = workspace.new_scratch_dir(spark, "unused").rpartition("/")[0]
    initial_entries = folders.list_entries(spark, scratch_root)
    files = {
        "a [1].csv": ' storm_name , storm_id\n "BO, JR" , B\n',
        "b.csv": "storm_id,storm_name\nA,Cy\n",
    }
    for name, content in files.items():
        (arrivals / name).write_text(content)
        stream.start(inbox.storm_file_stream(spark, str(arrivals)))[
            0
        ].awaitTermination()
        assert folders.list_entries(spark, scratch_root) == initial_entries
    assert [row[:3] for row in collect_sorted_rows(stream.read())] == [
        (0, "B", "bo, jr"),
        (1, "A", "cy"),
    ]


def test_single_row_batch_scans_only_affected_buckets(
    open_stream, deliver, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 8192)
    stream = open_stream(updates.StormStatus)
    scans = []
    original_scan = KeyedTable._scan
    deliver(stream, *[make_track_update(n, n, n, id=f"KV{n:06}") for n in range(5000)])

    def scan_spy(*args):
        scans.append(original_scan(*args))
        return scans[-1]

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    status = deliver(stream, make_track_update(5000, 6000, 7, id="KV000007", wind=99))
    *batch_row_counts, snapshot_row_count, _ = [df.count() for df in scans]
    assert snapshot_row_count == 5000 and sum(batch_row_counts) < 1000
    assert collect_sorted_rows(status.filter("wind_kt = 99").select("storm_id")) == [
        ("KV000007",)
    ]


@pytest.mark.parametrize(
    "job", ["stream_name_totals", "stream_namesake_lines", "stream_storm_name_pairs"]
)
def test_line_with_byte_order_mark_is_rejected(spark, land, job):
    lines = [
        make_name_line("Anna", 2001, 5, state="\ufeffAA"),
        make_name_line("Anna", 2001, 7),
    ]
    (row,) = collect_sorted_rows(
        getattr(jobs, job)(
            spark, land(name_lines=lines, storm_tracks=[make_track_row()])
        )
    )
    assert 7 in row


def test_rerun_raises_if_landed_table_changed(spark, land, tmp_path):
    jobs.stream_name_totals(
        spark, land(name_lines=[make_name_line("Anna", 2001, 5)]), str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="name_lines has changed"):
        jobs.stream_name_totals(
            spark, land(name_lines=[make_name_line("Bo", 2001, 5)] * 2), str(tmp_path)
        )


def test_running_stream_picks_up_new_files(spark, table, open_stream, arrivals):
    stream = open_stream(deliveries.NameTotals, every="100 milliseconds")
    states = table(LANDED_SCHEMAS["state_list"], STATES)
    (query,) = stream.start(inbox.name_line_stream(spark, str(arrivals)), states)
    try:
        for file_count, state in enumerate(["AA", "BB"], 1):
            (arrivals / "upload").write_text(f"{state},F,2001,Anna,5\nnot a line\n")
            (arrivals / "upload").rename(arrivals / f"{state}.TXT")
            query.processAllAvailable()
            assert collect_sorted_rows(stream.read()) == [
                (2001, "anna", 5 * file_count, file_count)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize("job", ["stream_namesake_lines", "stream_severity_dim"])
def test_backfill_is_idempotent(spark, small_dir, tmp_path, job):
    for _ in range(2):
        assert_is_complete(
            job, getattr(jobs, job)(spark, small_dir, str(tmp_path)), small_dir
        )


def test_rerun_ingests_new_inbox_files(spark, land, tmp_path):
    data_dir = land(name_lines=[make_name_line("Anna", 2001, 5)])
    jobs.stream_name_totals(spark, data_dir, str(tmp_path))
    (tmp_path / "name_totals/inbox/name_lines/late.TXT").write_text(
        "BB,M,2001,ANNA,7\n"
    )
    totals = jobs.stream_name_totals(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(totals) == [(2001, "anna", 12, 2)]


def assert_is_complete(job, result, data_dir):
    if job != "stream_severity_dim":
        assert_matches_sql(result, data_dir, load_query(job))
        return
    assert collect_sorted_rows(result.select("severity_id")) == list(
        zip(range(result.count()))
    )
    query_without_ids = (
        f"SELECT * EXCLUDE severity_id FROM ({load_query('storms_severity_dim')})"
    )
    assert_matches_sql(result.drop("severity_id"), data_dir, query_without_ids)
