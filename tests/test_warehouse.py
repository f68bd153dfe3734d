"""End-to-end tests for building, rebuilding, resuming, auditing and backfilling the warehouse."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from starmart.definitions import list_query_names, load_query
from starmart.plans import jobs
from starmart.plans.backfill import add_storms
from starmart.plans.build import build_warehouse, resume_warehouse
from starmart.plans.namesakes import storms_baby_names_fact
from starmart.plans.warehouse import (
    FILE_FORMATS,
    TABLE_SCHEMAS,
    IncompleteBuildError,
    Warehouse,
)
from starmart.quality.audit import audit_warehouse, is_defect
from starmart.sources import folders
from starmart.sources.landing import LANDED_SCHEMAS
from starmart.sources.raw_files import stage_all
from tests.landed import make_name_line, make_track_row
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    parametrize_data_dir,
    collect_sorted_rows,
)


class FailingWarehouse(Warehouse):
    """Warehouse that simulates a partial write: publishes one row of table `fails_at`, then raises."""

    fails_at = ""

    def publish(self, table, df):
        if table == self.fails_at:
            super().publish(table, df.limit(1))
            raise OSError("made-up outage")
        super().publish(table, df)


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return stage_all(spark, awkward_dir)


@pytest.fixture
def tiny_sources(spark, land):
    lines = [
        make_name_line("Anna", 2001, 5),
        make_name_line("Anna", 2001, 5),
        make_name_line("Bo", 2001, 5, state="ZZ"),
    ]
    return stage_all(
        spark,
        land(
            name_lines=lines,
            storm_tracks=[make_track_row(0), make_track_row(6, state="AA")],
        ),
    )


def assert_is_main_fact(fact_df, data_dir):
    ids = [
        row_id
        for (row_id,) in collect_sorted_rows(fact_df.select("storm_baby_name_id"))
    ]
    assert ids == list(range(len(ids)))
    assert_matches_sql(
        fact_df.drop("storm_baby_name_id"), data_dir, load_query("namesake_pairs")
    )


def assert_warehouse_complete(warehouse, data_dir):
    for table in set(TABLE_SCHEMAS) & set(list_query_names()):
        assert_matches_sql(warehouse.read(table), data_dir, load_query(table))
    assert [
        (*band[:4], band[4].split()[0])
        for band in collect_sorted_rows(warehouse.read("wind_scale_ref"))
    ] == [
        (1, 64, 82, "64-82", "Power"),
        (2, 83, 95, "83-95", "Near-total"),
        (3, 96, 112, "96-112", "Electricity"),
        (4, 113, 136, "113-136", "Catastrophic"),
        (5, 137, None, "137+", "Catastrophic"),
    ]
    assert_is_main_fact(warehouse.read("storms_baby_names_fact"), data_dir)


@parametrize_data_dir("small", "awkward", "empty")
def test_main_fact_has_all_name_matches_with_sequential_ids(spark, data_dir):
    assert_is_main_fact(jobs.storms_baby_names_fact(spark, data_dir), data_dir)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_build_publishes_all_tables(spark, sources, awkward_dir, tmp_path, file_format):
    warehouse = Warehouse(spark, str(tmp_path), file_format)
    report = build_warehouse(sources, warehouse)
    assert report.published == tuple(TABLE_SCHEMAS)
    assert all(
        any((tmp_path / table).glob(f"*.{file_format}")) for table in TABLE_SCHEMAS
    )
    assert_warehouse_complete(Warehouse(spark, str(tmp_path)), awkward_dir)
    fact_dfs = warehouse.snapshot("baby_names_fact", "storms_metadata_fact").values()
    assert_is_main_fact(
        storms_baby_names_fact(*fact_dfs, pairs_per_tile=9), awkward_dir
    )


def test_rebuild_overwrites_previous_build(spark, sources, tiny_sources, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    build_warehouse(sources, warehouse)
    build_warehouse(tiny_sources, warehouse)
    assert collect_sorted_rows(warehouse.inventory()) == [
        ("baby_names_fact", 3, 0, 2),
        ("state_ref", 3, 0, 2),
        ("storms_baby_names_fact", 4, 0, 3),
        ("storms_by_name_dim", 2, None, None),
        ("storms_location_dim", 1, 0, 0),
        ("storms_metadata_fact", 2, 0, 1),
        ("storms_severity_dim", 1, 0, 0),
        ("wind_scale_ref", 5, None, None),
    ]


@pytest.mark.parametrize(
    "fails_at", ["baby_names_fact", "storms_severity_dim", "storms_baby_names_fact"]
)
def test_resume_skips_finished_tables_and_completes_build(
    spark, sources, tiny_sources, awkward_dir, tmp_path, fails_at
):
    warehouse = Warehouse(spark, str(tmp_path))
    failing_warehouse = FailingWarehouse(spark, str(tmp_path))
    build_warehouse(tiny_sources, warehouse)
    failing_warehouse.fails_at = fails_at
    with pytest.raises(OSError, match="outage"):
        build_warehouse(sources, failing_warehouse)
    finished_table_mtimes = {
        table: get_file_mtimes(tmp_path / table)
        for table in warehouse.ledger.finished()
    }
    for operation in (audit_warehouse, lambda wh: wh.read("state_ref")):
        with pytest.raises(IncompleteBuildError, match=fails_at):
            operation(warehouse)

    report = resume_warehouse(sources, warehouse)
    assert fails_at in report.published
    assert set(report.published) == set(TABLE_SCHEMAS) - set(finished_table_mtimes)
    assert {
        table: get_file_mtimes(tmp_path / table) for table in finished_table_mtimes
    } == finished_table_mtimes
    assert_warehouse_complete(warehouse, awkward_dir)

    all_mtimes = get_file_mtimes(tmp_path)
    assert resume_warehouse(sources, warehouse).published == ()
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_audit_detects_missing_row_and_orphaned_foreign_keys(
    spark, tiny_sources, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    build_warehouse(tiny_sources, warehouse)
    incomplete_df = (
        warehouse.read("baby_names_fact").filter(col("baby_name_id") != 0).checkpoint()
    )
    warehouse.publish("baby_names_fact", incomplete_df)
    violations_df = audit_warehouse(warehouse).filter(col("violations") > 0)
    assert collect_sorted_rows(violations_df.withColumn("is_defect", is_defect())) == [
        ("baby_names_fact", "baby_name_id", "dense_id", 2, 1, True),
        ("baby_names_fact", "birth_state_code", "reference", 2, 1, False),
        ("storms_baby_names_fact", "baby_name_id", "reference", 4, 2, True),
    ]


def test_backfill_is_atomic_and_continues_id_sequences(
    spark, table, tiny_sources, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    build_warehouse(tiny_sources, warehouse)
    initial_inventory = collect_sorted_rows(warehouse.inventory())
    backfill_tracks = [
        make_track_row(wind=80),
        make_track_row(wind=90, state="AA"),
        make_track_row(id="AB011920", name="BO", date="1920-01-01", state="BB"),
    ]
    backfill_tracks = table(LANDED_SCHEMAS["storm_tracks"], backfill_tracks)
    with monkeypatch.context() as patch:
        patch.setattr(folders, "put_marker", lambda *_: None)
        add_storms(warehouse, backfill_tracks, "older")
    assert collect_sorted_rows(warehouse.inventory()) == initial_inventory

    assert add_storms(warehouse, backfill_tracks, "older") and not add_storms(
        warehouse, backfill_tracks, "older"
    )
    rows_by_table = {
        name: collect_sorted_rows(df) for name, df in warehouse.snapshot().items()
    }
    assert len(rows_by_table["storms_by_name_dim"]) == 5
    assert rows_by_table["storms_severity_dim"] == [
        (0, "KV012001", "anna", 2001, 1, 80.0),
        (1, "AB011920", "bo", 1920, 1, 70.0),
        (2, "KV012001", "anna", 2001, 2, 90.0),
    ]
    assert rows_by_table["storms_location_dim"] == [
        (0, "KV012001", "anna", 2001, "HU", "AA"),
        (1, "AB011920", "bo", 1920, "HU", "BB"),
    ]
    assert rows_by_table["storms_metadata_fact"] == [
        (0, "KV012001", "anna", 2001, 0, 1, None, None),
        (1, "KV012001", "anna", 2001, 0, 1, 0, "AA"),
        (2, "AB011920", "bo", 1920, 1, 1, 1, "BB"),
        (3, "KV012001", "anna", 2001, 2, 2, 0, "AA"),
    ]
    pairs = rows_by_table["storms_baby_names_fact"]
    assert [pair[0] for pair in pairs] == list(range(7))
    assert sorted(pair[1:3] for pair in pairs[4:]) == [(0, 3), (1, 3), (2, 2)]

    build_warehouse(tiny_sources, warehouse)
    assert collect_sorted_rows(warehouse.inventory()) == initial_inventory and not list(
        tmp_path.rglob("_extensions")
    )


def test_warehouse_rejects_unsupported_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="file_format"):
        Warehouse(spark, str(tmp_path), "xml")


def test_resume_rejects_file_format_mismatch(spark, sources, tmp_path):
    Warehouse(spark, str(tmp_path)).ledger.start_run("parquet", new_build=True)
    with pytest.raises(ValueError, match="begun as parquet"):
        resume_warehouse(sources, Warehouse(spark, str(tmp_path), "csv"))


def test_invalid_source_fails_build_before_writing(spark, sources, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build_warehouse(replace(sources, storms=str(tmp_path / "missing")), warehouse)
    with pytest.raises(ValueError, match="CSV header"):
        build_warehouse(replace(sources, storms=sources.states), warehouse)
    assert get_file_mtimes(tmp_path) == {}
