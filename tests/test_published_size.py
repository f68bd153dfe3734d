"""Test that loads write gzip-compressed text files, using synthetic rows."""

from __future__ import annotations

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starmart.plans.backfill import add_storms
from starmart.plans.build import build_warehouse, resume_warehouse
from starmart.plans.jobs import storms_baby_names_fact
from starmart.plans.warehouse import Warehouse
from starmart.quality.jobs import warehouse_integrity_audit
from starmart.sources import csv, raw_files
from starmart.sources.landing import LANDED_SCHEMAS
from tests.landed import make_name_line, make_track_row
from tests.support import collect_sorted_rows

MAIN_FACT = "storms_baby_names_fact"


@pytest.fixture
def namesakes_dir(land):
    lines = [make_name_line("Anna", 2001, count) for count in range(500)]
    return land(
        name_lines=lines,
        storm_tracks=[make_track_row(0), make_track_row(6, state="AA")],
    )


def read_compressed_lines(directory: Path) -> list[str]:
    """Read the lines of all part files under a directory, asserting a compression ratio above 3:1."""
    compressed = [file.read_bytes() for file in directory.rglob("part-*")]
    decompressed = b"".join(map(gzip.decompress, compressed))
    assert sum(map(len, compressed)) < len(decompressed) / 3
    return decompressed.decode().splitlines()


def test_audit_checks_every_row_of_compressed_tables(spark, namesakes_dir, tmp_path):
    audit = collect_sorted_rows(
        warehouse_integrity_audit(spark, namesakes_dir, str(tmp_path))
    )
    assert [row[3:] for row in audit if row[0] == MAIN_FACT] == [(1000, 0)] * 3
    assert len(read_compressed_lines(tmp_path / MAIN_FACT)) == 1000


def test_large_partition_is_split_into_multiple_compressed_files(spark, tmp_path):
    csv.write_csv(spark.range(0, 500_001, numPartitions=1), str(tmp_path), gzip=True)
    assert len(list(tmp_path.glob("*.csv.gz"))) == 2
    assert csv.read_csv(spark, str(tmp_path), "id bigint").count() == 500_001


@pytest.mark.parametrize(
    ("source", "headers"), [("name_lines", 0), ("storm_tracks", 1)]
)
def test_staged_sources_are_compressed(spark, land, source, headers):
    data_dir = land(
        name_lines=[make_name_line("Anna", 2001, 5)] * 500,
        storm_tracks=[make_track_row()] * 500,
    )
    staging_dir = Path(urlparse(raw_files.stage_table(spark, data_dir, source)).path)
    assert len(read_compressed_lines(staging_dir)) == 500 + headers


def test_backfill_appends_compressed_files(spark, table, namesakes_dir, tmp_path):
    build_warehouse(
        raw_files.stage_all(spark, namesakes_dir), Warehouse(spark, str(tmp_path))
    )
    backfill_df = table(
        LANDED_SCHEMAS["storm_tracks"],
        [make_track_row(id="AB011920", date="1920-01-01")],
    )
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    assert add_storms(reopened_warehouse, backfill_df, "older")
    assert len(read_compressed_lines(tmp_path / MAIN_FACT / "_extensions")) == 500
    assert reopened_warehouse.read(MAIN_FACT).count() == 1500


def test_resumed_build_writes_compressed_files(spark, namesakes_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.ledger.start_run(warehouse.file_format, new_build=True)
    resume_warehouse(
        raw_files.stage_all(spark, namesakes_dir), Warehouse(spark, str(tmp_path))
    )
    assert warehouse.ledger.finished()[MAIN_FACT] == 2
    assert len(read_compressed_lines(tmp_path / MAIN_FACT)) == 1000


def test_compressed_main_fact_is_headerless_csv(spark, namesakes_dir, tmp_path):
    storms_baby_names_fact(spark, namesakes_dir, str(tmp_path))
    rows_without_ids = [
        row.partition(",")[2] for row in read_compressed_lines(tmp_path / MAIN_FACT)
    ]
    assert sorted(rows_without_ids) == sorted(
        f"{n},{record_id},KV012001,anna,2001,1,{state},2001,anna,{n},AA,F"
        for n in range(500)
        for record_id, state in enumerate(["", "AA"])
    )
