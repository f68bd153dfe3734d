"""Test round trips through every file format. The malformed values are synthetic."""

from __future__ import annotations

import gzip
import json
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from starmart.plans.names import baby_names_fact
from starmart.plans.storms import storms_by_name_dim
from starmart.sources import raw_files
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.landing import LANDED_SCHEMAS, STORM_COLUMNS, read_landed
from starmart.sources.parquet import write_partitioned_parquet
from tests.support import sort_rows, parametrize_data_dir, collect_sorted_rows, settings


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product('a", \t\\#é', repeat=size)
    ]
    rows = [
        (text, index, text)
        for index, text in enumerate([*texts, None, "null", "x" * 9000])
    ]
    schema = "first string, place int, last string"
    write_csv(table(schema, rows), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), schema)) == sort_rows(
        rows
    )


def test_write_csv_overwrites_existing_rows_and_omits_header(spark, tmp_path):
    write_csv(spark.range(100), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("*.csv")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ["0", "1"]


@parametrize_data_dir("awkward", "empty")
@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("state_list", raw_files.read_state_json),
        ("storm_tracks", raw_files.read_storm_csv),
    ],
)
def test_staged_files_match_landed_rows(spark, data_dir, name, read):
    staged = read(spark, raw_files.stage_table(spark, data_dir, name))
    assert collect_sorted_rows(staged) == collect_sorted_rows(
        read_landed(spark, data_dir, name)
    )


def test_states_are_written_as_single_multiline_json_array(table, tmp_path):
    states = table(LANDED_SCHEMAS["state_list"], [("B", "Birch", ""), ("Z", "A", "a")])
    raw_files.write_state_json(states, str(tmp_path / "out"))
    (document,) = [file.read_text() for file in tmp_path.glob("out/part-*")]
    assert len(document.splitlines()) > 1
    assert json.loads(document) == [
        {"State": "A", "Abbrev": "a", "Code": "Z"},
        {"State": "Birch", "Abbrev": "", "Code": "B"},
    ]


def test_staging_preserves_leading_byte_order_mark(spark, land):
    data_dir = land(name_lines=[("AA.TXT", "\ufeffAA,F,2001,Anna,5")])
    staged = raw_files.read_name_files(
        spark, raw_files.stage_table(spark, data_dir, "name_lines")
    )
    assert collect_sorted_rows(baby_names_fact(staged)) == [
        (0, 2001, 5, "\ufeffAA", "F", "anna")
    ]


def test_csv_round_trip_preserves_byte_order_mark_in_first_field(
    spark, table, tmp_path
):
    rows = [("\ufeffKV012001", None), ("\ufeff", "")]
    write_csv(table("a string, b string", rows), str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "a string, b string")
    ) == sort_rows(rows)


def test_glob_reads_all_matches_and_directory_read_logs_skipped_files(
    spark, tmp_path, caplog
):
    for name in ("AA.TXT", "CC.txt", "DD.TXT.1", "storms.csv"):
        (tmp_path / name).write_bytes(b"one\r\n\r\n")
    (tmp_path / "BB.TXT.gz").write_bytes(gzip.compress(b"one\r\n\r\n"))

    def make_expected_rows(*file_names):
        return [(name, line) for name in file_names for line in ("", "one")]

    glob_df = raw_files.read_name_files(spark, f"{tmp_path}/*.TXT*")
    assert (
        collect_sorted_rows(glob_df)
        == make_expected_rows("AA.TXT", "BB.TXT.gz", "DD.TXT.1")
        and not caplog.text
    )
    directory_df = raw_files.read_name_files(spark, str(tmp_path))
    assert collect_sorted_rows(directory_df) == make_expected_rows(
        "AA.TXT", "BB.TXT.gz", "CC.txt"
    )
    assert "DD.TXT.1" in caplog.text and "storms.csv" in caplog.text


def test_storm_columns_are_resolved_per_file_from_padded_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "\ufeffstorm_id, storm_name, associated_records, max_sustained_wind(kt), r.34\r\n"
        'KV012001, "ANNA", 1, 70, 5\r\n'
        'KV022001, "BO, JR" , 3, 80, " a, ""b"" "\r\n'
        'KV032001, "UNNAMED", 1, 90, 5\r\n'
        "\r\n"
        'KV042001, \tCY\t , , , 6" 2\r\n'
    )
    reordered_csv = (
        b'\n note , "STORM_NAME" ,storm_id\n#x,Di,KV052001,surplus\nnote,storm_name\n'
    )
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(reordered_csv))
    (tmp_path / "empty.csv").touch()
    assert raw_files.read_storm_csv(spark, str(tmp_path)).columns == list(STORM_COLUMNS)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        named_storms = storms_by_name_dim(
            raw_files.read_storm_csv(spark, str(tmp_path), further=True)
        )
        assert named_storms.columns[-3:] == ["basin", "note", "r.34"]
        assert collect_sorted_rows(
            named_storms.select(*STORM_COLUMNS[:3], STORM_COLUMNS[9], "note", "`r.34`")
        ) == [
            (None, "storm_name", None, None, "note", None),
            ("KV012001", "anna", 1, 70.0, None, "5"),
            ("KV022001", "bo, jr", 3, 80.0, None, 'a, "b"'),
            ("KV042001", "\tcy\t", None, None, None, '6" 2'),
            ("KV052001", "di", None, None, "#x", None),
        ]


def test_malformed_state_json_raises(spark, tmp_path):
    (tmp_path / "state_list.json").write_text('[{"State": "Birch", "Code": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        raw_files.read_state_json(spark, str(tmp_path)).collect()


def test_partitioned_write_preserves_null_keys_and_overwrites_all_partitions(
    table, tmp_path
):
    schema = "year int, name string"
    write_partitioned_parquet(
        table(schema, [(1, "b"), (2, "c")]), str(tmp_path), "year"
    )
    result = write_partitioned_parquet(
        table(schema, [(None, "a"), (2, "d")]), str(tmp_path), "year"
    )
    assert collect_sorted_rows(result) == [(None, "a"), (2, "d")]
