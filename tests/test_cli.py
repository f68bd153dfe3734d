"""End-to-end CLI tests using synthetic raw files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from starmart.catalog import JOBS
from starmart.cli import main
from starmart.streaming.deliveries import NameTotals
from tests.support import collect_sorted_rows

RAW_FILES = {
    "state_list.json": '[\n {"State": "Upper Ash",\n  "Abbrev": "",\n  "Code": "AA"}\n]',
    "AA.TXT": "AA,F,2001,Anna,7\nAA,F,2001, ANNA ,5\nAA,M,2001,Bo,9\nAA,M\n",
    "storms.csv": (
        "storm_id,storm_name,associated_records,storm_date,storm_time,rec_identifier,storm_type,"
        "latitude,longitude,max_sustained_wind(kt),minimum_pressure(mbar),storm_state_code\n"
        "KV012001,   ANNA, 1,2001-08-01, 0600, L, HU, 20.0N, 70.0W, 100, 960,AA\n"
        "KV022001, UNNAMED, 1,2001-08-09, 0600,  , TS, 20.0N, 60.0W,  40, -999,\n"
    ),
}


@pytest.fixture
def sources(spark, tmp_path):
    """Write the raw files and a CLI argument file containing their paths."""
    for name, content in RAW_FILES.items():
        (tmp_path / name).write_text(content)
    paths = {"states": "state_list.json", "names": "*.TXT", "storms": "storms.csv"}
    args_file = tmp_path / "sources.args"
    args_file.write_text(
        "".join(f"--{name}={tmp_path / path}\n" for name, path in paths.items())
    )
    return f"@{args_file}"


def test_build_resume_and_audit(sources, tmp_path, capsys):
    warehouse_arg = f"--warehouse={tmp_path / 'out'}"
    assert main(["build", sources, warehouse_arg]) == 0
    assert "published 8 tables" in capsys.readouterr().out
    files = list((tmp_path / "out" / "storms_baby_names_fact").glob("*.csv"))
    assert sorted(line for file in files for line in file.read_text().splitlines()) == [
        "0,1,0,KV012001,anna,2001,3,AA,2001,anna,5,AA,F",
        "1,2,0,KV012001,anna,2001,3,AA,2001,anna,7,AA,F",
    ]
    assert main(["build", sources, warehouse_arg, "--resume"]) == 0
    assert "published 0 tables" in capsys.readouterr().out

    assert main(["audit", warehouse_arg]) == 0
    files[0].with_name("stray.csv").write_text(
        "2,99,0,KV012001,anna,2001,3,AA,2001,anna,5,AA,F\n"
    )
    assert main(["audit", warehouse_arg]) == 1


def test_build_rejects_directory_without_name_files(sources, tmp_path):
    (tmp_path / "none").mkdir()
    with pytest.raises(SystemExit, match="no .TXT files"):
        main(
            [
                "build",
                sources,
                f"--names={tmp_path / 'none'}",
                f"--warehouse={tmp_path / 'out'}",
            ]
        )


def test_land_and_run_a_job(spark, sources, tmp_path):
    data_arg, tables_arg, result_arg = (
        f"--{name}={tmp_path / name}" for name in ("data", "tables", "result")
    )
    assert main(["land", sources, data_arg]) == 0
    assert main(["run", "name_counts", data_arg, tables_arg, result_arg]) == 0
    expected = [("AA", "F", 2001, "anna", 12, 2), ("AA", "M", 2001, "bo", 9, 1)]
    for output_dir in ("result", "tables/name_counts"):
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / output_dir)))
            == expected
        )


def test_follow_streams_raw_files_from_inbox(spark, land, tmp_path):
    (tmp_path / "in" / "name_lines").mkdir(parents=True)
    (tmp_path / "in" / "name_lines" / "AA.TXT").write_text(RAW_FILES["AA.TXT"])
    path_args = [
        f"--inbox={tmp_path}/in",
        f"--data={land()}",
        f"--tables={tmp_path}/out",
    ]
    assert main(["follow", "name_totals", *path_args]) == 0
    totals_df = NameTotals(spark, f"{tmp_path}/out").read()
    assert collect_sorted_rows(totals_df) == [(2001, "anna", 12, 2), (2001, "bo", 9, 1)]


def test_run_rejects_tables_option_when_job_persists_no_tables(capsys):
    with pytest.raises(SystemExit):
        main(["run", "storm_summary", "--data=landed", "--tables=tables"])
    assert "keeps no tables" in capsys.readouterr().err


def test_every_job_is_listed_with_description(capsys):
    assert main(["jobs"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [
        name for name, description in entries if description.endswith((".", "?"))
    ] == list(JOBS)


def test_every_job_is_documented():
    page = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert re.findall(r"^- \*\*`(\w+)`", page, re.MULTILINE) == list(JOBS)
