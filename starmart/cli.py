"""Command-line interface to build and audit a warehouse, ingest raw files, and run jobs by name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart import catalog
from starmart.feeds.archive import build_archive_storm_rows
from starmart.plans.backfill import add_storms
from starmart.plans.build import build_warehouse, resume_warehouse
from starmart.plans.warehouse import FILE_FORMATS, IncompleteBuildError, Warehouse
from starmart.quality.audit import audit_warehouse, is_defect
from starmart.session import session_builder
from starmart.sources.landing import read_landed
from starmart.sources.raw_files import RawFiles, ingest_raw_files, read_name_files
from starmart.streaming.launch import STREAM_CLASSES, start_from_inbox


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command is _run
        and options.tables
        and not catalog.requires_output_dir(options.job)
    ):
        parser.error(
            f"{options.job} keeps no tables of its own; use --result to save its rows"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return options.command(options)
    except IncompleteBuildError as exc:
        raise SystemExit(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart",
        description="A warehouse that pairs named storms with the babies who share their names.",
        epilog="@FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)

    sources_parser = argparse.ArgumentParser(add_help=False)
    sources_parser.add_argument(
        "--states", required=True, help="the JSON array of states"
    )
    sources_parser.add_argument(
        "--names", required=True, help="folder or pattern of the name files"
    )
    sources_parser.add_argument(
        "--storms", required=True, help="file, folder or pattern of storm CSV"
    )
    sources_parser.add_argument(
        "--further-columns",
        action="store_true",
        help="keep the storm files' unusual columns",
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )

    build_parser = subparsers.add_parser(
        "build", parents=[sources_parser, warehouse_parser], help=_build.__doc__
    )
    build_parser.add_argument(
        "--format", choices=FILE_FORMATS, help="default: as last built, or csv"
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="finish a build that stopped"
    )
    build_parser.set_defaults(command=_build)

    audit_parser = subparsers.add_parser(
        "audit", parents=[warehouse_parser], help=_audit.__doc__
    )
    audit_parser.set_defaults(command=_audit)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[warehouse_parser], help=_backfill.__doc__
    )
    backfill_parser.add_argument(
        "--data", required=True, help="folder of the archive and the borders"
    )
    backfill_parser.add_argument(
        "--load", default="track_archive", help="each name is taken in once"
    )
    backfill_parser.set_defaults(command=_backfill)

    follow_parser = subparsers.add_parser("follow", help=_follow.__doc__)
    follow_parser.add_argument("stream", choices=STREAM_CLASSES)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per source"
    )
    follow_parser.add_argument(
        "--data", required=True, help="folder of the tables to look up in"
    )
    follow_parser.add_argument(
        "--tables", required=True, help="folder for results and progress"
    )
    follow_parser.add_argument(
        "--every", help="keep looking at an interval like '1 minute'"
    )
    follow_parser.set_defaults(command=_follow)

    land_parser = subparsers.add_parser(
        "land", parents=[sources_parser], help=_land.__doc__
    )
    land_parser.add_argument(
        "--data", required=True, help="folder for the landed tables"
    )
    land_parser.set_defaults(command=_land)

    run_parser = subparsers.add_parser("run", help=_run.__doc__)
    run_parser.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the landed tables")
    run_parser.add_argument(
        "--tables", help="folder for the tables that the job keeps, if it keeps any"
    )
    run_parser.add_argument(
        "--result", help="new folder to save the result in, instead of showing it"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help=_jobs.__doc__).set_defaults(command=_jobs)
    return parser


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _get_raw_files(options: argparse.Namespace) -> RawFiles:
    if not read_name_files(_spark(), options.names).inputFiles():
        raise SystemExit(f"{options.names} holds no .TXT files")
    return RawFiles(
        options.states, options.names, options.storms, options.further_columns
    )


def _build(options: argparse.Namespace) -> int:
    """Build the eight warehouse tables from raw files."""
    run_build = resume_warehouse if options.resume else build_warehouse
    sources, spark = _get_raw_files(options), _spark()
    existing_format = Warehouse(spark, options.warehouse).ledger.file_format()
    report = run_build(
        sources,
        Warehouse(spark, options.warehouse, options.format or existing_format or "csv"),
    )
    print(f"published {len(report.published)} tables in {report.seconds:.1f} s")
    return 0


def _audit(options: argparse.Namespace) -> int:
    """Check a warehouse's ids and foreign keys; the status is 1 if they have a defect."""
    audit = audit_warehouse(Warehouse(_spark(), options.warehouse))
    checks = audit.withColumn("is_defect", is_defect()).collect()
    for table, column, kind, rows_checked, violations, _ in checks:
        print(
            f"{table}.{column} ({kind}): {violations} violations in {rows_checked} rows"
        )
    return int(any(check["is_defect"] for check in checks))


def _backfill(options: argparse.Namespace) -> int:
    """Add the storms of the track archive to a warehouse atomically, preserving existing ids."""
    archive_tables = [
        read_landed(_spark(), options.data, table)
        for table in ("track_archive_lines", "state_borders")
    ]
    warehouse = Warehouse(_spark(), options.warehouse)
    added = add_storms(
        warehouse, build_archive_storm_rows(*archive_tables), options.load
    )
    print(f"added {options.load}" if added else f"{options.load} was added before")
    return 0


def _follow(options: argparse.Namespace) -> int:
    """Keep a stream's tables current from the files that arrive in an inbox."""
    stream = STREAM_CLASSES[options.stream](_spark(), options.tables, options.every)
    for query in start_from_inbox(stream, options.inbox, options.data):
        query.awaitTermination()
    return 0


def _land(options: argparse.Namespace) -> int:
    """Copy raw files, unchanged, into the Parquet tables that jobs read."""
    ingest_raw_files(_spark(), _get_raw_files(options), options.data)
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run a job on landed tables."""
    job_kwargs = {"output_dir": options.tables} if options.tables else {}
    result = catalog.JOBS[options.job](_spark(), options.data, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=40)
    return 0


def _jobs(_: argparse.Namespace) -> int:
    """List the jobs and what they are for."""
    width = max(map(len, catalog.JOBS))
    for name in catalog.JOBS:
        print(f"{name:{width}}  {catalog.get_job_description(name)}")
    return 0
