"""CLI for the training data jobs: `python -m starmart.llm JOB --data FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.llm import jobs
from starmart.session import session_builder

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.document_languages,
    jobs.document_quality,
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.packed_documents,
    jobs.packed_conversations,
    jobs.document_shards,
)

# Help text for job-specific options.
_OPTION_HELP = {
    "tokenizer_dir": "folder of the tokenizer files; default: $TOKENIZER_DIR",
    "output_dir": "folder for the tables that the job keeps from run to run",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, result_dir = map(options.pop, ("job", "data", "result"))
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result = job(spark, data_dir, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m starmart.llm",
        description="Prepare text for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the <table>.parquet inputs"
        )
        subparser.add_argument(
            "--result", help="new folder for the result; default: show it"
        )
        for name in inspect.signature(job).parameters.keys() & _OPTION_HELP:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", help=_OPTION_HELP[name]
            )
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
