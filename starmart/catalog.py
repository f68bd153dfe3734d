"""Job registry. A job takes a SparkSession and a landing directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.analytics import jobs as analytics
from starmart.feeds import jobs as feeds
from starmart.models import jobs as models
from starmart.plans import jobs as plans
from starmart.quality import jobs as quality
from starmart.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, quality, feeds, analytics, models, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def requires_output_dir(name: str) -> bool:
    """Return whether the job writes its own tables and therefore accepts an `output_dir`."""
    return "output_dir" in inspect.signature(JOBS[name]).parameters
