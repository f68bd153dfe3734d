"""Full warehouse load: build and publish eight tables from three raw sources."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.plans import storms
from starmart.plans.names import baby_names_fact
from starmart.plans.namesakes import storms_baby_names_fact
from starmart.plans.states import state_ref
from starmart.plans.warehouse import TABLE_SCHEMAS, Warehouse
from starmart.plans.wind_scale import wind_scale_ref
from starmart.sources.raw_files import RawFiles, open_sources
from starmart.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_PHASE_DERIVED_TABLES = {
    "storms_location_dim",
    "storms_severity_dim",
    "storms_metadata_fact",
}


@dataclass(frozen=True)
class BuildReport:
    """The tables published by a run, and its duration."""

    published: tuple[str, ...]
    seconds: float


def build_warehouse(sources: RawFiles, warehouse: Warehouse) -> BuildReport:
    """Build and publish all tables, overwriting any previous build."""
    run = _BuildRun(sources, warehouse, tuple(TABLE_SCHEMAS))
    warehouse.ledger.start_run(warehouse.file_format, new_build=True)
    return run.publish_pending()


def resume_warehouse(sources: RawFiles, warehouse: Warehouse) -> BuildReport:
    """Resume the latest build. Completed tables are reused as is, so their ids stay stable."""
    completed = warehouse.ledger.finished()
    pending = tuple(table for table in TABLE_SCHEMAS if table not in completed)
    if not pending:
        return BuildReport((), 0.0)
    run = _BuildRun(sources, warehouse, pending)
    warehouse.ledger.start_run(warehouse.file_format, new_build=False)
    return run.publish_pending()


class _BuildRun:
    """A single run of a build. The state, name and storm tables are built concurrently.

    Sources are opened first, so an invalid path fails before the warehouse is modified. Each source
    is parsed once.
    """

    def __init__(
        self, sources: RawFiles, warehouse: Warehouse, pending: tuple[str, ...]
    ) -> None:
        self.spark = warehouse.spark
        self.sources = open_sources(self.spark, sources)
        self.warehouse = warehouse
        self.pending = pending

    def publish_pending(self) -> BuildReport:
        start_time = time.monotonic()
        run_concurrently(self.spark, self._reference_tables, self._main_fact)
        report = BuildReport(self.pending, time.monotonic() - start_time)
        log.info("published %d tables in %.1f s", len(report.published), report.seconds)
        return report

    def _table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build, publish and return a table, or read it if a previous run already published it."""
        if name not in self.pending:
            return self.warehouse.read_files(name)
        df = build_fn()
        self.warehouse.publish(name, df)
        self.warehouse.ledger.record(name)
        log.info("published %s", name)
        return df

    def _reference_tables(self) -> None:
        self._table("state_ref", lambda: state_ref(self.sources["state_list"]))
        self._table("wind_scale_ref", lambda: wind_scale_ref(self.spark))

    def _names_fact(self) -> DataFrame:
        return self._table(
            "baby_names_fact", lambda: baby_names_fact(self.sources["name_lines"])
        )

    def _storm_fact(self) -> DataFrame:
        named_storms_df = storms.storms_by_name_dim(self.sources["storm_tracks"])
        observations_df = self._table(
            "storms_by_name_dim", lambda: materialize(named_storms_df, "observations")
        )
        if _PHASE_DERIVED_TABLES.isdisjoint(self.pending):
            return self.warehouse.read_files("storms_metadata_fact")
        phases_df = materialize(
            storms.build_storm_phases(observations_df), "storm_phases"
        )
        severity_df, location_df = run_concurrently(
            self.spark,
            lambda: self._table(
                "storms_severity_dim", lambda: storms.storms_severity_dim(phases_df)
            ),
            lambda: self._table(
                "storms_location_dim", lambda: storms.storms_location_dim(phases_df)
            ),
        )
        return self._table(
            "storms_metadata_fact",
            lambda: storms.storms_metadata_fact(phases_df, severity_df, location_df),
        )

    def _main_fact(self) -> None:
        fact_dfs = run_concurrently(self.spark, self._names_fact, self._storm_fact)
        self._table("storms_baby_names_fact", lambda: storms_baby_names_fact(*fact_dfs))
