"""Streams over arriving name files and storm CSV files."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starmart.analytics.effects import (
    NAME_YEAR_KEY,
    drop_non_storm_names,
    explode_year_offsets,
)
from starmart.feeds.severity import upsert_severity, open_severity_table
from starmart.operators.joins import lookup_join
from starmart.plans.storms import storms_by_name_dim
from starmart.quality.names import name_counts, get_valid_births
from starmart.sources.keyed_table import KeyedTable
from starmart.streaming.inbox import read_storm_batch
from starmart.streaming.stored import CheckpointedStream, commit_batch
from starmart.workspace import materialize


class NameTotals(CheckpointedStream):
    """National births and valid lines per year and name."""

    SOURCES = ("name_lines",)
    LOOKUPS = ("states",)
    TABLE = "name_totals"

    @cached_property
    def _totals(self) -> KeyedTable:
        schema = "birth_year int, birth_name string, births bigint, line_count bigint"
        return self._table("totals", schema, "birth_year", "birth_name")

    def start(self, lines: DataFrame, states: DataFrame) -> list[StreamingQuery]:
        """Add up a stream of name lines, skipping the invalid ones."""
        totals = name_counts(get_valid_births(lines, states), self._totals.keys)
        return [self._each_batch(totals, partial(commit_batch, self._totals))]

    def read(self) -> DataFrame:
        """Return the totals so far."""
        return self._totals.read()


class SeverityDimension(CheckpointedStream):
    """The severity dimension, in which a row keeps for good the id that it got on arrival."""

    SOURCES = ("storm_tracks",)
    TABLE = "live_severity"

    @cached_property
    def _dimension(self) -> KeyedTable:
        return open_severity_table(self.spark, f"{self.folder}/dimension")

    def start(self, storm_files: DataFrame) -> list[StreamingQuery]:
        """Merge a stream of storm CSV files into the dimension."""

        def merge(files: DataFrame, batch_id: int) -> None:
            upsert_severity(
                self._dimension, storms_by_name_dim(read_storm_batch(files)), batch_id
            )

        return [self._each_batch(storm_files, merge)]

    def read(self) -> DataFrame:
        """Return the dimension so far."""
        return self._dimension.read()


class NamesakeLines(CheckpointedStream):
    """Valid name lines, each with every storm of its name in its birth year or the year before."""

    SOURCES = ("name_lines",)
    LOOKUPS = ("storms", "states")
    TABLE = "namesake_lines"

    def start(
        self, lines: DataFrame, storms: DataFrame, states: DataFrame
    ) -> list[StreamingQuery]:
        """Match a stream of name lines with a stored storm summary, which each batch reads."""
        births = drop_non_storm_names(get_valid_births(lines, states), storms)
        flagged = lookup_join(
            births, explode_year_offsets(storms, [0, 1]), NAME_YEAR_KEY, "inner"
        ).select(
            "storm_id",
            "season",
            "peak_category",
            *NAME_YEAR_KEY,
            "birth_state_code",
            "gender",
            col("births").alias("popularity"),
        )
        return [self._append(flagged, "matches")]

    def read(self) -> DataFrame:
        """Return the matches so far."""
        return self._appended(
            "matches",
            "storm_id string, season int, peak_category int, birth_name string, birth_year int, "
            "birth_state_code string, gender string, popularity bigint",
        )


class StormNamesakes(CheckpointedStream):
    """Each storm's namesake totals, whichever of the two sources arrives first.

    A join of the two streams would have to keep every line and observation forever. Instead both
    feed one table, which holds a row per name (its totals, under a null `storm_id`) and a row
    per storm. Each batch pairs these anew for the names that it touched.
    """

    SOURCES = ("name_lines", "storm_tracks")
    LOOKUPS = ("states",)
    TABLE = "storm_namesakes"

    _SCHEMA = "storm_id string, storm_name string, line_count bigint, births bigint"

    @cached_property
    def _sides(self) -> KeyedTable:
        return self._table("sides", self._SCHEMA, "storm_name", "storm_id")

    @cached_property
    def _totals(self) -> KeyedTable:
        return self._table("totals", self._SCHEMA, "storm_id", "storm_name")

    def start(
        self, lines: DataFrame, storm_files: DataFrame, states: DataFrame
    ) -> list[StreamingQuery]:
        """Follow a stream of name lines and a stream of storm CSV files."""
        births = get_valid_births(lines, states).selectExpr(
            "birth_name AS storm_name", "births"
        )
        arrivals = births.unionByName(storm_files, allowMissingColumns=True)
        return [self._each_batch(arrivals, self._pair)]

    def read(self) -> DataFrame:
        """Return the totals so far, for the storms that have a namesake."""
        return self._totals.read()

    def _pair(self, arrivals: DataFrame, batch_id: int) -> None:
        arrived = materialize(name_counts(arrivals, ["storm_name", "path"]), "arrivals")
        names = arrived.filter(col("path").isNull()).drop("path")
        sides = self._sides.read(among=names.select("storm_name"))
        earlier = sides.filter(col("storm_id").isNull())
        observations = storms_by_name_dim(
            read_storm_batch(arrived.dropna(subset=["path"]))
        )
        changed = (
            earlier.unionByName(names, allowMissingColumns=True)
            .unionByName(
                observations.select(*self._sides.keys).dropna(),
                allowMissingColumns=True,
            )
            .groupBy(*self._sides.keys)
            .agg(*[F.sum(total).alias(total) for total in ("line_count", "births")])
        )
        self._sides.commit(changed, version=batch_id)
        sides = self._sides.read(
            among=self._sides.written_in(batch_id).select("storm_name")
        )
        is_storm = col("storm_id").isNotNull()
        storms = sides.filter(is_storm).select("storm_id", "storm_name")
        totals = lookup_join(
            storms, sides.filter(~is_storm).drop("storm_id"), ["storm_name"], "inner"
        )
        self._totals.commit(totals, version=batch_id)
