"""Upserts into plain Parquet directories, for tables updated by a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starmart.operators.aggregates import get_max_row_per_key
from starmart.operators.joins import semi_join, lookup_join
from starmart.sources import folders
from starmart.sources.literal import create_local_dataframe
from starmart.sources.parquet import write_partitioned_parquet

# Compact after this many delta commits even if they are small, since readers must list them all.
MAX_UNCOMPACTED_COMMITS = 512

# Target bucket size, which determines the number of buckets in a commit.
BUCKET_BYTES = 32 * 1024**2


class _Commit(NamedTuple):
    """Commit metadata encoded in a marker's file name.

    Commits sort by version, with a snapshot after the deltas it compacts.
    """

    version: int
    kind: str
    buckets: int
    next_id: int

    @property
    def folder(self) -> str:
        return f"{self.version:012d}-{self.kind}-{self.buckets}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent deltas.

    Each commit writes only the changed rows to its own directory, then creates a commit marker.
    Readers ignore directories without a marker, so an interrupted commit has no effect.
    Commits are hash-partitioned on the first key into buckets of bounded size, so the data scanned
    to look up a few keys does not grow with the table.

    Every `compact_after` commits, the deltas are compacted into a new snapshot if they have reached
    half the current snapshot's size, which bounds write amplification. Only one writer at a time
    is supported. A writer deletes its own commits once they are two snapshots old; `superseded`
    lists the directories left by earlier writers for a retention job to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self._file_schema = f"{schema}, _version bigint, _present boolean"
        self._compact_after = compact_after
        self._written: list[_Commit] = []

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max((commit.version + 1 for commit in self._committed()), default=0)

    def next_id(self) -> int:
        """Return the next available surrogate id from commit metadata, without reading rows."""
        commits = self._committed()
        return commits[-1].next_id if commits else 0

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows.

        `among` is an optional materialized table of keys to filter by. It must have the first key
        column and may have others. Only its buckets are scanned, and only its keys are merged.
        """
        active_commits = self._live()
        bucket_ids = None if among is None else self._touched(among, active_commits)

        def scan(commits: Sequence[_Commit]) -> DataFrame:
            scanned = self._scan(commits, bucket_ids)
            return scanned if among is None else semi_join(scanned, among)

        df = scan(active_commits[:1])
        deltas = active_commits[1:]
        if deltas:
            changes = scan(deltas)
            unchanged = lookup_join(df, changes, self.keys, "left_anti")
            if len(deltas) > 1:
                changes = get_max_row_per_key(changes, self.keys, ["_version"])
            df = unchanged.unionByName(changes)
        return df.filter("_present").select(*self.columns)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a committed version."""
        commits = [commit for commit in self._committed() if commit.version == version]
        return self._scan(commits[:1]).filter("_present").select(*self.columns)

    def replace(self, df: DataFrame, next_id: int = 0) -> None:
        """Overwrite the table by committing `df` as a new snapshot."""
        self._write(
            self._flagged(df), _Commit(self.next_version(), "snapshot", 1, next_id)
        )

    def commit(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
        next_id: int = 0,
    ) -> bool:
        """Delete the keys in `deletes`, then apply `upserts`, which must have unique keys.

        Streams pass their batch id as `version`. If that version is already committed, return
        False without computing anything, which makes batch retries idempotent.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return False
        commit = _Commit(version, "changes" if next_version else "snapshot", 1, next_id)
        self._write(self._flagged(upserts, deletes), commit)
        if self._is_due_for_compaction():
            self._remove_own_before(self._live()[0].version)
            self._write(self._flagged(self.read()), commit._replace(kind="snapshot"))
        return True

    def superseded(self) -> list[str]:
        """List the directories of versions before the current snapshot, unused by new readers."""
        cutoff = min((commit.version for commit in self._live()), default=0)
        return [
            self._path_of(commit)
            for commit in self._committed()
            if commit.version < cutoff
        ]

    def _path_of(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _marker_of(self, commit: _Commit) -> str:
        return f"{self.path}/_commits/{commit.folder}-{commit.next_id}"

    def _committed(self) -> list[_Commit]:
        markers = folders.list_entries(self.spark, f"{self.path}/_commits")
        marker_parts = (marker.split("-") for marker in markers)
        return [
            _Commit(int(version), kind, *map(int, rest))
            for version, kind, *rest in marker_parts
        ]

    def _live(self) -> list[_Commit]:
        """Return the latest snapshot, if any, and all subsequent delta commits."""
        commits = self._committed()
        snapshot_indices = (
            i for i, commit in enumerate(commits) if commit.kind == "snapshot"
        )
        return commits[max(snapshot_indices, default=0) :]

    def _size(self, *commits: _Commit) -> int:
        return sum(
            folders.get_size_in_bytes(self.spark, self._path_of(commit))
            for commit in commits
        )

    def _is_due_for_compaction(self) -> bool:
        snapshot, *deltas = self._live()
        if not deltas or len(deltas) % self._compact_after:
            return False
        commit_limit_reached = len(deltas) >= MAX_UNCOMPACTED_COMMITS
        return commit_limit_reached or 2 * self._size(*deltas) >= self._size(snapshot)

    def _remove_own_before(self, version: int) -> None:
        while self._written and self._written[0].version < version:
            commit = self._written.pop(0)
            folders.remove(self.spark, self._marker_of(commit))
            folders.remove(self.spark, self._path_of(commit))

    def _bucket(self, buckets: int) -> Column:
        first_key = col(self.keys[0]).cast(self._fields[self.keys[0]].dataType)
        return pmod(xxhash64(first_key), lit(buckets))

    def _touched(self, among: DataFrame, commits: Sequence[_Commit]) -> set[int]:
        """Return the keys' bucket ids for the largest bucket count in `commits`.

        The ids for smaller bucket counts can be derived from these by modulo.
        """
        max_buckets = max((commit.buckets for commit in commits), default=1)
        if max_buckets == 1:
            return {0}
        return set(among.agg(collect_set(self._bucket(max_buckets))).first()[0])

    def _scan(
        self, commits: Sequence[_Commit], bucket_ids: set[int] | None = None
    ) -> DataFrame:
        paths = []
        for commit in commits:
            if bucket_ids is None:
                paths.append(self._path_of(commit))
                continue
            target_dirs = {
                f"bucket={bucket_id % commit.buckets}" for bucket_id in bucket_ids
            }
            entries = folders.list_entries(self.spark, self._path_of(commit))
            paths += [
                f"{self._path_of(commit)}/{name}"
                for name in entries
                if name in target_dirs
            ]
        if not paths:
            return create_local_dataframe(self.spark, [], self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _flagged(
        self, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        flagged_upserts = upserts.select(*self.columns, lit(True).alias("_present"))
        if deletes is None:
            return flagged_upserts
        tombstones = deletes.select(*self.keys, lit(False).alias("_present"))
        changes = flagged_upserts.unionByName(tombstones, allowMissingColumns=True)
        return get_max_row_per_key(changes, self.keys, ["_present"])

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        """Write `df` as one bucket to measure its size, rebucket it if too large, and commit."""
        versioned = df.withColumn("_version", lit(commit.version).cast("bigint"))
        versioned.write.mode("overwrite").parquet(f"{self._path_of(commit)}/bucket=0")
        buckets = 1 << (self._size(commit) // BUCKET_BYTES).bit_length()
        if buckets > 1:
            staged_commit = commit
            commit = commit._replace(buckets=buckets)
            bucketed = self._scan([staged_commit]).withColumn(
                "bucket", self._bucket(buckets)
            )
            write_partitioned_parquet(bucketed, self._path_of(commit), "bucket")
            folders.remove(self.spark, self._path_of(staged_commit))
        folders.put_marker(self.spark, self._marker_of(commit))
        self._written.append(commit)
