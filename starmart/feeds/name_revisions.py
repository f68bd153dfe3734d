"""Change feed of inserted, updated and deleted name counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.text import clean_name, clean_text
from starmart.functions.time import HOUR, clock
from starmart.operators.aggregates import get_max_row_per_key
from starmart.operators.sequences import (
    RunningAggregate,
    running_last,
    running_sum,
    with_preceding_aggregates,
)
from starmart.plans.states import with_state_name
from starmart.quality.names import (
    COUNT_KEY,
    sum_births_high_cardinality,
    get_count_error,
    get_key_error,
)
from starmart.sources import folders
from starmart.sources.parquet import write_partitioned_parquet
from starmart.workspace import materialize

_ISSUE_ORDER = ("issued_at", "revision_id")

_STORED_SCHEMA = (
    "birth_state_code string, gender string, birth_year int, birth_name string, births bigint, "
    "issued_at timestamp_ntz, revision_id bigint"
)

# Timeline stages per key: the original count, revisions, and a sentinel closing the last period.
_ORIGINAL, _REVISED, _PRESENT = 0, 1, 2


def get_valid_revisions(revisions: DataFrame, states: DataFrame) -> DataFrame:
    """Return cleaned, valid revisions. `births` is the new count, or null for a delete."""
    cleaned = revisions.withColumns(
        {
            "birth_state_code": clean_text("birth_state_code"),
            "gender": clean_text("gender"),
            "birth_name": clean_name("birth_name"),
        }
    )
    is_delete = col("change_type") == "delete"
    is_upsert = (col("change_type") == "upsert") & get_count_error().isNull()
    return (
        with_state_name(cleaned, "birth_state_code", states)
        .filter(get_key_error().isNull() & (is_delete | is_upsert))
        .select(
            *COUNT_KEY,
            when(is_upsert, col("popularity")).alias("births"),
            *_ISSUE_ORDER,
        )
    )


def _collect_affected_years(valid_revisions: DataFrame) -> list[int]:
    """Collect the revised birth years to the driver; bounded by the 9,000 valid years."""
    return valid_revisions.agg(collect_set("birth_year")).first()[0]


class NameCountTable:
    """Name counts table, partitioned by year, that supports out-of-order merges.

    Each key stores its latest revision, including delete tombstones, so late-arriving older
    revisions are ignored and merges are idempotent.

    A load or merge writes its partitions to a new version directory, then writes a commit marker.
    Each year is read from the latest committed version containing it, so an interrupted merge has
    no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def load(self, births: DataFrame) -> None:
        """Replace the table contents with valid births, summed per key."""
        initial_counts = sum_births_high_cardinality(births).select(
            *COUNT_KEY,
            "births",
            lit(None).cast("timestamp_ntz").alias("issued_at"),
            lit(None).cast("bigint").alias("revision_id"),
        )
        self._commit(initial_counts, "load")

    def merge(self, valid_revisions: DataFrame) -> None:
        """Merge the output of `get_valid_revisions`, reading and rewriting only affected years."""
        latest_revisions = materialize(
            get_max_row_per_key(valid_revisions, COUNT_KEY, _ISSUE_ORDER),
            "decided_revisions",
        )
        years = _collect_affected_years(latest_revisions)
        if not years:
            return
        existing = self._stored().filter(col("birth_year").isin(years))
        merged = get_max_row_per_key(
            existing.unionByName(latest_revisions), COUNT_KEY, _ISSUE_ORDER
        )
        self._commit(merged, "merge")

    def read(self) -> DataFrame:
        """Return the current, non-deleted counts, each with its latest revision id, if any."""
        active_counts = self._stored().filter(col("births").isNotNull())
        return active_counts.select(*COUNT_KEY, "births", "revision_id")

    def _versions(self) -> list[str]:
        return folders.list_entries(self._spark, f"{self._path}/_commits")

    def _commit(self, df: DataFrame, operation: str) -> None:
        version = f"{len(self._versions()):09d}-{operation}"
        write_partitioned_parquet(df, f"{self._path}/version={version}", "birth_year")
        folders.put_marker(self._spark, f"{self._path}/_commits/{version}")

    def _stored(self) -> DataFrame:
        partition_paths = {}
        for version in reversed(self._versions()):
            version_dir = f"{self._path}/version={version}"
            for name in folders.list_entries(self._spark, version_dir):
                if name.startswith("birth_year="):
                    partition_paths.setdefault(name, f"{version_dir}/{name}")
            if version.endswith("load"):
                break
        reader = self._spark.read.schema(_STORED_SCHEMA).option("basePath", self._path)
        return reader.parquet(*partition_paths.values()).drop("version")


def compute_revision_impact(births: DataFrame, valid_revisions: DataFrame) -> DataFrame:
    """Count the keys a merge would add, change or remove per year, with births before and after."""
    latest_revisions = get_max_row_per_key(
        valid_revisions, COUNT_KEY, _ISSUE_ORDER
    ).withColumnRenamed("births", "revised")
    before = col("births")
    after = when(col("revision_id").isNull(), before).otherwise(col("revised"))
    return (
        sum_births_high_cardinality(births)
        .join(latest_revisions, list(COUNT_KEY), "full")
        .groupBy("birth_year")
        .agg(
            count_if(before.isNull() & after.isNotNull()).alias("keys_added"),
            count_if(before != after).alias("keys_changed"),
            count_if(before.isNotNull() & after.isNull()).alias("keys_removed"),
            F.sum(zeroifnull(before)).alias("births_before"),
            F.sum(zeroifnull(after)).alias("births_after"),
        )
        .filter(col("keys_added") + col("keys_changed") + col("keys_removed") > 0)
    )


def build_count_history(births: DataFrame, valid_revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key's count, numbered chronologically by `version`.

    `valid_from` is null for an original count and `valid_to` is null for a current one. No-op
    revisions do not start a new period. Most keys are never revised and skip the timeline step.
    """
    deduplicated = get_max_row_per_key(
        valid_revisions, [*COUNT_KEY, "issued_at"], ["revision_id"]
    )
    revisions = materialize(deduplicated.drop("revision_id"), "deciding_revisions")
    revised_keys = revisions.select(*COUNT_KEY).distinct()
    counts = materialize(sum_births_high_cardinality(births), "name_counts")
    original_counts = counts.filter(
        col("birth_year").isin(_collect_affected_years(revisions))
    )
    boundary_rows = revised_keys.join(
        original_counts, list(COUNT_KEY), "left"
    ).withColumn("stage", explode(lit([_ORIGINAL, _PRESENT])))
    timeline = revisions.withColumn("stage", lit(_REVISED)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    unrevised = counts.join(revised_keys, list(COUNT_KEY), "anti")
    return _build_validity_periods(materialize(timeline, "count_timeline")).unionByName(
        unrevised.withColumn("version", lit(1)), allowMissingColumns=True
    )


def _build_validity_periods(timeline: DataFrame) -> DataFrame:
    """Convert a timeline to validity periods, each ending at the key's next count change."""
    last_entry = running_last(struct("births", "issued_at"))
    is_unchanged = col("births").eqNullSafe(col("previous.births"))
    changes = _with_revision_history(timeline, previous=last_entry).filter(
        ~is_unchanged | (col("stage") == _PRESENT)
    )
    period_ends = _with_revision_history(
        materialize(changes.drop("previous"), "count_changes"),
        opening=last_entry,
        version=running_sum(col("births").isNotNull().cast("int")),
    )
    return period_ends.filter(col("opening.births").isNotNull()).select(
        *COUNT_KEY,
        col("version").cast("int"),
        "opening.births",
        col("opening.issued_at").alias("valid_from"),
        col("issued_at").alias("valid_to"),
    )


def _with_revision_history(
    timeline: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    block = struct("stage", clock(col("issued_at"), HOUR).alias("hour"))
    return with_preceding_aggregates(
        timeline, COUNT_KEY, block, ["issued_at"], **aggregates
    )
