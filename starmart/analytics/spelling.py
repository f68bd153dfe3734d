"""Match and cluster names at edit distance 1 (one insertion, deletion or substitution)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
)

from starmart.analytics.storms import filter_named_storms
from starmart.operators.components import connected_components
from starmart.operators.edits import PATTERN_COLUMNS, generate_edit_patterns
from starmart.operators.joins import prefilter_by_join_keys, lookup_join
from starmart.quality.names import sum_births_by
from starmart.workspace import materialize, run_concurrently


def _with_ids(names: DataFrame, id_column: str) -> DataFrame:
    """Materialize names with a surrogate key, which replaces the name in exploded rows."""
    return materialize(
        names.withColumn(id_column, monotonically_increasing_id()), id_column
    )


def find_near_matches(storms: DataFrame, births: DataFrame) -> DataFrame:
    """Pair each storm name with all baby names exactly one edit away.

    The hints force sort-merge joins. Without them, Spark estimates the size of the patterns from
    the compressed source names and broadcasts them, even though they have two rows per letter.
    """
    storm_counts = (
        filter_named_storms(storms)
        .groupBy("storm_name")
        .agg(count("*").alias("storm_count"))
    )
    storm_names, baby_names = run_concurrently(
        storms.sparkSession,
        lambda: _with_ids(storm_counts, "storm_name_id"),
        lambda: _with_ids(sum_births_by(births, "birth_name"), "birth_name_id"),
    )
    storm_patterns = materialize(
        generate_edit_patterns(storm_names, "storm_name", "storm_name_id"), "patterns"
    )
    baby_patterns = generate_edit_patterns(baby_names, "birth_name", "birth_name_id")
    return (
        prefilter_by_join_keys(baby_patterns, storm_patterns, PATTERN_COLUMNS)
        .join(storm_patterns.hint("merge"), PATTERN_COLUMNS)
        .select("storm_name_id", "birth_name_id")
        .distinct()
        .join(storm_names.hint("merge"), "storm_name_id")
        .join(baby_names.hint("merge"), "birth_name_id")
        .filter(col("storm_name") != col("birth_name"))
        .select("storm_name", "birth_name", "storm_count", "births")
    )


def cluster_spelling_variants(births: DataFrame) -> DataFrame:
    """Cluster names connected by single edits, labeling each cluster with its most popular name.

    Names that share an edit pattern form a clique, so one edge from each to the pattern's minimum
    node is enough to find the connected components.
    """
    names = _with_ids(sum_births_by(births, "birth_name"), "node")
    min_pattern_node = F.min("node").over(Window.partitionBy(*PATTERN_COLUMNS))
    edges = (
        generate_edit_patterns(names, "birth_name", "node")
        .select(min_pattern_node.alias("a"), col("node").alias("b"))
        .filter(col("a") != col("b"))
    )
    members = names.join(connected_components(edges), "node", "left").select(
        "birth_name", "births", coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        min_by("birth_name", struct(-col("births"), "birth_name")).alias("main_name"),
        count("*").alias("group_size"),
        F.sum("births").alias("group_births"),
    )
    return lookup_join(members, clusters, ["component"]).drop("births", "component")
