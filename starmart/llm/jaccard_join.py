"""Exact Jaccard self-join of documents on word shingles, implemented as a metric-space join.

Almost all document pairs are at the maximum distance of 1, so pivots sampled from the whole corpus
cannot partition it. The initial regions are derived from shared shingles instead:

1. Filter out documents with too few shared shingles to reach the similarity threshold.
2. Deduplicate identical sets, keeping one representative of each.
3. Assign each shingle a pivot: the first set that has it among its rarest shingles. Assign each set
   to the regions of its own rarest shingles' pivots. Matching sets always share such a region.

Within these regions distances are informative, and `starmart.llm.voronoi` splits and joins them.
No step samples or truncates. Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    length,
    posexplode,
    sequence,
)

from starmart.llm.shingles import build_ranked_sets
from starmart.llm.tables import join_by_id, deduplicate_by_id, stored
from starmart.llm.voronoi import MAX_REGION_LOAD, SimilarityJoinConfig, join_regions
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join


class SimilarPairs(NamedTuple):
    """The result of a similarity join, without expanding exact duplicates into pairs."""

    membership: (
        DataFrame  # doc_id, n_shingles, representative (smallest id with the same set)
    )
    pairs: DataFrame  # a, b: matching representatives

    def link_counts(self) -> DataFrame:
        """Return `membership` with `n_links`: the count of other matching or duplicate documents.

        Counts are derived from group sizes, so pairs of exact duplicates are never materialized.
        """
        join_keys = ["representative"]
        group_sizes = stored(self.membership.groupBy(*join_keys).count(), "class_sizes")
        symmetric_pairs = self.pairs.selectExpr(
            "stack(2, a, b, b, a) AS (partner, representative)"
        )
        neighbor_sizes = lookup_join(symmetric_pairs, group_sizes, join_keys).select(
            "partner", "count"
        )
        totals = (
            group_sizes.union(neighbor_sizes)
            .groupBy(*join_keys)
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return lookup_join(self.membership, totals, join_keys)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` for `docs(doc_id, text)`.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles of `shingle_size` words, or its whole word sequence if that is shorter. Two documents
    match if their Jaccard similarity is at least `threshold_pct` percent, and `component_id` is the
    smallest id in the resulting connected component.

    Null or blank text has an empty set and matches nothing. Rows with a null id are dropped, rows
    with the same id are deduplicated (see `deduplicate_by_id`), other columns are ignored, and
    empty input returns no rows.
    """
    membership, edges = _run_similarity_join(
        docs, shingle_size, SimilarityJoinConfig(threshold_pct, False, region_load)
    )
    labels = connected_components(edges)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = lookup_join(labels, component_ids, ["component"]).withColumnRenamed(
        "node", "representative"
    )
    return lookup_join(membership, labels, ["representative"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    region_load: int = MAX_REGION_LOAD,
) -> SimilarPairs:
    """Return all matching pairs `a < b` of distinct sets; see `find_near_duplicate_groups`.

    The pair count is quadratic in group size, so computing only the groups is much cheaper.
    """
    membership, edges = _run_similarity_join(
        docs, shingle_size, SimilarityJoinConfig(threshold_pct, True, region_load)
    )
    return SimilarPairs(membership, edges.distinct())


def _run_similarity_join(
    docs: DataFrame, shingle_size: int, config: SimilarityJoinConfig
) -> tuple[DataFrame, DataFrame]:
    if not 0 < config.percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    shingle_sets = stored(build_ranked_sets(docs, shingle_size, config.percent), "sets")
    is_candidate = col("fingerprint").isNotNull()
    candidates = shingle_sets.filter(is_candidate)

    agg_exprs = [
        first(name).alias(name) for name in ("n_shared", "centrality", "rarest")
    ]
    distinct_sets = candidates.groupBy("fingerprint", "n_shingles")
    distinct_sets = stored(
        distinct_sets.agg(F.min("doc_id").alias("doc_id"), *agg_exprs), "distinct_sets"
    )
    representatives = distinct_sets.select(
        "fingerprint", col("doc_id").alias("representative")
    )
    candidate_membership = lookup_join(
        candidates, representatives, ["fingerprint"], "inner"
    )
    membership = candidate_membership.select(
        "doc_id", "n_shingles", "representative"
    ).union(shingle_sets.filter(~is_candidate).select("doc_id", "n_shingles", "doc_id"))

    regions = _assign_initial_regions(distinct_sets, config.percent)
    members = join_by_id(
        candidates.select("doc_id", "shingles", "centrality"), regions, "inner"
    )
    return membership, join_regions(stored(members, "members"), config)


def _assign_initial_regions(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return `region, doc_id` such that any two matching sets share a region.

    With shingles ordered rarest first, the overlap of two matching sets starts at their first
    common shingle, so both must have enough shingles remaining at that position. The larger set is
    also at most `100 / threshold_pct` times the size of the smaller. Sets are therefore blocked by
    shingle and size class, which also stops a very common shingle from putting all in one region.
    """
    size = col("n_shingles")
    size_classes = sequence(
        length(F.bin(size)), length(F.bin(floor(size * 100 / threshold_pct)))
    )
    prefix_shingles = (
        shingle_sets.select(
            "doc_id", size, "n_shared", posexplode("rarest").alias("rank", "shingle")
        )
        .withColumn("left", col("n_shared") - col("rank"))
        .select("shingle", explode(size_classes).alias("class"), "doc_id", size, "left")
    )
    pivots = prefix_shingles.groupBy("shingle", "class").agg(
        F.min("doc_id").alias("region"),
        F.min(size).alias("smallest"),
        count("*").alias("sets"),
    )
    candidates = lookup_join(
        prefix_shingles, pivots.filter(col("sets") > 1), ["shingle", "class"], "inner"
    )
    can_reach_threshold = (100 + threshold_pct) * col("left") >= threshold_pct * (
        size + col("smallest")
    )
    return candidates.filter(can_reach_threshold).select("region", "doc_id").distinct()
