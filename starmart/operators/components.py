"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)`, both bigint, with its `component`.

    In each iteration, every node picks the member of its neighbourhood with the lowest hash as its
    leader, and the edges are contracted onto those leaders. Reseeding the hash each time removes a
    constant fraction of the nodes on average, so the graph keeps shrinking and the iteration count
    is logarithmic even for long chains. The first two iterations rank by node id instead, which
    immediately resolves cliques and stars centred on their smallest node. Every iteration is
    materialized to truncate lineage and survive executor loss.
    """
    edges = materialize(edges.select("a", "b"), "links")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders), "links")

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup_join(leaders, labels.toDF("leader", "final"), ["leader"])
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
    return materialize(labels.toDF("node", "component"), "components")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (
        xxhash64(lit(seed), endpoint) if seed > 1 else col(endpoint)
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("lower_end"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("lower_end", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"])
    with_leaders = lookup_join(with_leaders, leaders.toDF("b", "leader_b"), ["b"])
    leader_cols = ("leader_a", "leader_b")
    return (
        with_leaders.filter(col("leader_a") != col("leader_b"))
        .select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .distinct()
    )
