"""Families of names by the shape of their popularity, and of storms by their routes."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from starmart.functions.geo import unit_vector
from starmart.functions.time import decade_of
from starmart.quality.names import sum_births_by
from starmart.workspace import materialize

NAME_CLUSTERS = 8
NAME_MIN_BIRTHS = 100
ROUTE_CLUSTERS = 6
SEED = 42

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000


def cluster_profiles(
    rows: DataFrame, key: str, count: int, seed: int = SEED
) -> DataFrame:
    """Replace the array `profile` by a k-means `cluster_id` and the `distance` to its centre.

    MLlib seeds its sampling per partition, so the rows are first laid out by their unique `key`
    alone. The grouping is then the same on every run and on any cluster.
    """
    stored = materialize(rows, "profiles")
    extent = stored.agg(F.count("*"), F.min("profile"), F.max("profile"))
    row_count, lowest, highest = extent.first()
    kept = [name for name in rows.columns if name != "profile"]
    if lowest == highest:
        # MLlib fails unless at least two profiles differ.
        return stored.select(
            *kept, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )

    vectors = stored.withColumn("features", array_to_vector(col("profile")))
    partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    k_means = KMeans(
        k=count, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    model = k_means.fit(vectors.repartition(partitions, key).sortWithinPartitions(key))
    assigned = model.transform(vectors)

    centres = assigned.groupBy("cluster_id").agg(
        array(*[avg(col("profile")[axis]) for axis in range(len(lowest))]).alias(
            "centre"
        )
    )
    squares = zip_with("profile", "centre", lambda own, mean: F.pow(own - mean, 2))
    distance = sqrt(aggregate(squares, lit(0.0), lambda total, square: total + square))
    return assigned.join(broadcast(centres), "cluster_id").select(
        *kept, "cluster_id", distance.alias("distance")
    )


def cluster_name_trends(births: DataFrame, count: int = NAME_CLUSTERS) -> DataFrame:
    """Cluster the names with enough births by the share of their births in each decade."""
    decade = decade_of(col("birth_year")).alias("decade")
    by_decade = materialize(
        sum_births_by(births, "birth_name", decade), "decade_births"
    )
    decades = sorted(by_decade.agg(collect_set("decade")).first()[0])
    names = by_decade.groupBy("birth_name").agg(
        F.sum("births").alias("births"),
        map_from_entries(collect_list(struct("decade", "births"))).alias("by_decade"),
    )
    profile = transform(
        lit(decades).cast("array<int>"),
        lambda decade: zeroifnull(try_element_at("by_decade", decade)) / col("births"),
    )
    common = names.filter(col("births") >= NAME_MIN_BIRTHS)
    profiles = common.select("birth_name", "births", profile.alias("profile"))
    return cluster_profiles(profiles, "birth_name", count)


def cluster_routes(points: DataFrame, count: int = ROUTE_CLUSTERS) -> DataFrame:
    """Cluster the storms with two or more points by their first and last places on the globe."""
    position = struct("latitude", "longitude")
    ends = points.groupBy("storm_id").agg(
        F.count("*").alias("point_count"),
        min_by(position, "observed_at").alias("first"),
        max_by(position, "observed_at").alias("last"),
    )
    route = array(*unit_vector(col("first")), *unit_vector(col("last")))
    travelled = ends.filter(col("point_count") >= 2)
    profiles = travelled.select("storm_id", "point_count", route.alias("profile"))
    return cluster_profiles(profiles, "storm_id", count)
