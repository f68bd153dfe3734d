"""Gram matrices of sparse vectors, computed without exploding to a row per pair of entries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_POSITIONS = 2048


def compute_gram_matrices(vectors: DataFrame) -> DataFrame:
    """Compute each group's Gram matrix: the sum of its vectors' outer products with themselves.

    `vectors` has the columns `group` (int), `positions` (array of distinct int) and `values`
    (array of double). The result has a row `(group, i, j, product, shared)` for each ordered pair
    of co-occurring positions, including the diagonal. `shared` counts the group's vectors that have
    both positions, and `product` sums the products of their values at those positions.

    Each task multiplies its own vectors as dense blocks and emits one partial matrix per group,
    so a group may have any number of vectors, but positions must be below `MAX_POSITIONS`.
    """

    # Nested and self-contained, so that executors can run it without this package installed.
    def compute_partial_grams(batches):
        sums = {}
        for batch in batches:
            groups = batch["group"].to_numpy()
            for group in np.unique(groups):
                group_batch = batch.filter(pa.array(groups == group))
                positions = group_batch["positions"].flatten().to_numpy()
                if positions.max(initial=0) >= MAX_POSITIONS:
                    raise ValueError(f"positions must be below {MAX_POSITIONS}")
                indices = (
                    group_batch["positions"].value_parent_indices().to_numpy(),
                    positions,
                )
                prev_sums = sums.get(group, np.zeros((2, 0, 0)))
                prev_dim = prev_sums.shape[1]
                dense = np.zeros(
                    (
                        2,
                        group_batch.num_rows,
                        max(prev_dim, positions.max(initial=0) + 1),
                    )
                )
                dense[0][indices] = group_batch["values"].flatten().to_numpy()
                dense[1][indices] = 1.0
                sums[group] = dense.transpose(0, 2, 1) @ dense
                sums[group][:, :prev_dim, :prev_dim] += prev_sums
        for group, (products, counts) in sums.items():
            i, j = (index.astype(np.int32) for index in np.nonzero(counts))
            columns = [
                np.full(len(i), group),
                i,
                j,
                products[i, j],
                counts[i, j].astype(np.int64),
            ]
            yield pa.record_batch(
                columns, names=["group", "i", "j", "product", "shared"]
            )

    partial_grams = vectors.select("group", "positions", "values").mapInArrow(
        compute_partial_grams, "group int, i int, j int, product double, shared bigint"
    )
    return partial_grams.groupBy("group", "i", "j").agg(
        F.sum("product").alias("product"), F.sum("shared").alias("shared")
    )
