"""Streaming deduplication by id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def deduplicate_by_id(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per value of the integer column `id_col`. Only the ids are stored in state.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a heavily
    duplicated row would send every copy to one task. To limit this skew, rows are first
    deduplicated map-side within each Arrow batch.
    """

    # Nested and self-contained, so that executors can run it without this package installed.
    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )
