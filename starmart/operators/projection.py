"""An optimizer barrier that avoids recomputing derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, but prevent downstream filters from recomputing `columns`.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate, so validating five parsed fields would split each line a dozen times. Filters on a
    generator's output are not pushed below it. This generator emits exactly one row per input row
    and runs within whole-stage codegen.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(*df.columns)
