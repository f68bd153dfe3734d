"""Find strings at edit distance 1 without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from starmart.workspace import get_shuffle_partitions

PATTERN_COLUMNS = ["pattern_high", "pattern_low"]


def generate_edit_patterns(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Return `id_col` and a pattern for every possible gap of zero or one character in `text_col`.

    Two different strings share a pattern if and only if inserting, deleting or substituting one
    code point turns one into the other. Strings that share a pattern differ only in the gap, so
    their number is bounded by the alphabet size plus one.

    A pattern is a 128-bit hash (`PATTERN_COLUMNS`) of the prefix and suffix around the gap. Strings
    are never truncated, and the cost is linear in their length.
    """
    # Each row explodes into many, so balance partitions by row count rather than by size.
    repartitioned = df.select(id_col, text_col).repartition(
        get_shuffle_partitions(df.sparkSession), id_col
    )
    # Prepend a sentinel so that a gap at the start of the string also follows a character.
    code_points = regexp_extract_all(concat(lit("^"), text_col), lit("(?s)."), 0)
    chars = repartitioned.withColumn("length", length(text_col)).select(
        id_col, "length", posexplode(code_points).alias("place", "letter")
    )
    gap_at_char, gap_after_char = zip(
        *[_compute_gap_hashes(hash_col, id_col) for hash_col in PATTERN_COLUMNS]
    )
    gaps = array(when(col("place") > 0, struct(*gap_at_char)), struct(*gap_after_char))
    return (
        chars.withColumn("gaps", gaps)
        .select(id_col, inline("gaps"))
        .dropna(subset=PATTERN_COLUMNS)
    )


def _compute_gap_hashes(hash_col: str, id_col: str) -> tuple[Column, Column]:
    """Hash the string with a gap replacing the current character, and with a gap just after it.

    Prefix characters are hashed with their offset from the start, suffix characters with their
    offset from the end, and the hashes are XORed. Advancing the gap thus changes only one term.
    """
    position = col("place")
    prefix_term = xxhash64(lit(hash_col), "letter", position)
    suffix_term = xxhash64(lit(hash_col), "letter", position - col("length") - 1)
    running_window = Window.partitionBy(id_col).orderBy(position)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_xor = bit_xor(prefix_term.bitwiseXOR(suffix_term)).over(running_window)
    gap_after_char = bit_xor(suffix_term).over(full_window).bitwiseXOR(running_xor)
    return gap_after_char.bitwiseXOR(prefix_term).alias(hash_col), gap_after_char.alias(
        hash_col
    )
