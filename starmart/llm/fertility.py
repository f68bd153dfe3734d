"""Text quality filtering based on the fertility metrics of public tokenizers.

Tokenizers are trained on natural prose. Symbol noise, all-caps text and encoded blobs produce short
tokens, corrupt encodings produce byte-fallback tokens, and spam repeats the same few tokens. Normal
ranges vary by language and script, so acceptance bands are fitted to the corpus for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from starmart.llm.batches import (
    lengths_to_bounds,
    chunks,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
    mark_run_starts,
)
from starmart.llm.tables import stored
from starmart.llm.text_statistics import compute_base_counts, detect_dominant_scripts
from starmart.llm.vocabularies import Vocabulary
from starmart.llm.words import split_words
from starmart.operators.joins import salted_lookup_join

ENTROPY_WINDOW = 128

# At this word count, a text's metrics have twice the variance of a long text's.
_NOISY_WORDS = 20


class BandConfig(NamedTuple):
    """Minimum band widths and fallback bounds for one metric."""

    below: float  # minimum extent of a fitted band below the median
    above: float  # minimum extent of a fitted band above the median
    low: float  # fallback bounds for groups with too few documents to fit a band
    high: float


# Long tokens, low byte fallback and high entropy are rarely defects, so those bounds are lenient.
METRIC_BANDS = {
    "chars_per_token": BandConfig(below=0.3, above=2.0, low=0.4, high=8.0),
    "byte_fallback_share": BandConfig(below=1.0, above=0.08, low=0.0, high=0.9),
    "token_entropy": BandConfig(below=0.06, above=1.0, low=0.45, high=1.0),
}


def compute_metrics(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return a materialized table of quality metrics for each row of `docs(doc_id, text, lang)`.

    The output has `doc_id, lang, script`, the counts from `text_statistics.compute_base_counts`,
    and the following metrics, each averaged over `vocabularies`:

    - `chars_per_token`: word characters divided by token count;
    - `byte_fallback_share`: the fraction of tokens that are raw bytes;
    - `token_entropy`: token entropy in windows of about `ENTROPY_WINDOW`, normalized by its
      maximum. The windows cover the whole text and make the metric independent of length.

    Null or blank text gets zero counts and null metrics. `lang` may be null or missing. Null and
    duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    encoder_getters = [
        vocabulary.broadcast(docs.sparkSession) for vocabulary in vocabularies
    ]

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = [get_encoder() for get_encoder in encoder_getters]
        fallback_masks = [encoder.fallback_ids() for encoder in encoders]
        for chunk in chunks(batches):
            words = split_words(chunk["text"])
            counts = compute_base_counts(chunk["text"], words)
            encoder_metrics = [
                _compute_fertility_metrics(
                    *encoder.encode_words(words), fallback_mask, counts["word_chars"]
                )
                for encoder, fallback_mask in zip(encoders, fallback_masks)
            ]
            means = [
                pa.array(values, mask=words.counts == 0)
                for values in np.mean(encoder_metrics, axis=0)
            ]
            keys = {
                "doc_id": chunk["doc_id"],
                "lang": chunk["lang"],
                "script": detect_dominant_scripts(words),
            }
            yield pa.record_batch(keys | counts | dict(zip(METRIC_BANDS, means)))

    lang = col("lang") if "lang" in docs.columns else lit(None)
    docs = docs.select(
        col("doc_id").cast("long"), lang.cast("string").alias("lang"), "text"
    )
    schema = (
        "doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, "
        + ", ".join(f"{name} double" for name in METRIC_BANDS)
    )
    return stored(docs.mapInArrow(compute_batch_metrics, schema), "fertility")


def fit_bands(
    metrics_df: DataFrame, num_stddevs: float = 5, min_documents: int = 12
) -> DataFrame:
    """Return a materialized table `script, lang, bands`; a null `lang` marks script-level bands.

    Each band extends `num_stddevs` robust standard deviations on either side of the median. Bands
    are fitted to documents that pass the base rules, in groups of at least `min_documents`.
    Duplicates count once, so a large cluster of them cannot skew the baseline. Quartiles are exact
    over values rounded to three decimal places, which bounds task memory per group.
    """

    def build_band(name: str) -> Column:
        q1, median, q3 = (col(name)[quartile] for quartile in range(3))
        half_width = num_stddevs * (q3 - q1) / 1.35
        config = METRIC_BANDS[name]
        return struct(
            median.alias("median"),
            greatest(half_width, lit(config.below)).alias("below"),
            greatest(half_width, lit(config.above)).alias("above"),
        ).alias(name)

    valid_df = metrics_df.filter(~_fails_base_rules()).select(
        "script", "lang", "n_words", *METRIC_BANDS
    )
    grouping_levels = array_distinct(array("lang", lit(None)))
    quartiles = [
        percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in METRIC_BANDS
    ]
    quartiles_df = (
        valid_df.distinct()
        .withColumn("lang", explode(grouping_levels))
        .groupBy("script", "lang")
        .agg(count("*").alias("documents"), *quartiles)
        .filter(col("documents") >= min_documents)
    )
    bands = struct(*map(build_band, METRIC_BANDS)).alias("bands")
    return stored(quartiles_df.select("script", "lang", bands), "fertility_bands")


def apply_quality_rules(metrics_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `base_failed`, the list of `out_of_band` metrics, and `kept` (true if both checks pass).

    A document fails the base rules if it has fewer than 10 words or over 20% of them are in
    repeats. It is checked against the bands for its language and script, falling back to the
    script-level bands and then to the defaults in `METRIC_BANDS`. Bounds are inclusive, and fitted
    bands widen for short texts.
    """
    script_bands = bands.filter(col("lang").isNull()).select(
        "script", col("bands").alias("wider")
    )
    joined_df = salted_lookup_join(metrics_df, bands, ["script", "lang"])
    # Safe to broadcast: scripts derive from Unicode character names, so at most a few hundred exist.
    joined_df = joined_df.join(broadcast(script_bands), "script", "left")
    width_factor = sqrt(1 + try_divide(lit(_NOISY_WORDS), "n_words"))

    def flag_out_of_band(name: str) -> Column:
        band = coalesce("bands", "wider")[name]
        value = col(name)
        deviation = (value - band["median"]) / width_factor
        outside_fitted = ~deviation.between(-band["below"], band["above"])
        outside_default = ~value.between(
            METRIC_BANDS[name].low, METRIC_BANDS[name].high
        )
        return when(coalesce(outside_fitted, outside_default), name)

    flagged_df = joined_df.select(
        *metrics_df.columns,
        _fails_base_rules().alias("base_failed"),
        array_compact(array(*map(flag_out_of_band, METRIC_BANDS))).alias("out_of_band"),
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("out_of_band") == 0)
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < 10) | (100 * col("n_repeat_words") > 20 * col("n_words"))


def _compute_fertility_metrics(
    token_ids: np.ndarray,
    bounds: np.ndarray,
    fallback_mask: np.ndarray,
    char_counts: np.ndarray,
) -> list[np.ndarray]:
    n_tokens = np.maximum(np.diff(bounds), 1)
    return [
        char_counts / n_tokens,
        row_sums(fallback_mask[token_ids], bounds) / n_tokens,
        _compute_normalized_entropy(token_ids, bounds),
    ]


def _compute_normalized_entropy(
    token_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Split each text into equal windows and return their total entropy divided by its maximum."""
    n_tokens = np.diff(bounds)
    n_windows = np.maximum((n_tokens + ENTROPY_WINDOW // 2) // ENTROPY_WINDOW, 1)
    window_bounds = lengths_to_bounds(n_windows)
    text_indices = bounds_to_row_indices(window_bounds)
    window_sizes = (
        n_tokens[text_indices] + concat_ranges(0 * n_windows, n_windows)
    ) // n_windows[text_indices]

    keys = np.sort(
        bounds_to_row_indices(lengths_to_bounds(window_sizes)) << 32 | token_ids
    )
    run_starts = np.flatnonzero(mark_run_starts(keys))
    frequencies = np.diff(run_starts, append=len(keys))
    x_log_x = np.arange(2 * ENTROPY_WINDOW) * np.log2(
        np.arange(2 * ENTROPY_WINDOW).clip(1)
    )
    redundancy = row_sums(x_log_x[frequencies], np.searchsorted(run_starts, bounds))
    return 1 - redundancy / np.maximum(
        row_sums(x_log_x[window_sizes], window_bounds), 1
    )
