"""Language identification by selecting the character n-gram model with the lowest cross-entropy.

Some model always scores best, even for an unseen language or for noise. Each language therefore
also has a rejection threshold, calibrated on held-out labelled texts, and a text is rejected if it
exceeds the threshold of its predicted language.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    create_map,
    floor,
    lit,
    log2,
    percentile,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmart.llm.batches import chunks, concat_ranges
from starmart.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    CorpusStatistics,
    KneserNey,
    extract_ngrams,
)
from starmart.llm.tables import stored

UNDETERMINED = "und"
MAX_NGRAMS = 1_000_000

# One fold is held out for calibration. Folds are assigned by text hash so duplicates stay together.
_FOLDS = 8

# At this length in symbols, the variance of a text's cross-entropy is twice that of a long text.
_NOISY_LENGTH = 100

_MAX_BUFFERED_COUNTS = 1_000_000
_COUNT_KEYS = ["lang", "calibrates", "ngram"]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram models, each with a baseline cross-entropy and a tolerance above it."""

    models: dict[str, KneserNey]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a batch; see `identify_language`."""
        ngrams = extract_ngrams(texts)
        is_scorable = ngrams.has_letter & bool(self.models)
        length = np.maximum(ngrams.totals(np.ones(len(ngrams.distinct), np.int8)), 1)
        bits = [
            ngrams.totals(model.bits(ngrams.distinct)) for model in self.models.values()
        ]
        entropies = np.array(bits or [length]) / length
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)

        # Characters are highly correlated, so scale the evidence by the square root of the length.
        score = 1 / np.exp2((min_entropy - entropies) * np.sqrt(length)).sum(axis=0)
        langs = list(self.models) or [UNDETERMINED]
        baseline, tolerance = np.array(
            [self.limits.get(lang, (0, math.inf)) for lang in langs]
        )[best_idx].T
        exceeds_threshold = min_entropy > baseline + tolerance * np.sqrt(
            1 + _NOISY_LENGTH / length
        )
        return pa.StructArray.from_arrays(
            [
                pa.array([*langs, UNDETERMINED]).take(
                    np.where(is_scorable, best_idx, len(langs))
                ),
                score * is_scorable,
                pa.array(min_entropy, mask=~is_scorable),
                exceeds_threshold | ~ngrams.has_letter,
            ],
            ["lang_pred", "score", "cross_entropy", "rejected"],
        )


def train(
    labelled: DataFrame,
    max_ngrams: int = MAX_NGRAMS,
    num_stddevs: float = 8,
    min_tolerance: float = 2,
) -> LanguageModel:
    """Train on all rows of `labelled(text, lang)` where neither column is null.

    N-grams are counted over every text, and all counts contribute to the discounts, the context
    totals and the lower-order n-grams. Each language keeps its most frequent highest-order n-grams
    within an equal share of `max_ngrams`. The rest back off to lower orders, which are not pruned.

    A language's threshold is `num_stddevs` robust standard deviations above the median
    cross-entropy of its calibration texts. This tolerance is at least `min_tolerance` bits per
    character, and wider for short texts. A language with too few texts to calibrate uses the highest
    threshold of the others, with twice the tolerance; if none can be calibrated, only texts without
    letters are rejected. Duplicate rows are counted each time. If the training data contains no
    letters, the model labels every text as undetermined.
    """
    labelled = labelled.select("text", "lang").dropna()
    labelled = labelled.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(_FOLDS)) == 0
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, calibrates boolean, ngram long, count long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(
        F.sum("count").alias("count"),
        F.sum(when(col("calibrates"), 0).otherwise(col("count"))).alias("fitting"),
    )
    counts = stored(counts, "ngram_counts")
    is_frequent = _mark_most_frequent(counts, max_ngrams)

    calibration_model = LanguageModel(_estimate_models(counts, "fitting", is_frequent))
    predictions = labelled.where("calibrates").withColumn(
        "found", identify_language(col("text"), calibration_model)
    )
    entropy = when(
        col("found.lang_pred") == col("lang"), F.round("found.cross_entropy", 2)
    )
    quartiles = predictions.groupBy("lang").agg(
        percentile(entropy, [0.25, 0.5, 0.75]).alias("bits")
    )
    limits = {
        lang: (median, max(min_tolerance, num_stddevs * (q3 - q1) / 1.35))
        for lang, (q1, median, q3) in quartiles.dropna().collect()
    }
    models = _estimate_models(counts, "count", is_frequent)
    # A model trained on few texts scores noise best, so without a threshold it would accept it all.
    baseline, tolerance = max(limits.values(), key=sum, default=(0, math.inf))
    return LanguageModel(
        models, dict.fromkeys(models, (baseline, 2 * tolerance)) | limits
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Return the struct `lang_pred, score, cross_entropy, rejected` for each whole text.

    `cross_entropy` is in bits per character. `score`, from 0 to 1, is the confidence in the best
    language relative to the others; ties are broken by language name. A rejected text still gets a
    prediction. A text that is null or has no letters is `und` with score 0, and is rejected.
    """

    @arrow_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            text_chunks = chunks([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [model.predict(chunk["text"]) for chunk in text_chunks]
            )

    return predict(text)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language and fold, pre-aggregating within the task in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(_COUNT_KEYS, use_threads=False)
        sums = grouped.aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    buffer = []
    for chunk in chunks(batches):
        buffer.append(_count_chunk(chunk))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_chunk(chunk: pa.RecordBatch) -> pa.Table:
    ngrams = extract_ngrams(chunk["text"])
    langs = chunk["lang"].dictionary_encode()
    group_ids = 2 * langs.indices.to_numpy().astype(np.int64) + np.asarray(
        chunk["calibrates"]
    )
    word_keys = np.repeat(group_ids, np.diff(ngrams.word_bounds)) << 32 | ngrams.words
    word_keys, word_counts = np.unique(word_keys, return_counts=True)
    group_ids, word_ids = np.divmod(word_keys, 1 << 32)

    lengths = np.diff(ngrams.spelled_bounds)[word_ids]
    word_ngram_ids = ngrams.spelled[
        concat_ranges(ngrams.spelled_bounds[word_ids], lengths)
    ]
    ngram_keys = pa.array(
        np.repeat(group_ids, lengths) << 32 | word_ngram_ids
    ).dictionary_encode()
    counts = np.bincount(
        ngram_keys.indices.to_numpy(), np.repeat(word_counts, lengths)
    ).astype(np.int64)
    group_ids, ngram_ids = np.divmod(ngram_keys.dictionary.to_numpy(), 1 << 32)
    columns = [
        langs.dictionary.take(group_ids // 2),
        group_ids % 2 == 1,
        ngrams.distinct[ngram_ids].view("i8"),
    ]
    return pa.table([*columns, counts], [*_COUNT_KEYS, "count"])


def _mark_most_frequent(counts: DataFrame, max_ngrams: int) -> Column:
    """Flag each language's most frequent n-grams, using a histogram cutoff to avoid a sort.

    Counts are bucketed on a log scale, with four buckets per doubling. Each is split into 16
    sub-buckets by hash, so that many n-grams with equal counts are not all kept or pruned together.
    """
    bucket = 16 * floor(4 * log2("count")) + pmod(xxhash64("ngram"), lit(16))
    histograms = defaultdict(list)
    for lang, *entry in counts.groupBy("lang", bucket).count().collect():
        histograms[lang].append(entry)
    cutoffs = []
    for lang, histogram in histograms.items():
        buckets, sizes = np.array(sorted(histogram, reverse=True)).T
        n_within_budget = np.count_nonzero(
            np.cumsum(sizes) <= max_ngrams // len(histograms)
        )
        cutoffs += [lit(lang), lit(int(buckets[max(n_within_budget, 1) - 1]))]
    return bucket >= create_map(*cutoffs)[col("lang")] if cutoffs else lit(False)


def _estimate_models(
    counts: DataFrame, count_col: str, keep_condition: Column
) -> dict[str, KneserNey]:
    """Fit a model per language, aggregating all of `count_col` before pruning by `keep_condition`."""
    count = col(count_col)
    observed = counts.where(count > 0)
    count_of_counts = observed.groupBy("lang").agg(
        count_if(count == 1), count_if(count == 2)
    )
    context_window = Window.partitionBy(
        "lang", shiftrightunsigned("ngram", SYMBOL_BITS)
    )
    with_totals = observed.withColumn("total", F.sum(count).over(context_window))
    suffix = col("ngram").bitwiseAND((1 << SYMBOL_BITS * (ORDER - 1)) - 1)

    highest_order = _collect_by_language(
        with_totals.where(keep_condition).select("lang", "ngram", count, "total")
    )
    lower_order = _collect_by_language(
        observed.groupBy("lang", suffix.alias("ngram")).count()
    )
    models = {}
    for lang, n1, n2 in sorted(count_of_counts.collect()):
        ngrams, ngram_counts, totals = highest_order[lang]
        models[lang] = KneserNey(
            ngrams, ngram_counts, CorpusStatistics(n1, n2, totals, *lower_order[lang])
        )
    return models


def _collect_by_language(df: DataFrame) -> dict[str, list[np.ndarray]]:
    """Collect `df(lang, ngram, ...)` into arrays per language; a missing language gets empty arrays."""
    pandas_df = df.toArrow().to_pandas(strings_to_categorical=True)
    ngrams, *value_columns = (pandas_df[name].to_numpy() for name in df.columns[1:])
    columns = [ngrams.view(np.uint64), *value_columns]
    arrays_by_lang = defaultdict(lambda: [values[:0] for values in columns])
    for lang, row_indices in pandas_df.groupby("lang", observed=True).indices.items():
        arrays_by_lang[lang] = [values[row_indices] for values in columns]
    return arrays_by_lang
