"""Benchmark decontamination of training documents, using one FM-index per shard.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram is
`ngram_size` consecutive words of a benchmark item, or all words of a shorter item. Each task groups
its documents into shards, indexes each shard's words, runs a backward search for every n-gram,
locates the matches and merges them into spans. Matching is exact, and no text is shuffled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.batches import (
    CHUNK_BYTES,
    chunks,
    from_binary_array,
    bounds_to_row_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from starmart.llm.fm_index import FMIndex
from starmart.llm.tables import deduplicate_by_id, stored
from starmart.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    TokenizedTexts,
    split_words,
    get_sliding_windows,
)

BLOCK_BYTES = 8 << 20

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS = f"array<struct<{', '.join(f'{field}: long' for field in _SPAN_FIELDS)}>>"

# Separator between documents in a shard. It never occurs in an n-gram; word codes start above it.
_BOUNDARY = 1


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search `docs(doc_id, text)` for n-grams from `benchmark(item_id, text)`.

    Returns `doc_id, n_words, spans, item_ids, n_hit` for every document. `spans` are the merged
    ranges of matched words, as `(first_word, end_word, first_byte, end_byte)`, zero-based and
    end-exclusive. `n_hit` is the number of words they cover. `item_ids` lists the matched items as
    sorted strings.

    The benchmark is measured and broadcast in blocks of about `block_bytes`, with one pass over the
    documents per block. Documents are never split, so a long one produces a larger shard.

    Null and empty texts have no words, and an empty benchmark matches nothing. Duplicate items
    count once; items with a null id still match but are omitted from `item_ids`. Documents with a
    null id are dropped, rows sharing an id count as one document (see `deduplicate_by_id`), other
    columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_results = [
        _search_block(
            docs, items.filter(block_id == block).toArrow(), ngram_size, shard_bytes
        )
        for block in range(n_blocks)
    ]
    matches = (
        _merge_block_results(functools.reduce(DataFrame.union, block_results))
        if block_results[1:]
        else block_results[0]
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches.withColumn("n_hit", n_hit)


def is_contaminated(min_percent: int = 5) -> Column:
    """Check whether a document has matches covering at least `min_percent` of its words.

    Expects the columns produced by `find_contaminated_spans`.
    """
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans found by `find_contaminated_spans` from `text`, preserving nulls."""
    text_bytes = text.cast("binary")
    clean_segments = zip_with(
        array_prepend(spans["end_byte"], lit(0).cast("long")),
        array_append(spans["first_byte"], length(text_bytes).cast("long")),
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return when(text.isNotNull(), array_join(clean_segments, ""))


def _search_block(
    docs: DataFrame, items: pa.Table, ngram_size: int, shard_bytes: int
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        item_words = _words(broadcast_items.value["text"].combine_chunks())
        starts, lengths, ngram_offsets = get_sliding_windows(
            item_words.bounds, ngram_size
        )
        ngram_to_item = bounds_to_row_indices(ngram_offsets)
        for shard in chunks(batches, limit=shard_bytes):
            words = _words(shard["text"])
            spans, doc_item_pairs = _search_shard(
                words, item_words, starts, lengths, ngram_to_item
            )
            item_offsets = np.searchsorted(doc_item_pairs[0], np.arange(len(shard) + 1))
            matched_item_ids = to_list_array(
                item_ids.take(doc_item_pairs[1]), item_offsets
            )
            columns = [shard["doc_id"], words.counts, spans, matched_item_ids]
            yield pa.record_batch(columns, ["doc_id", "n_words", "spans", "item_ids"])

    schema = f"doc_id long, n_words long, spans {_SPANS}, item_ids array<string>"
    matches = docs.mapInArrow(search_partition, schema).withColumn(
        "item_ids", _sorted_distinct(col("item_ids"))
    )
    try:
        return stored(matches, "passages")
    finally:
        broadcast_items.unpersist()


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERICS, fold=True)


def _search_shard(
    words: TokenizedTexts,
    item_words: TokenizedTexts,
    starts: np.ndarray,
    lengths: np.ndarray,
    ngram_to_item: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Return each document's matched spans and the sorted (document, item) match pairs."""
    index = FMIndex(np.insert(words.codes + _BOUNDARY + 1, words.bounds[1:], _BOUNDARY))
    shard_codes = pc.add(
        pc.index_in(item_words.vocabulary, words.vocabulary), _BOUNDARY + 1
    )
    rows, counts = index.search(
        shard_codes.fill_null(0).to_numpy()[item_words.codes], starts, lengths
    )

    # Identical n-grams map to the same index rows, so deduplicate them to locate each only once.
    matched = np.flatnonzero(counts)
    unique_matches, inverse_indices = np.unique(
        np.stack([rows[matched], counts[matched], lengths[matched]]),
        axis=1,
        return_inverse=True,
    )
    rows, counts, lengths = unique_matches
    positions = index.locate(concat_ranges(rows, counts))
    ngram_indices = np.repeat(np.arange(len(rows)), counts)
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    ngram_doc_pairs = _distinct_pairs(ngram_indices, doc_indices)
    ngram_item_pairs = _distinct_pairs(inverse_indices, ngram_to_item[matched])
    item_offsets = np.searchsorted(ngram_item_pairs[0], np.arange(len(rows) + 1))
    doc_item_pairs = _find_matched_items(
        ngram_doc_pairs, to_binary_array(ngram_item_pairs[1], item_offsets)
    )
    return (
        _merge_spans(words, positions, positions + lengths[ngram_indices]),
        doc_item_pairs,
    )


def _find_matched_items(
    ngram_doc_pairs: np.ndarray, items_by_ngram: pa.Array
) -> np.ndarray:
    """Convert (n-gram, document) pairs to sorted (document, item) pairs.

    When many items share a prompt, all of its n-grams have the same item list. Each distinct list
    is expanded once per document, so the cost does not scale with the prompt length.
    """
    encoded_lists = items_by_ngram.dictionary_encode()
    items, offsets = from_binary_array(encoded_lists.dictionary, "i8")
    doc_indices, list_indices = _distinct_pairs(
        ngram_doc_pairs[1], encoded_lists.indices.to_numpy()[ngram_doc_pairs[0]]
    )
    n_items = np.diff(offsets)[list_indices]
    return _distinct_pairs(
        np.repeat(doc_indices, n_items),
        items[concat_ranges(offsets[list_indices], n_items)],
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(np.divmod(np.unique((left.ravel() << 32) | right), 1 << 32))


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans of shard positions, and group them by document."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_starts = words.bounds + np.arange(len(words.bounds))
    span_offsets = np.searchsorted(starts, doc_starts)
    doc_indices = bounds_to_row_indices(span_offsets)
    fields = [
        starts - doc_starts[doc_indices],
        ends - doc_starts[doc_indices],
        words.edges[starts - doc_indices, 0] - words.text_bounds[doc_indices],
        words.edges[ends - doc_indices - 1, 1] - words.text_bounds[doc_indices],
    ]
    return to_list_array(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), span_offsets)


def _merge_block_results(block_results: DataFrame) -> DataFrame:
    """Merge the per-block results for each document.

    Span starts and ends are sorted separately, and only those adjacent to a gap are kept.
    """

    def collect_sorted_endpoints(prefix: str) -> Column:
        spans = flatten(collect_list("spans"))
        endpoints = transform(
            spans, lambda span: array(span[f"{prefix}_word"], span[f"{prefix}_byte"])
        )
        return sort_array(endpoints).alias(prefix)

    def build_span(start: Column, end: Column) -> Column:
        values = (start[0], end[0], start[1], end[1])
        return struct(
            *[value.alias(field) for value, field in zip(values, _SPAN_FIELDS)]
        )

    def has_gap(end: Column, next_start: Column) -> Column:
        return coalesce(end[0] < next_start[0], lit(True))

    item_ids = _sorted_distinct(flatten(collect_list("item_ids"))).alias("item_ids")
    merged = block_results.groupBy("doc_id", "n_words").agg(
        collect_sorted_endpoints("first"), collect_sorted_endpoints("end"), item_ids
    )
    span_starts = F.filter("first", lambda start, i: has_gap(get("end", i - 1), start))
    span_ends = F.filter("end", lambda end, i: has_gap(end, get("first", i + 1)))
    spans = zip_with(span_starts, span_ends, build_span).alias("spans")
    return merged.select("doc_id", "n_words", spans, "item_ids")


def _sorted_distinct(values: Column) -> Column:
    return sort_array(array_distinct(array_compact(values)))
