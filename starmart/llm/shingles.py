"""Build each document's set of word shingles, ranked by document frequency across the corpus.

Exploding to one row per shingle would take several times the size of the text. Instead, documents
are hash-partitioned into blocks and shingles into buckets. Each block sends each bucket one packed
list of its distinct shingles and receives a one-byte frequency level for each. A shingle that
occurs in every document is therefore shuffled to its bucket only once per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from starmart.llm.batches import (
    ROW_BYTES,
    lengths_to_bounds,
    chunks,
    from_binary_array,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
    mark_run_starts,
    to_binary_array,
    to_list_array,
)
from starmart.llm.words import split_words, hash_windows, get_sliding_windows
from starmart.workspace import get_shuffle_partitions

BLOCK_BYTES = 16 << 20

# A shingle found in one set has level 0. Each doubling of its frequency adds this many levels.
_LEVELS_PER_DOUBLING = 4

_RANKED_SET_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, centrality double, fingerprint binary, "
    "shingles array<long>, rarest array<long>"
)


def build_ranked_sets(
    docs_df: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build shingle sets from `docs_df(doc_id, text)` for a similarity join at `threshold_pct`.

    At most `n_shared` of a set's `n_shingles` occur in other sets, and `centrality` increases with
    their frequency. `rarest` is used for prefix filtering: it lists just enough shared shingles, in
    a global order, that any matching set must contain at least one. A set with too few shared
    shingles to match any other gets empty `rarest` and `shingles`, and a null `fingerprint`.

    Within a bucket, shingles are identified by only 32 hash bits. A collision inflates a shingle's
    frequency equally for all sets, which can add work but never causes a false negative.
    """
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    total_bytes = docs_df.agg(F.sum(text_bytes)).first()[0] or 0
    n_blocks = max(
        get_shuffle_partitions(docs_df.sparkSession),
        math.ceil(total_bytes / block_bytes),
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, _ = _compute_block_shingle_sets(block, shingle_size)
        keys, counts = np.unique(_bucket_keys(hashes, n_blocks), return_counts=True)
        bounds = np.append(np.flatnonzero(mark_run_starts(keys >> 32)), len(keys))
        columns = {
            "block": pa.repeat(block["block"][0], len(bounds) - 1),
            "bucket": keys[bounds[:-1]] >> 32,
            "residues": to_binary_array(keys.astype("<u4"), bounds),
            "counts": to_binary_array(counts.astype("<u4"), bounds),
        }
        return pa.table(columns)

    def rank_shingles(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        hashes, bounds = _compute_block_shingle_sets(block, shingle_size)
        _, inverse_indices = np.unique(
            _bucket_keys(hashes, n_blocks), return_inverse=True
        )
        levels, _ = from_binary_array(
            block_levels.sort_by("bucket")["levels"].combine_chunks()
        )
        summary = _summarize_sets(
            hashes, bounds, levels[inverse_indices], threshold_pct
        )
        return pa.table({"doc_id": block["doc_id"], **summary})

    block_id = pmod(xxhash64("doc_id"), lit(n_blocks))
    blocks = docs_df.select("doc_id", "text", block_id.alias("block")).groupBy("block")
    partial_counts_df = blocks.applyInArrow(
        count_shingles, "block long, bucket long, residues binary, counts binary"
    )
    levels_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "block long, bucket long, levels binary"
    )
    return blocks.cogroup(levels_df.groupBy("block")).applyInArrow(
        rank_shingles, _RANKED_SET_SCHEMA
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their bounds."""
    words = split_words(texts, fold=True)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64
    )
    starts, lengths, bounds = get_sliding_windows(words.bounds, shingle_size)
    hashes = hash_windows(word_hashes[words.codes], starts, lengths).view(np.int64)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    distinct_mask = mark_run_starts(hashes)
    distinct_mask[bounds[bounds < len(hashes)]] = True
    return hashes[distinct_mask], lengths_to_bounds(row_sums(distinct_mask, bounds))


def _compute_block_shingle_sets(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    chunk_sets = [
        compute_shingle_sets(chunk["text"], shingle_size)
        for chunk in chunks(block.to_batches())
    ]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in chunk_sets])
    return np.concatenate([hashes for hashes, _ in chunk_sets]), lengths_to_bounds(
        sizes
    )


def _bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its bucket ID."""
    return (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Sum shingle counts across blocks and return each block's frequency levels in input order."""
    residues, bounds = from_binary_array(bucket["residues"].combine_chunks(), "<u4")
    counts, _ = from_binary_array(bucket["counts"].combine_chunks(), "<u4")
    _, inverse_indices = np.unique(residues, return_inverse=True)
    levels = (
        _LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse_indices, counts))
    ).astype(np.uint8)
    key_table = bucket.select(["block", "bucket"])
    return key_table.append_column(
        "levels", to_binary_array(levels[inverse_indices], bounds)
    )


def _summarize_sets(
    hashes: np.ndarray, bounds: np.ndarray, levels: np.ndarray, threshold_pct: int
) -> dict[str, np.ndarray | pa.Array]:
    sizes = np.diff(bounds)
    n_shared = row_sums(levels > 0, bounds)
    min_overlap = -(-sizes * threshold_pct // 100)
    prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)

    candidate_sizes = sizes * (prefix_lengths > 0)
    candidate_indices = concat_ranges(bounds[:-1], candidate_sizes)
    hashes = hashes[candidate_indices]
    levels = levels[candidate_indices]
    bounds = lengths_to_bounds(candidate_sizes)
    ranked_hashes = hashes[
        np.argsort(bounds_to_row_indices(bounds) << 8 | levels, kind="stable")
    ]
    shingle_sets = np.split(hashes, bounds[1:-1])
    fingerprints = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    frequency_sums = row_sums(np.exp2(levels / _LEVELS_PER_DOUBLING), bounds)
    return {
        "n_shingles": sizes,
        "n_shared": n_shared,
        "centrality": frequency_sums / np.sqrt(sizes.clip(1)),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "shingles": to_list_array(hashes, bounds),
        "rarest": to_list_array(
            ranked_hashes[concat_ranges(bounds[1:] - n_shared, prefix_lengths)],
            lengths_to_bounds(prefix_lengths),
        ),
    }
