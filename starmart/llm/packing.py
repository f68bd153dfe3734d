"""Sequence packing of training examples under three simultaneous constraints.

Memory limits a sequence's token count, the attention kernel limits its segment count, and the
output layer limits its loss token count. This is vector bin packing, solved with the dot-product
heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): the open sequence always takes the segment
whose demand vector best aligns with its remaining capacity, so examples with long prompts are
packed alongside those with long answers.

An example is a row `example_id, ids, loss_mask`. `ids` holds little-endian unsigned 32-bit token
ids. `loss_mask` has one byte per token: 1 if the token contributes to the loss, otherwise 0. A null
mask means that all tokens contribute.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    octet_length,
    repeat,
    replace,
    rpad,
    sequence,
    sort_array,
    substring,
    when,
    xxhash64,
)

from starmart.llm.batches import (
    lengths_to_bounds,
    chunks,
    bounds_to_row_indices,
    to_binary_array,
)
from starmart.llm.tables import column, unique_column_name
from starmart.llm.vocabularies import Encoder, Ragged, Vocabulary

POOL_PIECES = 1024

# A sequence that reaches this fraction of any limit is not worth repacking.
_FILL_THRESHOLD = 0.995
_EXAMPLE_SCHEMA = "example_id long, ids binary, loss_mask binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def with_token_ids(df: DataFrame, vocabulary: Vocabulary, eos_id: int) -> DataFrame:
    """Replace `text` with a trailing `ids` column: its token ids (none if null), then `eos_id`."""
    get_encoder = vocabulary.broadcast(df.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in chunks(batches):
            ids = to_binary_array(*_encode_with_eos(encoder, chunk["text"], eos_id))
            yield chunk.drop_columns("text").append_column("ids", ids)

    df = df.drop("ids")
    return df.mapInArrow(encode, df.drop("text").schema.add("ids", "binary"))


def build_document_examples(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int
) -> DataFrame:
    """Build an example per `doc_id, text` row: its token ids, then `eos_id`, with loss on all tokens.

    A null or empty text produces only `eos_id`.
    """
    texts = docs.select(col("doc_id").cast("long").alias("example_id"), "text")
    return with_token_ids(texts, vocabulary, eos_id).withColumn(
        "loss_mask", lit(None).cast("binary")
    )


def build_dialogue_examples(
    dialogues: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build an example per `example_id, turns` row, where turns are structs of `role, text`.

    Every turn ends with `eos_id`, and only turns from `trained_role` contribute to the loss. Null
    or empty `turns` produce an example with no tokens.
    """
    get_encoder = vocabulary.broadcast(dialogues.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in batches:
            turns = batch["turns"].flatten()
            ids, turn_bounds = _encode_with_eos(
                encoder, pc.struct_field(turns, "text"), eos_id
            )
            is_trained_role = pc.equal(
                pc.struct_field(turns, "role"), trained_role
            ).fill_null(False)
            mask = np.repeat(
                is_trained_role.cast(pa.uint8()).to_numpy(), np.diff(turn_bounds)
            )
            bounds = turn_bounds[
                lengths_to_bounds(
                    batch["turns"].value_lengths().fill_null(0).to_numpy()
                )
            ]
            columns = {
                "ids": to_binary_array(ids, bounds),
                "loss_mask": to_binary_array(mask, bounds),
            }
            yield pa.record_batch({"example_id": batch["example_id"], **columns})

    return dialogues.select(col("example_id").cast("long"), "turns").mapInArrow(
        encode, _EXAMPLE_SCHEMA
    )


def pack_examples(
    examples: DataFrame, limits: SequenceLimits, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack every token into exactly one sequence, using `split_examples` then `assign_sequences`.

    Examples with null or empty ids produce no segments. Duplicate rows are each packed, a null
    `example_id` is preserved, other columns are ignored, and empty input returns no rows.
    """
    return assign_sequences(split_examples(examples, limits), limits, pool_pieces)


def split_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split examples that exceed a limit into segments; an example that fits is a single segment.

    Returns `example_id, start, length, example_tokens, loss_tokens, ids, loss_mask`.
    """

    def count_loss_tokens(n_tokens: Column) -> Column:
        nonzero_bytes = replace(col("loss_mask").cast("string"), lit("\0"))
        return coalesce(octet_length(nonzero_bytes), n_tokens).cast("long")

    n_tokens = (F.length("ids") / 4).cast("long")
    with_lengths = examples.filter(n_tokens > 0).select(
        col("example_id").cast("long"),
        "ids",
        "loss_mask",
        n_tokens.alias("example_tokens"),
        piece_length(count_loss_tokens(n_tokens), limits).alias("step"),
    )
    start, step, n_tokens = col("start"), col("step"), col("example_tokens")
    starts = sequence(lit(0), n_tokens - 1, step)
    segments = with_lengths.withColumn("start", explode(starts)).withColumns(
        {
            "length": least(step, n_tokens - start),
            "ids": substring("ids", (4 * start + 1).cast("int"), 4 * step),
            "loss_mask": substring("loss_mask", (start + 1).cast("int"), step),
        }
    )
    loss_tokens = count_loss_tokens(col("length")).alias("loss_tokens")
    return segments.select(
        "example_id", "start", "length", n_tokens, loss_tokens, "ids", "loss_mask"
    )


def piece_length(loss_tokens: Column, limits: SequenceLimits) -> Column:
    """Return a length that keeps every segment within `limits`, given the example's `loss_tokens`."""
    full_length = when(loss_tokens <= limits.loss_tokens, limits.tokens)
    return full_length.otherwise(min(limits.tokens, limits.loss_tokens))


def assign_sequences(
    segments: DataFrame, limits: SequenceLimits, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to segments whose `length` and `loss_tokens` are within limits.

    Offsets are contiguous from 0, and the segments of a sequence are adjacent rows. All columns are
    shuffled with their segment, so drop the token ids first if only the layout is needed.

    A single hash shuffle gives every task the same length distribution regardless of input order,
    and a deterministic row order, so a retried task produces the same sequences. Each task packs
    about `pool_pieces` segments at a time, and carries its least-filled sequences over to the next
    pool for repacking.
    """
    capacity = np.array(astuple(limits))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for packed, bounds in _pack_pools(batches, capacity, pool_pieces):
            sequence_idx = bounds_to_row_indices(bounds)
            token_bounds = lengths_to_bounds(packed["length"].to_numpy())
            offset = token_bounds[:-1] - token_bounds[bounds[sequence_idx]]
            packed = packed.append_column(
                "sequence_id", pa.array(next_id + sequence_idx)
            )
            yield packed.append_column("offset", pa.array(offset))
            next_id += len(bounds) - 1

    segments = segments.drop("sequence_id", "offset")
    schema = f"{segments.schema.toDDL()}, sequence_id long, offset long"
    hash_col = unique_column_name(segments, "draw")
    hashed = segments.withColumn(hash_col, xxhash64(*map(column, segments.columns)))
    return (
        hashed.repartition(hash_col)
        .sortWithinPartitions(hash_col)
        .drop(hash_col)
        .mapInArrow(pack_partition, schema)
    )


def build_padded_sequences(
    packed: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Concatenate packed segments into training rows, each padded to `limits.tokens` tokens.

    Returns `sequence_id, ids, loss_mask, segment_ends`. Padding follows the last segment and is
    excluded from the loss. If a segment's mask is null or absent, all its tokens are included.
    """
    mask = uniform_mask(lit(True), col("length"))
    if "loss_mask" in packed.columns:
        mask = coalesce("loss_mask", mask)

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        n_bytes = len(pad_bytes) * limits.tokens
        return rpad(concat_ordered(name, "offset"), n_bytes, lit(pad_bytes)).alias(name)

    sequences = packed.withColumn("loss_mask", mask).groupBy("sequence_id")
    return sequences.agg(
        concat_and_pad("ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\0"),
        sort_array(collect_list(col("offset") + col("length"))).alias("segment_ends"),
    )


def uniform_mask(include_in_loss: Column, length: Column) -> Column:
    """Return a loss mask of `length` tokens: all ones if `include_in_loss`, otherwise all zeros."""
    return repeat(char(include_in_loss.cast("int")), length.cast("int")).cast("binary")


def concat_ordered(value_col: str, order_col: str) -> Column:
    """Concatenate a group's byte strings in `value_col`, ordered by `order_col`."""
    return expr(f"listagg(`{value_col}`) WITHIN GROUP (ORDER BY `{order_col}`)")


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Pack items (the columns of `demands`) into bins. Each item must fit in an empty bin.

    Dimensions are normalized by capacity and weighted by mean demand, so the scarcest resource
    dominates the score. Ties go to the first item.
    """
    normalized = demands / capacity[:, None]
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        free_capacity = capacity
        fits = unassigned
        bin_items = []
        while fits[best_idx := ((free_capacity @ weighted) * fits).argmax()]:
            bin_items.append(best_idx)
            unassigned[best_idx] = False
            free_capacity = free_capacity - demands[:, best_idx]
            fits = unassigned & (demands <= free_capacity[:, None]).all(axis=0)
        bins.append(bin_items)
    return bins


def _encode_with_eos(encoder: Encoder, texts: pa.Array, eos_id: int) -> Ragged:
    ids, bounds = encoder.encode_texts(texts)
    return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))


def _pack_pools(
    batches: Iterable[pa.RecordBatch], capacity: np.ndarray, pool_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of segments ordered by sequence, along with the sequence boundaries."""
    buffer: list[pa.RecordBatch] = []

    def flush(max_carryover: int) -> tuple[pa.RecordBatch, np.ndarray]:
        pool = pa.concat_batches(buffer)
        lengths = pool["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bins = pack_bins_by_dot_product(demands, capacity)
        fill_ratios = [
            (demands[:, bin_items].sum(axis=1) / capacity).max() for bin_items in bins
        ]
        closed_bins, carryover = [], []
        for bin_idx in np.argsort(fill_ratios, kind="stable"):
            if (
                fill_ratios[bin_idx] < _FILL_THRESHOLD
                and len(carryover) + len(bins[bin_idx]) <= max_carryover
            ):
                carryover += bins[bin_idx]
            else:
                closed_bins.append(bins[bin_idx])
        buffer[:] = [pool.take(pa.array(carryover, pa.int64()))]
        return pool.take(np.concatenate(closed_bins)), lengths_to_bounds(
            list(map(len, closed_bins))
        )

    step = max(1, pool_size // 2)
    for batch in batches:
        for start in range(0, len(batch), step):
            buffer.append(batch.slice(start, step))
            if sum(map(len, buffer)) >= pool_size:
                yield flush(max_carryover=pool_size // 4)
    if any(map(len, buffer)):
        yield flush(max_carryover=0)
