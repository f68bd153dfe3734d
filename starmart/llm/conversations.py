"""Splitting of instruction data, stored one turn per row, for `packing.assign_sequences`.

Conversations can have any number of turns, so they are never collected whole. A running sum gives
each turn's token offset, and turns are only aggregated per piece, which fits in one sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    substring,
)

from starmart.llm.packing import (
    SequenceLimits,
    concat_ordered,
    piece_length,
    uniform_mask,
    with_token_ids,
)
from starmart.llm.tables import stored
from starmart.llm.vocabularies import Vocabulary
from starmart.operators.joins import salted_lookup_join
from starmart.operators.sequences import running_sum, with_preceding_aggregates

TURNS_PER_BLOCK = 4096


def split_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    end_token_id: int,
    limits: SequenceLimits,
    trained_role: str = "assistant",
) -> DataFrame:
    """Split `turns(conv_id, turn, role, text)` into pieces that each fit in a sequence.

    Equivalent to running `packing.split_examples` on whole conversations. Every turn ends with
    `end_token_id`, and only turns from `trained_role` contribute to the loss.

    Null text is treated as empty, null roles are masked from the loss, and rows with a null
    `conv_id` form one conversation. Null turn numbers sort first. Ties on turn number put masked
    turns first, then sort by token ids, and duplicate rows are kept. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = turns.select(
        col("conv_id").cast("long").alias("example_id"),
        col("turn").cast("long"),
        col("role").eqNullSafe(trained_role).alias("trained"),
        "text",
    )
    length = expr("length(ids) div 4")
    tokenized = stored(
        with_token_ids(texts, vocabulary, end_token_id).withColumn("length", length),
        "turns",
    )
    totals = tokenized.groupBy("example_id").agg(
        F.sum("length").alias("example_tokens"),
        piece_length(F.sum(col("length") * col("trained").cast("int")), limits).alias(
            "step"
        ),
    )
    turns_with_offsets = with_preceding_aggregates(
        salted_lookup_join(tokenized, stored(totals, "conversations"), ["example_id"]),
        ["example_id"],
        expr(f"turn div {TURNS_PER_BLOCK}"),
        ["turn", "trained", "ids"],
        first=running_sum(col("length")),
    )
    turn_slices = _split_turns_by_piece(turns_with_offsets.fillna({"first": 0}))
    return turn_slices.groupBy("example_id", "start").agg(
        F.sum("length").alias("length"),
        F.max("example_tokens").alias("example_tokens"),
        F.sum("loss_tokens").alias("loss_tokens"),
        concat_ordered("ids", "first").alias("ids"),
        concat_ordered("loss_mask", "first").alias("loss_mask"),
    )


def _split_turns_by_piece(turns: DataFrame) -> DataFrame:
    """Split each turn (starting at token offset `first`) at piece boundaries every `step` tokens."""
    turn_start = col("first")
    step = col("step")
    piece_start = col("start")
    turn_end = turn_start + col("length")
    slice_offset = greatest(piece_start - turn_start, lit(0)).cast("int")
    length = least(piece_start + step, turn_end) - turn_start - slice_offset
    piece_starts = sequence(turn_start - turn_start % step, turn_end - 1, step)
    return turns.withColumn("start", explode(piece_starts)).withColumns(
        {
            "length": length,
            "loss_tokens": length * col("trained").cast("int"),
            "ids": substring("ids", 4 * slice_offset + 1, 4 * length.cast("int")),
            "loss_mask": uniform_mask(col("trained"), length),
        }
    )
