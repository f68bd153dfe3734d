"""Tests that splitting per-turn rows matches splitting whole conversations, on synthetic chats."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import conversations, jobs
from starmart.llm.conversations import split_conversations
from starmart.llm.packing import SequenceLimits, split_examples, build_dialogue_examples
from starmart.llm.tables import read_table
from starmart.llm.vocabularies import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, encode_texts
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
DIALOGUES_SCHEMA = "example_id long, turns array<struct<role: string, text: string>>"
LIMITS = SequenceLimits(tokens=64, segments=4, loss_tokens=24)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(jobs.TRAINING_VOCABULARY)


def test_splitting_turn_rows_matches_splitting_whole_conversations(
    table, vocabulary, monkeypatch
):
    monkeypatch.setattr(conversations, "TURNS_PER_BLOCK", 16)
    rng = random.Random(1)
    roles = ["user", "assistant", None]
    dialogues = {
        conv_id: [
            (rng.choice(roles), generate_text(rng, rng.randrange(15)))
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([300, *rng.choices(range(1, 6), k=40)])
    }
    dialogues[None] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS, generate_text(rng, 2000)]
    ]
    rows = [
        (conv_id, i, *turn, 0)
        for conv_id, turns in dialogues.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    actual_df = split_conversations(
        table(f"{TURNS_SCHEMA}, ids int", rows), vocabulary, 2, LIMITS
    )
    expected_df = split_examples(
        build_dialogue_examples(
            table(DIALOGUES_SCHEMA, dialogues.items()), vocabulary, 2
        ),
        LIMITS,
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_keeps_tied_and_duplicate_turns_in_deterministic_order(table, vocabulary):
    rows = [
        *[(1, 0, "assistant", "yes")] * 2,
        (1, 0, "user", "so"),
        (1, None, "assistant", "hi"),
    ]
    (chunk,) = split_conversations(
        table(TURNS_SCHEMA, rows), vocabulary, 2, LIMITS
    ).collect()
    assert (
        chunk.ids == np.concatenate(encode_texts(["hi", "so", "yes", "yes"])).tobytes()
    )
    assert chunk.loss_mask == bytes([1, 1, 0, 0, 1, 1, 1, 1])


def test_empty_input_returns_no_rows(table, vocabulary):
    assert (
        split_conversations(table(TURNS_SCHEMA, []), vocabulary, 2, LIMITS).collect()
        == []
    )


def test_job_packs_all_tokens_within_sequence_limits(spark, medium_dir):
    turns = read_table(spark, medium_dir, "conversations").collect()
    lengths = np.array(list(map(len, encode_texts(turn.text for turn in turns))))
    assistant_lengths = lengths[[turn.role == "assistant" for turn in turns]]

    sequences = jobs.packed_conversations(spark, medium_dir).collect()
    token_counts = np.array([(s.segment_ends[-1], sum(s.loss_mask)) for s in sequences])
    assert token_counts.sum(axis=0).tolist() == [lengths.sum(), assistant_lengths.sum()]
    assert (token_counts <= (4096, 3584)).all() and token_counts[
        :, 0
    ].mean() > 0.9 * 4096
    assert all(len(s.ids) == 4 * 4096 and len(s.segment_ends) <= 32 for s in sequences)
