"""Tests that sequence packing preserves all tokens, respects all three limits and needs little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from starmart.llm import jobs
from starmart.llm.packing import (
    SequenceLimits,
    build_dialogue_examples,
    build_document_examples,
    pack_bins_by_dot_product,
    pack_examples,
    build_padded_sequences,
)
from starmart.llm.tables import read_table
from starmart.llm.vocabularies import Vocabulary
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, encode_texts
from tests.support import collect_sorted_rows

EXAMPLES_SCHEMA = "example_id long, ids binary, loss_mask binary"


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def test_dot_product_packing_pairs_complementary_items():
    demands = np.array([[5, 5, 5, 5], [1, 1, 1, 1], [4, 3, 2, 1]])
    assert pack_bins_by_dot_product(demands, np.array([10, 4, 5])) == [[0, 3], [1, 2]]


def test_instruction_data_round_trips_within_all_limits(table):
    rng = np.random.default_rng(3)
    limits = SequenceLimits(tokens=128, segments=6, loss_tokens=60)
    examples = {}
    for example_id in range(600):
        size = int(rng.lognormal(3, 0.9)) + 1
        mask = np.arange(size) >= rng.integers(size + 1)
        examples[example_id] = (
            rng.integers(2**32, size=size).astype("<u4").tobytes(),
            mask.tobytes(),
        )
    examples_df = table(
        EXAMPLES_SCHEMA,
        [(key, *value) for key, value in examples.items()] + [(-1, None, None)],
    )
    packed_df = pack_examples(examples_df, limits, pool_pieces=200)
    pieces = packed_df.collect()

    reconstructed = defaultdict(lambda: (b"", b""))
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids, mask = reconstructed[piece.example_id]
        assert (piece.start, piece.loss_tokens) == (len(mask), sum(piece.loss_mask))
        reconstructed[piece.example_id] = ids + piece.ids, mask + piece.loss_mask
    assert reconstructed == examples
    usage = np.array(
        [
            np.sum([(p.length, 1, p.loss_tokens) for p in sequence], axis=0)
            for sequence in group_by_sequence(pieces)
        ]
    )
    assert (usage <= (128, 6, 60)).all()
    assert len(usage) <= 1.15 * (usage.sum(axis=0) / (128, 6, 60)).max()
    assert collect_sorted_rows(
        pack_examples(examples_df.repartition(5), limits, pool_pieces=200)
    ) == collect_sorted_rows(packed_df)


def test_packs_edge_case_long_and_duplicate_documents(table):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 9000)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs_df = table(
        f"{DOCS_SCHEMA}, ids string, start int", [(*row, "clash", 1) for row in rows]
    )
    vocabulary = Vocabulary.load(jobs.TRAINING_VOCABULARY)
    expected = [
        (doc_id, start, ids[start : start + 4096].tobytes())
        for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows))
        for start in range(0, len(ids), 4096)
    ]
    pieces = (
        jobs.pack_documents(docs_df, vocabulary)
        .select("doc_id", "start", "ids")
        .collect()
    )
    assert sorted(map(tuple, pieces), key=str) == sorted(expected, key=str)
    assert (
        pack_examples(
            build_document_examples(table(DOCS_SCHEMA, []), vocabulary, 2),
            SequenceLimits(8, 2, 8),
        ).collect()
        == []
    )


def test_loss_mask_covers_only_trained_role(table):
    # The chat turns are synthetic test data.
    turns = [("user", "two words"), ("assistant", "yes"), (None, None), None]
    dialogues_df = table(
        "example_id long, turns array<struct<role: string, text: string>>",
        [(1, turns), (2, None)],
    )
    examples_df = build_dialogue_examples(
        dialogues_df, Vocabulary.load(jobs.TRAINING_VOCABULARY), 2
    )
    ids = np.concatenate(encode_texts(["two words", "yes", "", ""])).tobytes()
    assert collect_sorted_rows(examples_df) == [
        (1, ids, bytes([0, 0, 0, 1, 1, 0, 0])),
        (2, b"", b""),
    ]


def test_pieces_are_concatenated_in_order_and_padded(table):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    pieces_df = table(
        "sequence_id long, offset long, length long, ids binary, loss_mask binary",
        [
            (0, 2, 1, serialize_ids(7), None),
            (0, 0, 2, serialize_ids(255, 0), b"\0\1"),
            (1, 0, 4, serialize_ids(1, 2, 3, 4), None),
        ],
    )
    assert collect_sorted_rows(
        build_padded_sequences(pieces_df, SequenceLimits(4, 2, 4), pad_id=300)
    ) == [
        (0, serialize_ids(255, 0, 7, 300), b"\0\1\1\0", [2, 3]),
        (1, serialize_ids(1, 2, 3, 4), b"\1\1\1\1", [4]),
    ]
    unmasked_df = build_padded_sequences(
        pieces_df.drop("loss_mask"), SequenceLimits(4, 2, 4), pad_id=300
    )
    assert collect_sorted_rows(unmasked_df.select("loss_mask")) == [
        (b"\1\1\1\0",),
        (b"\1\1\1\1",),
    ]


def test_job_checksums_every_piece_and_limits_padding(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    token_ids_by_doc = dict(
        zip([doc.doc_id for doc in docs], encode_texts(doc.text for doc in docs))
    )
    pieces = jobs.packed_documents(spark, small_dir).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces)
    ]
    assert max(lengths) <= 4096 and sum(lengths) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert len(lengths) <= sum(lengths) // 4096 + 2
