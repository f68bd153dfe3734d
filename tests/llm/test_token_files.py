"""Tests that scanning token files for separators recovers the original document boundaries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from starmart.llm.token_files import count_tokens
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), ("<u4", 4096)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(0)
    files = {
        "many.bin": ([0, 0, 6, 6, 2000, *rng.integers(30, size=200)], 0),
        "open 100%.bin": ([3], 40),
        "no separator.bin": ([], 14),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, tail_length) in files.items():
        ids = []
        for doc_index, length in enumerate([*lengths, tail_length]):
            is_terminated = doc_index < len(lengths)
            expected += [(name, doc_index, len(ids), length, is_terminated)] * bool(
                is_terminated or length
            )
            # A misaligned read of these two token IDs would decode as the separator.
            ids += [*rng.choice([0x0200, 0x0100], length), *[2] * is_terminated]
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x02" * bool(tail_length)
        )

    counts_df = count_tokens(spark, str(tmp_path), 2, dtype, block_tokens)
    assert collect_sorted_rows(
        counts_df.withColumn("file", substring_index("file", "/", -1))
    ) == sorted(expected)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 2).collect() == []
