"""Synthetic test texts and helpers for checking results against reference SQL."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.definitions import load_query
from starmart.llm.jobs import TRAINING_VOCABULARY
from starmart.llm.vocabularies import Vocabulary
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id long, text string"

# Nulls, empty and blank strings, whitespace variants, and Unicode case-mapping edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE École école İstanbul ß K",
    "no break space \x00 nul \x01 \x1c\x85",
    "é ́mark 😀😀 漢字かな",
    "it's 3.14, isn't it? <|endoftext|> ###",
]

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "bb": "ou eau le que ré è ier ment aux ç on vi pa elle tre ai oi".split(),
    "cc": "sch ung ein keit ß ä ö ü ver ge be lich pf tz zu au ie".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate a random text of `n_words` words in the synthetic language `lang`."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def encode_texts(texts: Iterable[str | None]) -> list[np.ndarray]:
    """Encode each full text directly with the training tokenizer and append EOS token ID 2."""
    tokenizer = Tokenizer.from_buffer(Vocabulary.load(TRAINING_VOCABULARY).content)
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def assert_matches_definition(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the leading columns of a job's result match its SQL definition run in DuckDB."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "benchmark"):
            connection.sql(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
        expected = connection.sql(load_query(query_name))
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(result_df.select(*expected.columns), expected.fetchall())
