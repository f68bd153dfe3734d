"""Tests that character models are normalized and correctly classify or reject held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starmart.llm import jobs, language_id
from starmart.llm.kneser_ney import KneserNey, extract_ngrams
from starmart.llm.language_id import identify_language, train
from starmart.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, collect_by_id, generate_text

LABELLED_SCHEMA = "text string, lang string"


def packed(letters):
    return sum(ord(letter) << 16 * pos for pos, letter in enumerate(reversed(letters)))


@pytest.fixture(scope="module")
def labelled(table):
    rng = random.Random(8)
    rows = [
        (generate_text(rng, 80, lang), lang, 0) for lang in SYLLABLES for _ in range(60)
    ]
    return table(
        f"{LABELLED_SCHEMA}, calibrates int",
        [*rows, rows[0], (None, "aa", 0), ("qq", None, 0)],
    )


def test_ngrams_reset_at_word_boundaries():
    ngrams = extract_ngrams(pa.array(["Ab—É abcde"]))
    expected = ["a", "ab", "ab\0", "é", "é\0", "abc", "abcd", "bcde", "cde\0"]
    assert list(ngrams.distinct) == list(map(packed, expected))
    assert list(ngrams.totals(np.ones(9))) == [11]


def test_probabilities_sum_to_one_and_favour_high_continuation_counts():
    counts = {"aaax": 50, "bbby": 1, "cccy": 1, "dddy": 2, "aaay": 1}
    model = KneserNey(
        np.array(list(map(packed, counts)), np.uint64), np.array(list(counts.values()))
    )
    for context in ("aaa", "zaa", "zzz"):
        probs = np.exp2(
            -model.bits(np.arange(2**16, dtype=np.uint64) + packed(context + "\0"))
        )
        assert probs.sum() == pytest.approx(1)
        assert (probs[ord("x")] > probs[ord("y")]) == (context == "aaa")


@pytest.mark.parametrize("bound", [{}, {"max_ngrams": 3000}])
def test_classifies_unseen_texts_and_rejects_noise(labelled, bound):
    rng = random.Random(9)
    model = train(labelled, **bound)
    cases = [
        (generate_text(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in [8] * 30 + [50_000]
    ]
    predictions = model.predict(
        pa.array([text.upper() if "ß" not in text else text for text, _ in cases])
    )
    assert predictions.field("lang_pred").to_pylist() == [lang for _, lang in cases]
    assert not any(predictions.field("rejected").to_pylist())

    noise = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)),
        "привет мир " * 9,
    ]
    for row in model.predict(pa.array(noise)).to_pylist():
        assert row["rejected"] and row["lang_pred"] in SYLLABLES


def test_pruned_ngrams_back_off_to_unpruned_estimates(table):
    rng = random.Random(11)
    rare_words = ["".join(rng.choices("αβγδεζηθ語", k=6)) for _ in range(40)]
    texts_df = table(
        LABELLED_SCHEMA,
        [("abcd 語語語語 " * 50 + f"abc{word}", "aa") for word in rare_words],
    )
    unpruned, pruned = (
        train(texts_df, **options).models["aa"] for options in ({}, {"max_ngrams": 10})
    )

    def get_probs(model, context):
        return np.exp2(
            -model.bits(np.arange(2**16, dtype=np.uint64) + packed(context + "\0"))
        )

    for unseen_context in ("zzz", "zzα", "zbc", "z語語"):
        np.testing.assert_allclose(
            get_probs(pruned, unseen_context),
            get_probs(unpruned, unseen_context),
            rtol=1e-5,
        )
    for context, next_char in (("abc", "d"), ("語語語", "語")):
        actual = get_probs(pruned, context)
        expected = get_probs(unpruned, context)
        assert actual.sum() == pytest.approx(1)
        assert actual[ord(next_char)] == pytest.approx(
            expected[ord(next_char)], abs=0.005
        )
    assert get_probs(pruned, "abc")[ord("α")] != get_probs(unpruned, "abc")[ord("α")]


def test_trains_model_when_frequent_ngrams_occur_only_in_calibration_fold(table):
    frequent_df = table(
        LABELLED_SCHEMA, [("abcd " * size, "aa") for size in range(50, 90)]
    )
    rare_df = table(LABELLED_SCHEMA, [("xyz" + " " * size, "aa") for size in range(9)])
    is_calibration = pmod(xxhash64("text"), lit(language_id._FOLDS)) == 0
    model = train(
        frequent_df.filter(is_calibration).union(rare_df.filter(~is_calibration)),
        max_ngrams=5,
    )
    seen_entropy, unseen_entropy = (
        model.predict(pa.array(["xyz", "qrs"])).field("cross_entropy").to_pylist()
    )
    assert seen_entropy < unseen_entropy


def test_language_with_one_training_example_still_rejects_noise(table, labelled):
    rng = random.Random(10)
    words = "και το να της είναι από για που με την δεν στο".split()
    seen_text, unseen_text = (" ".join(rng.choices(words, k=60)) for _ in range(2))
    model = train(
        labelled.select("text", "lang").union(
            table(LABELLED_SCHEMA, [(seen_text, "rare")])
        )
    )
    predictions = model.predict(
        pa.array([seen_text, unseen_text, "привет мир " * 9])
    ).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("rare", False),
        ("rare", False),
        ("rare", True),
    ]


def test_handles_texts_without_letters_and_empty_models(table, labelled):
    texts_df = table(
        "text string", [(text,) for text in [*EDGE_CASE_TEXTS, "12 ́ !? 😀", "𐍈"]]
    )
    for model, languages in (
        (train(labelled), SYLLABLES),
        (train(table(LABELLED_SCHEMA, [])), ["und"]),
    ):
        for text, prediction in texts_df.select(
            "text", identify_language(col("text"), model)
        ).collect():
            if any(map(str.isalpha, text or "")):
                assert prediction.lang_pred in languages and 0 <= prediction.score <= 1
            else:
                assert prediction == ("und", 0.0, None, True)


def test_job_accuracy_on_held_out_documents(spark, medium_dir):
    docs = collect_by_id(read_table(spark, medium_dir, "documents"))
    predictions = collect_by_id(jobs.document_languages(spark, medium_dir))
    held_out_ids = [
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert predictions.keys() == docs.keys()
    assert sorted(
        doc_id for doc_id, row in predictions.items() if row.held_out
    ) == sorted(held_out_ids)
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == docs[doc_id].lang
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )
    assert np.mean([predictions[doc_id].rejected for doc_id in held_out_ids]) < 0.01
