"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `docs` has at least `doc_id` and `text`. The first
stage also requires `lang`. All but the last return the retained documents with the input columns.

The stages from line dedup through decontamination drop rows with a null id and deduplicate by id.
Empty input yields empty output, and extra columns are passed through regardless of their names.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starmart.llm import decontamination, jaccard_join, jobs, language_id, line_dedup
from starmart.llm.tables import (
    join_by_id,
    deduplicate_by_id,
    read_table,
    stored,
    get_or_materialize,
    get_input_version,
)
from starmart.llm.vocabularies import Vocabulary
from starmart.operators.joins import broadcast_if_small
from starmart.workspace import new_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those in no known language.

    Texts that are null or have no letters are also dropped. If there is no labelled text, only
    those are dropped.
    """
    return docs.filter(
        ~language_id.identify_language(col("text"), language_id.train(docs))["rejected"]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`, if present.

    Documents reduced to only blank lines are dropped. Null and empty texts are left unchanged.
    """
    docs = deduplicate_by_id(docs)
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.keep_bitmaps(docs), keep_emptied=False
    )
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Texts with no words are all kept."""
    docs = deduplicate_by_id(docs)
    groups = jaccard_join.find_near_duplicate_groups(docs)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return join_by_id(docs, duplicate_ids, "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark phrases cover at least 5% of the words.

    All other documents, including those with no words, are left unchanged.
    """
    docs = deduplicate_by_id(docs)
    spans = decontamination.find_contaminated_spans(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = stored(
        spans.filter(decontamination.is_contaminated()).select("doc_id"), "contaminated"
    )
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences. A null or empty text yields only an end token."""
    return jobs.pack_documents(docs, Vocabulary.load(jobs.TRAINING_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each in shared scratch space.

    If `output_dir` is set, results are persisted there instead and an interrupted run resumes after
    its last completed stage. All stages rerun if the documents or the benchmark have changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    if output_dir:
        checkpoint_dir = (
            f"{output_dir}/{get_input_version(spark, sf_dir, 'documents', 'benchmark')}"
        )
    else:
        checkpoint_dir = new_scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = get_or_materialize(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
