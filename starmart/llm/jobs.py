"""Jobs that run each operator on a full table in a data directory and return compact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from starmart.llm import (
    conversations,
    decontamination,
    fertility,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    sharding,
    url_filter,
)
from starmart.llm.tables import join_by_id, deduplicate_by_id, read_table, stored
from starmart.llm.vocabularies import Vocabulary
from starmart.sources.literal import create_local_dataframe
from starmart.workspace import resolve_table_dir

SHARDS = 24

TRAINING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Every token of a plain document contributes to the loss, so `loss_tokens` is the sequence length.
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=4096, segments=32, loss_tokens=3584)

FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Crawl policy rules as (host, path, verdict). URLs that match no rule are allowed.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each segment."""
    vocabulary = Vocabulary.load(TRAINING_VOCABULARY, tokenizer_dir)
    return pack_documents(
        read_table(spark, sf_dir, "documents"), vocabulary, with_ids=False
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = True
) -> DataFrame:
    """Pack documents within `SEQUENCE_LIMITS`, with a checksum of each segment's token ids."""
    token_id_cols = ["ids"] if with_ids else []
    examples = packing.build_document_examples(docs, vocabulary, EOS_TOKEN_ID)
    segments = packing.split_examples(examples, SEQUENCE_LIMITS).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "loss_tokens",
        *token_id_cols,
    )
    return packing.assign_sequences(segments, SEQUENCE_LIMITS).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *token_id_cols,
    )


def packed_conversations(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all conversations into padded sequences, with loss on assistant tokens only."""
    vocabulary = Vocabulary.load(TRAINING_VOCABULARY, tokenizer_dir)
    limits = INSTRUCTION_LIMITS
    turns = read_table(spark, sf_dir, "conversations")
    segments = conversations.split_conversations(
        turns, vocabulary, EOS_TOKEN_ID, limits
    )
    return packing.build_padded_sequences(
        packing.assign_sequences(segments, limits), limits, EOS_TOKEN_ID
    )


def document_quality(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Check every document against the base rules and the fertility bands for its language."""
    vocabularies = [
        Vocabulary.load(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    metrics_df = fertility.compute_metrics(
        read_table(spark, sf_dir, "documents"), vocabularies
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return fertility.apply_quality_rules(
        metrics_df, fertility.fit_bands(metrics_df)
    ).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        *fertility.METRIC_BANDS,
        "out_of_band",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a wrapper for each host and use it to extract the main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    texts = html_extraction.extract_page_texts(
        pages, html_extraction.infer_wrappers(pages)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and run it on all of them."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    prediction = language_id.identify_language(
        col("text"), language_id.train(docs.filter(~is_held_out))
    )
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively group documents with at least 80% Jaccard similarity on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page URL using the longest matching crawl policy rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contaminated_spans(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document, and hash each document's remaining text."""
    docs = deduplicate_by_id(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    deduplicated_text = line_dedup.filter_lines_by_bitmap(col("text"), col("keep"))
    return join_by_id(docs, line_dedup.keep_bitmaps(docs), "inner").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size; `slot` is the position in the shard.

    The virtual slot is derived from the document id, or from its text if the id is null. Rerunning
    with the same `output_dir` updates the persisted slot map instead of rebuilding it.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    keyed_df = stored(doc_sizes, "document_sizes").withColumn(
        "key", coalesce("doc_id", "text_crc32")
    )
    slot_loads = sharding.compute_slot_loads(keyed_df, "key", "size")
    slot_map = sharding.SlotMap(spark, resolve_table_dir(spark, "slot_map", output_dir))
    return sharding.place(
        keyed_df, "key", slot_loads, slot_map.rebalance(slot_loads, SHARDS)
    ).select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
