"""Entry points that each run one operator, with production settings, on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from staymart.llm import production
from staymart.llm.chat import format_conversations
from staymart.llm.corpus import select_id_and_text, text_or_empty
from staymart.llm.exact_dedup import find_exact_duplicates
from staymart.llm.html_extraction import extract_main_text
from staymart.llm.mixing import mix_sources
from staymart.llm.packing import pack_pieces
from staymart.llm.production import read_table
from staymart.llm.quality_classifier import (
    KEEP_THRESHOLD,
    score_quality,
    train_quality_model,
)
from staymart.llm.quality_rules import apply_quality_rules
from staymart.llm.sharding import assign_shards, content_key, document_size
from staymart.llm.simhash import find_near_duplicates
from staymart.llm.suffix_dedup import remove_repeated_passages
from staymart.llm.tokens import tokenize_into_pieces, tokenizer_file
from staymart.operators.sizes import repartition_if_small


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate component."""
    documents = read_table(spark, data_dir, "documents")
    components = find_near_duplicates(
        documents, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their turn spans, dropping duplicates and prefixes of other conversations."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return removal counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), production.MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture in which no source dominates, returning one row per document draw."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"),
        production.TARGET_ENTROPY,
        production.MAX_EPOCHS,
    )
    return mixed.select(
        "doc_id",
        "source",
        "n_tokens",
        "source_weight",
        "epoch",
        "mix_block",
        "mix_order",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether to keep it, by a weighted vote of the rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, production.training_labels(spark, data_dir))
    return score_quality(select_id_and_text(documents), model).select(
        "doc_id",
        production.is_held_out().alias("held_out"),
        "score",
        (col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized document pieces into training sequences, replacing their token ids with a checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_file(production.TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, tokenizer, production.SEQUENCE_TOKENS, production.END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        production.SEQUENCE_TOKENS,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def histogram_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts adjacent."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        content_key().alias("key"),
    )
    sharded = assign_shards(metadata, production.SHARDS, col("key"), col("size"))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_if_small(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))
