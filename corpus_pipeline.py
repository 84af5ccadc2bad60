"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema. See the operators' docstrings for how nulls, empty or very long texts, and duplicate rows
are handled. Extra columns are passed through until packing, and an empty corpus produces no sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from staymart.llm import production
from staymart.llm.exact_dedup import drop_exact_duplicates
from staymart.llm.mixing import draw_mixture
from staymart.llm.packing import pack_documents
from staymart.llm.quality_classifier import drop_low_quality, train_quality_model
from staymart.llm.simhash import drop_near_duplicates
from staymart.llm.tokens import tokenizer_file
from staymart.session import create_session
from staymart.sources.scratch import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-quality documents."""
    return drop_low_quality(
        docs, train_quality_model(docs, production.training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace and keeping the first document."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash distance, keeping the first document in each cluster."""
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return draw_mixture(docs, production.TARGET_ENTROPY, production.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents and return their chunks with IDs and positions in the packed sequences."""
    tokenizer = tokenizer_file(production.TOKENIZER)
    return pack_documents(
        docs, tokenizer, production.SEQUENCE_TOKENS, production.END_OF_DOCUMENT
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("temperature_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = production.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to store the packed pieces")
    options = parser.parse_args()
    run(create_session(), options.data_dir).write.parquet(options.output)
