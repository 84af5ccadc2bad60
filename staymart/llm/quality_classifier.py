"""Score document quality with a small calibrated network over pooled random-indexing word vectors.

The word vectors are learned from all documents without labels. Only the network is fitted on a sample. A document's
text is its only input to the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from staymart.llm.arrays import pack, split_text_batches, unpack
from staymart.llm.corpus import select_id_and_text, text_or_empty
from staymart.llm.network import Network, fit_calibrated
from staymart.llm.word_vectors import (
    POOLED_DIMENSIONS,
    learn_word_vectors,
    pool_documents,
)
from staymart.shipping import ship_library

# The network is fitted in one process, on at most this many labelled documents of 768 bytes each.
MAX_TRAINING_ROWS = 20_000

KEEP_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and network needed for scoring. Picklable, with a fixed size of about 9 MB."""

    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model from documents and ``doc_id, quality`` labels, where 1 is good and 0 is bad.

    At most ``max_training_rows`` labelled documents are used, chosen by lowest id hash. Labels are ignored if they are
    null, are not 0 or 1, have no matching document, or conflict. Each id counts once, even if duplicated in either
    table. With no negative examples every score is 1; with only negative examples every score is 0.
    """
    vectors = learn_word_vectors(documents)
    valid_labels = (
        labels.select(col("doc_id").cast("bigint"), col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = (
        valid_labels.select("doc_id", "label")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_training_rows)
    )
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pooled = pool_documents(batch["text"], broadcast_vectors.value)
            features = pack(
                pooled.ravel(), np.arange(len(batch) + 1) * POOLED_DIMENSIONS
            )
            yield batch.select(["doc_id", "label"]).append_column("features", features)

    examples = (
        select_id_and_text(documents)
        .join(broadcast(sample), "doc_id")
        .mapInArrow(extract_features, "doc_id bigint, label int, features binary")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    broadcast_vectors.unpersist()
    features = unpack(examples["features"], np.float32)[0].reshape(
        -1, POOLED_DIMENSIONS
    )
    return QualityModel(
        vectors, fit_calibrated(features, examples["label"].to_numpy(), seed)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a document is good. No shuffle is required.

    Null, empty and whitespace-only texts are all scored as having no words. Texts are never truncated, every row is
    scored regardless of its other columns, and empty input gives empty output.
    """
    return documents.withColumn("score", _build_score_column(documents, model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, preserving the input schema."""
    return documents.filter(_build_score_column(documents, model) >= threshold)


def _build_score_column(documents: DataFrame, model: QualityModel) -> Column:
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        vectors = broadcast_model.value.word_vectors
        network = broadcast_model.value.network
        batches = split_text_batches([pa.record_batch({"text": texts})])
        scores = [
            network.probabilities(pool_documents(batch["text"], vectors))
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return quality_score(text_or_empty())
