"""Test the quality classifier on held-out rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from staymart.llm import production, queries
from staymart.llm.network import fit_calibrated, fit_temperature
from staymart.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from staymart.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_documents
from tests.llm.corpora import (
    create_documents_df,
    generate_labelled_texts,
    generate_edge_case_rows,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_TEXTS = generate_labelled_texts(seed=11, count=400)
ROWS = [(doc_id, text) for doc_id, (text, _) in enumerate(LABELLED_TEXTS)]
LABELS = [(doc_id, is_good) for doc_id, (_, is_good) in enumerate(LABELLED_TEXTS)]
TRAIN_SIZE = 300


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        create_documents_df(spark, ROWS + generate_edge_case_rows()),
        create_labels_df(spark, LABELS[:TRAIN_SIZE]),
        250,
    )


def test_words_in_same_context_have_similar_vectors(spark):
    words_by_template = {
        "the {} sleeps": ("cat", "dog"),
        "add {} litres": ("two", "six"),
    }
    texts = [
        template.format(word)
        for template, words in words_by_template.items()
        for word in words
    ]
    vectors = learn_word_vectors(create_documents_df(spark, enumerate(texts)))
    cat, dog, two, six = pool_documents(
        pa.array(["cat", "dog", "two", "six"]), vectors
    )[:, :DIMENSIONS]
    assert min(cat @ dog, two @ six) > 0.5 + max(cat @ two, dog @ six)


def test_network_learns_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.choice([-1.0, 1.0], (6000, 2)) + rng.normal(0, 0.1, (6000, 2))
    true_labels = (features.prod(axis=1) > 0).astype(int)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    scores = fit_calibrated(features[:4000], noisy_labels[:4000]).probabilities(
        features[4000:]
    )
    assert ((scores > 0.5) == true_labels[4000:]).all()
    assert scores[true_labels[4000:] == 1].mean() == pytest.approx(0.9, abs=0.03)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_drops_held_out_low_quality_rows_and_preserves_schema(spark, model):
    held_out_df = create_documents_df(spark, ROWS[TRAIN_SIZE:]).withColumn(
        "score", lit("own")
    )
    filtered_df = drop_low_quality(held_out_df, model)
    assert filtered_df.dtypes == held_out_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, is_good in LABELS[TRAIN_SIZE:] if is_good
    ]


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = collect_sorted_rows(
        score_quality(create_documents_df(spark, generate_edge_case_rows()), model),
        "text",
        "score",
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(generate_edge_case_rows()) and all(
        0 <= score == scores[text] <= 1 for text, score in scored_rows
    )
    assert (
        scores[None] == scores[""] and scores[max(filter(None, scores), key=len)] > 0.7
    )


def test_partitioning_and_unusable_labels_do_not_affect_scores(shuffling_spark, model):
    unusable_labels = [
        (None, 0),
        (350, None),
        (351, 7),
        (352, 0),
        (352, 1),
        (10**6, 0),
        *LABELS[:20],
    ]
    shuffled_rows = random.Random(1).sample(
        ROWS + generate_edge_case_rows(), len(ROWS + generate_edge_case_rows())
    )
    input_df = create_documents_df(shuffling_spark, shuffled_rows).repartition(3)
    retrained_model = train_quality_model(
        input_df,
        create_labels_df(shuffling_spark, unusable_labels + LABELS[:TRAIN_SIZE]),
        250,
    )
    assert collect_sorted_rows(
        score_quality(input_df, retrained_model), "score"
    ) == collect_sorted_rows(score_quality(input_df.coalesce(1), model), "score")


@pytest.mark.parametrize(("taught", "score"), [([], 1), ([(1, 1)], 1), ([(0, 0)], 0)])
def test_empty_or_single_class_labels_produce_constant_score(spark, taught, score):
    input_df = create_documents_df(spark, ROWS[:3])
    assert (
        collect_sorted_rows(
            score_quality(
                input_df, train_quality_model(input_df, create_labels_df(spark, taught))
            ),
            "score",
        )
        == [(score,)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        collect_sorted_rows(
            score_quality(
                empty_df, train_quality_model(empty_df, create_labels_df(spark, LABELS))
            )
        )
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, supplied_dir):
    held_out_df = queries.quality_classifier(spark, supplied_dir).where("held_out")
    assert held_out_df.join(
        production.training_labels(spark, supplied_dir), "doc_id"
    ).isEmpty()
    labelled_pdf = held_out_df.join(
        production.read_table(spark, supplied_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labelled_pdf["predicted"] == labelled_pdf["quality"]).groupby(
        labelled_pdf["quality"]
    ).mean().min() >= 0.9
