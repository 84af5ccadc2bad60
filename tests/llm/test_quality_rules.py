"""Test text metrics against Python and SQL references, and the vote model against ground truth."""

import random
import re
from collections import Counter

import pytest

from staymart.llm import plain_sql, queries
from staymart.llm.production import read_table
from staymart.llm.quality_rules import BAD, fit_vote_model, apply_quality_rules
from tests.llm.corpora import (
    WORD_PATTERN,
    create_documents_df,
    generate_labelled_texts,
    sort_nulls_first,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(7), [
        "a ",
        "b ",
        "A",
        "ab ",
        "<#>",
        "\n",
        "\t",
        "\r\n",
        "a\n",
        "\N{GRINNING FACE}",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    rows += [
        *generate_edge_case_rows(),
        (300, "a a a"),
        (301, "a a a a"),
        (302, "ab c d a bc d"),
    ]
    scored_df = apply_quality_rules(create_documents_df(spark, rows))
    assert collect_sorted_rows(scored_df, *METRIC_COLUMNS) == sort_nulls_first(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert scored_df.filter(
        "base_failed AND kept OR NOT quality BETWEEN 0 AND 1 OR kept IS NULL"
    ).isEmpty()


def test_vote_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = random.Random(8)
    accuracies = (0.97, 0.9, 0.7, 0.6, 0.6, 0.5)
    true_labels = rng.choices([1, -1], [3, 1], k=30_000)
    vote_weights = [(accuracy, 1 - accuracy, 0.3) for accuracy in accuracies]
    vote_matrix = [
        tuple(rng.choices([label, -label, 0], weights)[0] for weights in vote_weights)
        for label in true_labels
    ]
    model = fit_vote_model(Counter(vote_matrix), len(accuracies))
    assert model.good_share == pytest.approx(0.75, abs=0.03)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        accuracies * 2, abs=0.05
    )
    num_correct = sum(
        (model.posterior(votes) >= 0.5) == (label == 1)
        for votes, label in zip(vote_matrix, true_labels)
    )
    assert num_correct > 1.05 * sum(
        (sum(votes) >= 0) == (label == 1)
        for votes, label in zip(vote_matrix, true_labels)
    )


def test_rejects_low_quality_documents_but_tolerates_one_bad_vote(spark):
    texts = generate_labelled_texts(seed=9, count=300)
    unpunctuated = re.sub(
        r"\.$", "", generate_prose(random.Random(9), 200), flags=re.MULTILINE
    )
    scored_df = apply_quality_rules(
        create_documents_df(
            spark, enumerate([*(text for text, _ in texts), unpunctuated])
        )
    )
    *other_rows, (_, kept, votes) = collect_sorted_rows(
        scored_df, "doc_id", "kept", "votes"
    )
    assert [is_kept for _, is_kept, _ in other_rows] == [
        is_good for _, is_good in texts
    ]
    assert kept and votes.count(BAD) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_texts = [
        text for text, is_good in generate_labelled_texts(seed=10, count=300) if is_good
    ]
    assert collect_sorted_rows(
        apply_quality_rules(create_documents_df(spark, enumerate(clean_texts))), "kept"
    ) == [(True,)] * len(clean_texts)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(apply_quality_rules(create_documents_df(spark, []))) == []
    )


def test_query_matches_reference_sql_and_labels(spark, supplied_dir):
    scored_df = queries.quality_rules(spark, supplied_dir)
    assert_same_table(
        scored_df.select(*METRIC_COLUMNS).toArrow(),
        run_sql(supplied_dir, plain_sql.TEXT_MEASURES),
    )
    labelled_df = (
        scored_df.filter("NOT base_failed")
        .drop("quality")
        .join(read_table(spark, supplied_dir, "labels"), "doc_id")
    )
    assert (
        labelled_df.filter("kept = (quality = 1)").count()
        >= 0.98 * labelled_df.count()
        > 0
    )
