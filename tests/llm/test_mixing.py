"""Test that temperature mixing respects the target entropy, epoch limit and token budget."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staymart.llm.mixing import choose_exponent, draw_mixture, mix_sources
from tests.llm.corpora import (
    WORD_PATTERN,
    create_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)
from tests.support import collect_sorted_rows

SOURCE_COUNTS_BY_SIZE = {1_000_000: 1, 50_000: 3, 1000: 1}
TOTAL_TOKENS = sum(size * count for size, count in SOURCE_COUNTS_BY_SIZE.items())
MAX_DOC_TOKENS = 20
MIX_COLUMNS = (
    "doc_id",
    "source",
    "n_tokens",
    "source_weight",
    "epoch",
    "mix_block",
    "mix_order",
)


def create_corpus_df(spark, rows):
    return create_documents_df(spark, rows, "doc_id bigint, text string, source string")


def compute_normalized_entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def compute_source_weights(exponent):
    raw_weights = np.array(
        [
            size**exponent
            for size, count in SOURCE_COUNTS_BY_SIZE.items()
            for _ in range(count)
        ]
    )
    return raw_weights / raw_weights.sum()


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(6)
    sources = rng.choices(["web", "books", "", None], [80, 12, 4, 4], k=4000)
    return [
        (doc_id, "word " * rng.randrange(MAX_DOC_TOKENS), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixture(spark, skewed):
    return mix_sources(
        create_corpus_df(spark, skewed), 0.9, budget=36_000, block_tokens=4000
    ).select(*MIX_COLUMNS)


def test_bisection_stops_at_target_entropy_or_epoch_limit():
    assert compute_normalized_entropy(
        compute_source_weights(
            choose_exponent(SOURCE_COUNTS_BY_SIZE, 0.8, 1000, TOTAL_TOKENS)
        )
    ) == pytest.approx(0.8)
    assert compute_source_weights(
        choose_exponent(SOURCE_COUNTS_BY_SIZE, 0.8, 4, TOTAL_TOKENS)
    )[-1] * TOTAL_TOKENS / 1000 == pytest.approx(4)
    assert (
        choose_exponent(SOURCE_COUNTS_BY_SIZE, 0.1, 4, TOTAL_TOKENS)
        == choose_exponent({70: 1}, 0.98, 4, 70)
        == 1
    )
    assert choose_exponent(
        SOURCE_COUNTS_BY_SIZE, 1, 1000, TOTAL_TOKENS
    ) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SOURCE_COUNTS_BY_SIZE, 0.8, 4, 5 * TOTAL_TOKENS)


def test_each_source_meets_token_budget_and_is_sampled_evenly(mixture, skewed):
    mixture_pdf = mixture.fillna("missing").toPandas()
    assert compute_normalized_entropy(
        mixture_pdf.groupby("source")["source_weight"].first()
    ) == pytest.approx(0.9)
    assert mixture_pdf["epoch"].max() >= 2 and mixture_pdf["source"].nunique() == 4
    for source, source_pdf in mixture_pdf.groupby("source"):
        assert source_pdf["n_tokens"].sum() == pytest.approx(
            36_000 * source_pdf["source_weight"].iloc[0], abs=MAX_DOC_TOKENS / 2 + 1
        )
        ids = [
            doc_id
            for doc_id, _, name in skewed
            if ("missing" if name is None else name) == source
        ]
        assert (
            np.ptp(source_pdf["doc_id"].value_counts().reindex(ids, fill_value=0)) <= 1
        )
    assert all(
        sorted(epochs) == list(range(len(epochs)))
        for _, epochs in mixture_pdf.groupby("doc_id")["epoch"]
    )


def test_each_block_matches_source_weights(mixture):
    blocks = collect_sorted_rows(
        mixture.groupBy("mix_block", "source", "source_weight").sum("n_tokens")
    )
    assert [block for block, *_ in blocks] == [
        block for block in range(9) for _ in range(4)
    ]
    assert all(
        tokens == pytest.approx(4000 * weight, abs=MAX_DOC_TOKENS + 1)
        for *_, weight, tokens in blocks
    )


def test_sampling_depends_on_seed_but_not_partitioning(
    shuffling_spark, skewed, mixture
):
    def sample_mixture(seed):
        input_df = create_corpus_df(shuffling_spark, skewed[::-1]).repartition(5)
        return collect_sorted_rows(
            mix_sources(input_df, 0.9, budget=36_000, block_tokens=4000, seed=seed),
            *MIX_COLUMNS,
        )

    assert sample_mixture(0) == collect_sorted_rows(mixture)
    assert {row[0] for row in sample_mixture(1)} != {
        row[0] for row in collect_sorted_rows(mixture)
    }


def test_samples_each_edge_case_row_once_when_target_entropy_is_already_met(spark):
    rows = [
        (doc_id, text, [None, "a"][i % 2])
        for i, (doc_id, text) in enumerate(generate_edge_case_rows())
    ]
    input_df = create_corpus_df(spark, rows)
    expected = sort_nulls_first(
        (doc_id, len(WORD_PATTERN.findall(text or "")) + 1, 0)
        for doc_id, text, _ in rows
    )
    assert (
        collect_sorted_rows(
            mix_sources(input_df, target_entropy=0), "doc_id", "n_tokens", "epoch"
        )
        == expected
    )
    with_epoch_df = input_df.withColumn("epoch", lit("own"))
    assert collect_sorted_rows(
        draw_mixture(with_epoch_df, target_entropy=0)
    ) == collect_sorted_rows(with_epoch_df)


def test_duplicate_rows_are_spread_across_blocks(spark):
    rows = [(0 if i % 3 == 0 else i, "word", "web") for i in range(900)]
    duplicates_df = mix_sources(create_corpus_df(spark, rows), block_tokens=180).where(
        "doc_id = 0"
    )
    blocks, orders = zip(*collect_sorted_rows(duplicates_df, "mix_block", "mix_order"))
    assert len(set(orders)) == 300 and set(blocks) == set(range(10))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(mix_sources(create_corpus_df(spark, []))) == []
