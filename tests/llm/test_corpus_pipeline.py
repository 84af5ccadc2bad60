"""Test that each corpus pipeline stage processes the previous stage's output and that the query plans scale."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from staymart.llm import queries
from staymart.sources.scratch import materialise
from tests.llm.corpora import (
    create_documents_df,
    generate_labelled_texts,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support import create_df, capture_query_plans, collect_sorted_rows


def write_data_dir(spark, data_dir, rows, labels):
    create_documents_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    texts = generate_labelled_texts(seed=15, count=300)
    long_text = generate_prose(random.Random(15), 20_000)
    injected_duplicates = {
        1000: texts[1][0].replace(" ", "\t "),
        1001: long_text,
        1002: f"{long_text} The end.",
    }
    rows = [
        (doc_id, text, "rare" if doc_id % 7 == 0 else "web")
        for doc_id, (text, _) in enumerate(texts)
    ]
    rows += [(doc_id, text, "web") for doc_id, text in injected_duplicates.items()]
    labels = [(doc_id, is_good) for doc_id, (_, is_good) in enumerate(texts)]
    data_dir = write_data_dir(spark, tmp_path, rows, labels)

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], data_dir), name))
    *document_dfs, packed_df = results
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)

    clean_ids = [doc_id for doc_id, is_good in labels if is_good]
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in document_dfs[1:]
    )
    assert (filtered_ids, exact_dedup_ids, near_dedup_ids) == (
        [*clean_ids, 1000, 1001, 1002],
        [*clean_ids, 1001, 1002],
        [*clean_ids, 1001],
    )
    sample_counts = Counter(mixed_ids)
    assert set(mixed_ids) < set(near_dedup_ids) and all(
        (sample_counts[doc_id] > 1) == (doc_id % 7 == 0) for doc_id in clean_ids
    )
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(packed_df.where("piece = 0"), "doc_id")
    ] == mixed_ids
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(packed_df)


def test_processes_edge_case_rows_without_labels(spark, tmp_path):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [(doc_id, text, None) for doc_id, text in generate_edge_case_rows()],
        [(None, None)],
    )
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir), "doc_id"
        )
    }
    assert {doc_id for doc_id, _ in generate_edge_case_rows()} - packed_ids == {
        9001,
        9002,
        9005,
        9011,
        2**63 - 2,
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.exact_dedup,
        queries.histogram_sharding,
        queries.temperature_mixing,
        queries.chat_formatting,
    ],
)
def test_plans_have_no_python_operators_or_cross_joins(
    shuffling_spark, data_root, query
):
    plans = capture_query_plans(
        lambda: query(shuffling_spark, str(data_root / "sf0.001"))
    )
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
