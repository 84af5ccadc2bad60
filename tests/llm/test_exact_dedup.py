"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, sha2, when

from staymart.llm import plain_sql, queries
from staymart.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_by_duplicate_filter,
)
from tests.llm.corpora import (
    create_documents_df,
    get_min_id,
    sort_nulls_first,
    generate_edge_case_rows,
)
from tests.support import (
    assert_same_table,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)

ROWS = [
    *generate_edge_case_rows(),
    *enumerate(
        ["a b", "a\tb", "a \r\n b", " a b", "\n\na b", "a b ", "A b", "ab", " "]
    ),
    *(
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id}")
        for doc_id in range(100, 400)
    ),
]


def compute_expected_rows(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return sort_nulls_first(
        (doc_id, get_min_id(ids), len(ids), i == ids.index(get_min_id(ids)), digest)
        for digest, ids in ids_by_digest.items()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "filter_words", [1, MAX_FILTER_WORDS], ids=["saturated", "roomy"]
)
def test_keeps_one_row_per_duplicate_group(spark, filter_words):
    assert collect_sorted_rows(
        find_exact_duplicates(create_documents_df(spark, ROWS), filter_words)
    ) == compute_expected_rows(ROWS)


def test_result_is_unchanged_without_broadcast_join(shuffling_spark):
    assert collect_sorted_rows(
        find_exact_duplicates(create_documents_df(shuffling_spark, ROWS))
    ) == compute_expected_rows(ROWS)


def test_dropping_duplicates_preserves_schema_and_values(spark):
    input_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(input_df))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        row[:1] for row in compute_expected_rows(ROWS) if row[3]
    ]


@pytest.mark.parametrize(
    "filter_words", [256, MAX_FILTER_WORDS], ids=["far_fewer_words_than_rows", "roomy"]
)
def test_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(
    spark, filter_words
):
    text = when(col("id") < 1000, col("id") % 300).otherwise(col("id")).cast("string")
    rows = spark.range(30_000).withColumn("digest", sha2(text, 256))
    unique_df, candidates_df = split_by_duplicate_filter(rows, "digest", filter_words)
    assert candidates_df.filter("id < 1000").count() == 1000
    assert unique_df.count() == 30_000 - candidates_df.count() > 0.99 * 29_000
    assert "hashpartitioning" not in get_query_plan(unique_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(create_documents_df(spark, []))) == []
    )
    assert (
        collect_sorted_rows(drop_exact_duplicates(create_documents_df(spark, []))) == []
    )


def test_query_matches_reference_sql(spark, supplied_dir):
    expected = run_sql(supplied_dir, plain_sql.EXACT_DUPLICATES)
    assert_same_table(queries.exact_dedup(spark, supplied_dir).toArrow(), expected)
