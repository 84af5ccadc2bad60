"""Test that duplicate rows get consecutive indexes regardless of partitioning."""

from collections import Counter

import pytest

from staymart.llm.copies import with_duplicate_index
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)
from tests.support import get_query_plan, collect_sorted_rows


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_indexes_each_duplicate_group_from_zero(request, session):
    rows = [
        *generate_edge_case_rows(long_words=100),
        *[(1, "hot"), (1, "other"), (None, None), (1, "hot")] * 50,
    ]
    input_df = create_documents_df(request.getfixturevalue(session), rows).repartition(
        5
    )
    indexed_df = with_duplicate_index(input_df, "copy", ["doc_id"], ["text"])
    assert indexed_df.columns == [*input_df.columns, "copy"]
    expected = sort_nulls_first(
        (*row, index) for row, count in Counter(rows).items() for index in range(count)
    )
    assert collect_sorted_rows(indexed_df, "doc_id", "text", "copy") == expected


def test_distinct_rows_are_not_shuffled(spark):
    indexed_df = with_duplicate_index(
        create_documents_df(spark, [(1, "a"), (2, "a"), (None, "a")]),
        "copy",
        ["doc_id"],
        ["text"],
    )
    assert collect_sorted_rows(indexed_df, "copy") == [
        (0,)
    ] * 3 and "Exchange" not in get_query_plan(indexed_df)
