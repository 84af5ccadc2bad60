"""Test that shards are sorted key ranges of nearly equal byte size, regardless of key skew."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from staymart.llm import queries
from staymart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)
from tests.support import get_query_plan, collect_sorted_rows


def assert_balanced(assignments, num_shards, tolerance=0.005):
    """Assert that the (shard, slot, size) rows in ``assignments`` form evenly sized shards with consecutive slots."""
    mean_shard_size = sum(size for *_, size in assignments) / num_shards
    max_row_size = max(size for *_, size in assignments)
    assert {shard for shard, *_ in assignments} <= set(range(num_shards))
    for shard_id in range(num_shards):
        shard_rows = [
            (slot, size) for shard, slot, size in assignments if shard == shard_id
        ]
        assert sorted(slot for slot, _ in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(size for _, size in shard_rows) - mean_shard_size) <= max(
            tolerance * mean_shard_size, max_row_size
        )


@pytest.mark.parametrize(
    "key",
    [
        "xxhash64(id)",
        "IF(id % 3 = 0, 7, id)",
        "CAST(NULL AS bigint)",
        "shiftleft(1L, int(id % 64))",
    ],
    ids=["even", "hot", "all_null", "exponential"],
)
def test_shards_are_balanced_sorted_ranges(spark, key):
    input_df = spark.range(20_000).selectExpr(
        "id * id - 500 AS doc_id", f"{key} AS key", "1 + id % 97 AS size"
    )
    sharded_df = assign_shards(input_df, 5, col("key"), col("size"))
    assignments = collect_sorted_rows(
        sharded_df, "shard", "slot", "size", "key", "doc_id"
    )
    assert_balanced([row[:3] for row in assignments], 5)
    assert [row[3:] for row in assignments] == collect_sorted_rows(
        input_df, "key", "doc_id"
    )
    assert get_query_plan(sharded_df, "simple").count("Exchange") == 1


def test_small_duplicate_groups_share_a_shard_regardless_of_partitioning(
    spark, shuffling_spark
):
    rng = random.Random(14)
    rows = [(doc_id, f"text {rng.randrange(400)}") for doc_id in range(2000)] + [
        (-1, "long " * 100)
    ]
    assignments = collect_sorted_rows(
        assign_shards(create_documents_df(spark, rows), 3),
        "doc_id",
        "text",
        "shard",
        "slot",
    )
    assert len({(text, shard) for _, text, shard, _ in assignments}) == len(
        {text for _, text in rows}
    )
    rerun_df = assign_shards(create_documents_df(shuffling_spark, rows[::-1]), 3)
    assert (
        collect_sorted_rows(rerun_df, "doc_id", "text", "shard", "slot") == assignments
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_rows_are_assigned_exactly_once(spark, shards):
    input_df = create_documents_df(spark, generate_edge_case_rows()).withColumn(
        "shard", lit("old")
    )
    sharded_df = assign_shards(input_df, shards)
    assert sharded_df.columns == [*input_df.columns, "slot"]
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sort_nulls_first(
        generate_edge_case_rows()
    )
    assert_balanced(
        [
            (row.shard, row.slot, len((row.text or "").encode()) + 8)
            for row in sharded_df.collect()
        ],
        shards,
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    input_df = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(assign_shards(input_df, 2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(create_documents_df(spark, []), 24)) == []


def test_query_returns_metadata_for_each_document(spark, supplied_dir):
    table = pq.read_table(f"{supplied_dir}/documents.parquet").to_pydict()
    texts = zip(table["doc_id"], map(str.encode, table["text"]))
    sharded_df = queries.histogram_sharding(spark, supplied_dir)
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced(collect_sorted_rows(sharded_df, "shard", "slot", "size"), 24)
