"""Tests for the generic operators against Python references, using random data with skewed keys and nulls."""

import random
import re
from functools import cache
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, collect_list, lit, repeat, spark_partition_id

from staymart.operators.components import connected_components
from staymart.operators.constraints import (
    find_key_violations,
    find_orphans,
    with_violation_reasons,
)
from staymart.operators.grouping import distinct_first_spellings, pick_survivors
from staymart.operators.joins import lookup_join
from staymart.operators.near_texts import DEFAULT_BLOCK_SIZE, find_fuzzy_pairs
from staymart.operators.numbering import (
    SINGLE_RANGE_ROWS,
    assign_surrogate_keys,
    assign_keys_in_file_order,
    rank_descending,
)
from staymart.operators.repeats import deduplicate_within_batches
from staymart.operators.sizes import coalesce_if_tiny, repartition_if_small
from staymart.schema import Field, Table
from staymart.sources.scratch import materialise
from tests.support import create_df, get_query_plan, collect_sorted_rows

PARENT = Table("parent", (Field("code", "string"),), key=("code",))
CHILD = Table(
    "child",
    (
        Field("id", "bigint"),
        Field("label", "string", required=True, length=2),
        Field("code", "string", parent=PARENT),
    ),
    key=("id",),
)


def get_max_partition_share(rows):
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    key_expr = "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS int) AS key"
    df = shuffling_spark.range(0, 600, 1, 4).selectExpr("id", key_expr)
    lookup_df = create_df(
        shuffling_spark,
        "key bigint, value int",
        [(7, 1), (7, 2), (None, 3), (10, 4), (99, 5)],
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_broadcasts_only_within_size_threshold(spark):
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(df, spark.range(1000), ["id"])
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        lookup_join(df, spark.range(10**9), ["id"])
    )


@pytest.mark.parametrize(
    "row_count", [2000, 400_000], ids=["tiny_files", "small_files"]
)
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, row_count):
    text = repeat(lit("x"), 100_000_000 // row_count)
    lookup_df = materialise(
        spark.range(0, row_count, 1, 1).withColumn("text", text), "compressible"
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(spark.range(10**6), lookup_df, ["id"])
    )
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(spark.range(10**6), lookup_df.select("id"), ["id"])
    )


def test_small_table_optimizations_skip_large_tables(spark):
    large_df = spark.range(10**9)
    assert (
        coalesce_if_tiny(large_df) is large_df
        and repartition_if_small(large_df, "id") is large_df
    )
    assert "Exchange" not in get_query_plan(
        coalesce_if_tiny(spark.range(100)).groupBy(col("id") % 2).count()
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_distributes_skewed_key_across_partitions(shuffling_spark, hot_key):
    shuffling_spark.conf.set("spark.sql.shuffle.partitions", "16")
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = shuffling_spark.range(0, 40_000, 1, 16).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS id"
    )
    assert (
        get_max_partition_share(lookup_join(df, shuffling_spark.range(40_000), ["id"]))
        < 0.2
    )


@pytest.mark.parametrize(
    "position",
    [
        "id - 50",
        "id * id",
        "IF(id = 0, 4611686018427387904, id)",
        "4611686018427387904 + 2 * id",
    ],
    ids=["gapless", "sparse", "outlier", "beyond_doubles"],
)
@pytest.mark.parametrize("row_count", [0, 1, 100, 4 * SINGLE_RANGE_ROWS])
def test_surrogate_keys_are_consecutive_and_ordered(spark, position, row_count):
    df = spark.range(row_count).selectExpr(f"{position} AS position").repartition(5)
    keys = (
        assign_surrogate_keys(df, "key", ["position"], after=10)
        .toArrow()
        .sort_by("position")["key"]
    )
    assert keys.to_pylist() == list(range(11, 11 + row_count))


def test_key_assignment_is_parallel_for_large_tables(spark):
    df = spark.range(20 * SINGLE_RANGE_ROWS).selectExpr("id * id AS position")
    assert (
        get_max_partition_share(
            assign_surrogate_keys(df, "key", ["position"]).where("key > 0")
        )
        < 0.7
    )


def test_key_assignment_keeps_partition_size_bounded(spark):
    row_count = 600_000 * max(2, spark.sparkContext.defaultParallelism)
    keyed_df = assign_surrogate_keys(spark.range(0, 2 * row_count, 2), "key", ["id"])
    (num_partitions,) = re.findall(
        r"Exchange \w+\(.*, (\d+)\)", get_query_plan(keyed_df, "simple")
    )
    assert row_count / int(num_partitions) <= 400_000


def test_key_assignment_avoids_shuffle_for_contiguous_positions(spark):
    assert "Exchange" not in get_query_plan(
        assign_surrogate_keys(spark.range(5, 10**6), "key", ["id"])
    )


def test_key_assignment_preserves_scan_parallelism_after_selective_filter(spark):
    filtered_df = (
        spark.range(0, 2_000_000, 1, 8)
        .withColumn("task", spark_partition_id())
        .where("id % 1000 = 0")
    )
    keyed_df = assign_surrogate_keys(filtered_df, "key", ["id"])
    assert "Coalesce" not in get_query_plan(keyed_df)
    assert collect_sorted_rows(keyed_df, "key", "task") == [
        (i + 1, i // 250) for i in range(2000)
    ]


@pytest.mark.parametrize("kept", ["true", "position > 3000", "position % 2 = 0"])
def test_file_order_keys_are_consecutive_despite_position_gaps(spark, kept):
    stored_df = materialise(
        spark.range(0, 30_000, 1, 4).selectExpr("3 * id AS position"), "gaps"
    ).where(kept)
    keys = (
        assign_keys_in_file_order(stored_df, "key", "position", 10, stored_df)
        .toArrow()
        .sort_by("position")["key"]
    )
    assert keys.to_pylist() == list(range(11, 11 + stored_df.count()))


def test_task_retries_do_not_drop_or_duplicate_rows(shuffling_spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("This executor is lost.")

    row_count = 3 * SINGLE_RANGE_ROWS
    df = shuffling_spark.range(0, row_count, 1, 3).selectExpr(
        "2 * id AS position", "IF(id % 2 = 0, 0, id) AS id"
    )
    joined_df = lookup_join(
        df.mapInArrow(fail_first_attempt, df.schema),
        shuffling_spark.range(row_count),
        ["id"],
        "inner",
    )
    keyed_df = assign_surrogate_keys(joined_df, "key", ["position"], order_source=df)
    stored_df = materialise(
        keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema), "numbered"
    )
    assert collect_sorted_rows(stored_df, "key", "position") == [
        (i + 1, 2 * i) for i in range(row_count)
    ]


def test_rank_descending_matches_pandas_min_rank(spark):
    df = spark.range(6 * SINGLE_RANGE_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id % 25000 - 100) AS value"
    )
    ranked_pdf = rank_descending(df, "value", "rank").toPandas()
    assert len(ranked_pdf) == 6 * SINGLE_RANGE_ROWS
    assert (
        ranked_pdf["rank"] == ranked_pdf["value"].rank(method="min", ascending=False)
    ).all()


def test_batch_deduplication_keeps_all_keys_and_reduces_hot_key_duplicates(spark):
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS id", "'new' AS kind"
    )
    retained_ids = [
        id_ for id_, _ in deduplicate_within_batches(df, "id", "kind").collect()
    ]
    assert sorted(filter(None, retained_ids)) == [
        id_ for id_ in range(90_000) if id_ % 3
    ]
    assert 1 <= retained_ids.count(None) <= 12


def test_survivor_has_highest_score_then_lowest_position(spark):
    rows = [
        ("a", 1, 0),
        ("a", 5, 2),
        ("a", 5, 1),
        ("b", None, 3),
        ("b", -4, 4),
        (None, None, 6),
        (None, None, 5),
    ]
    df = create_df(spark, "guest string, score bigint, position bigint", rows)
    survivors_df = pick_survivors(df, {"key": col("guest")}, col("score"), "position")
    assert collect_sorted_rows(survivors_df, "guest", "position") == [
        (None, 5),
        ("a", 1),
        ("b", 4),
    ]


def test_distinct_values_keep_first_seen_spelling(spark):
    df = create_df(
        spark,
        "src_row bigint, text string",
        [(3, "cafe"), (1, "CAFÉ"), (2, "cafe "), (4, None)],
    )
    expected = [(None, 4, 1), ("CAFÉ", 1, 2), ("cafe ", 2, 1)]
    assert (
        collect_sorted_rows(
            distinct_first_spellings(df, ["text"]), "text", "src_row", "row_count"
        )
        == expected
    )


@pytest.mark.parametrize("adaptive", [False, True], ids=["many_tasks", "few_tasks"])
def test_connected_components_match_python_reference(spark, adaptive):
    spark, rng = spark.newSession(), random.Random(3)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    chain = rng.sample(range(1000, 9000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 60)),
        (500, 500),
        (2**62, 600),
        (600, 2**62),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(80)]
    expected = set()
    for edge in (
        frozenset(endpoints) for endpoints in edges if endpoints[0] != endpoints[1]
    ):
        overlapping = {component for component in expected if component & edge}
        expected = expected - overlapping | {edge.union(*overlapping)}

    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


@cache
def within_edits(a, b, edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return a == b or (
        edits > 0 and any(within_edits(*pair, edits - 1) for pair in suffix_pairs)
    )


@pytest.mark.parametrize(
    ("long_strangers", "block_texts"),
    [(0, DEFAULT_BLOCK_SIZE), (520, DEFAULT_BLOCK_SIZE), (520, 10)],
)
def test_fuzzy_pairs_match_brute_force(spark, long_strangers, block_texts):
    rng = random.Random(5)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "ж", "𝔁"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abж ", k=length))
        for length in (1, 3, 12, 39, 40, 41, 42, 43, 44, 120)
    ]
    texts = {
        ("crowd", add_typos(original)) for original in originals for _ in range(25)
    }
    texts |= {
        (f"family {i}", add_typos(original))
        for i, original in enumerate(originals)
        for _ in range(4)
    }
    texts |= {
        ("crowd", f"{'party of ' * 4}{rng.randrange(10**6):06}")
        for _ in range(long_strangers)
    }
    rows = [(key, *entry) for key, entry in enumerate(sorted(texts))]
    expected = [
        (key_a, key_b, 1 if within_edits(a, b, 1) else 2)
        for (key_a, group_a, a), (key_b, group_b, b) in combinations(rows, 2)
        if group_a == group_b and within_edits(a, b, 2)
    ]
    names_df = create_df(spark, "id bigint, owner string, name string", rows)
    assert (
        collect_sorted_rows(
            find_fuzzy_pairs(names_df, "owner", "name", "id", block_texts)
        )
        == expected
    )


def test_skewed_signature_is_joined_in_blocks_without_losing_pairs(shuffling_spark):
    # All two-letter strings are within edit distance 2 of each other, so they share the empty signature.
    texts = [a + b for a in "abcdefghijklmno" for b in "ABCDEFGHIJKLMNO"]
    names_df = create_df(
        shuffling_spark, "id bigint, name string", enumerate(texts)
    ).withColumn("owner", lit("crowd"))
    pairs_df = find_fuzzy_pairs(names_df, "owner", "name", "id", block_texts=10)
    assert "block#" in get_query_plan(pairs_df, "simple")
    expected = [
        (i, j, (a[0] != b[0]) + (a[1] != b[1]))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
    ]
    assert collect_sorted_rows(pairs_df) == expected


def test_constraint_checks_report_all_violations(spark):
    child_rows = [(1, "ok", "é"), (2, None, None), (3, "long", "e "), (3, "ok", "E")]
    child_df = create_df(spark, CHILD.ddl(), child_rows)
    parent_dfs = {PARENT: create_df(spark, PARENT.ddl(), [("e",), ("E",)])}
    expected_reasons = [
        (1, ""),
        (2, "label:required"),
        (3, ""),
        (3, "label:length,code:no_parent"),
    ]
    assert (
        collect_sorted_rows(
            with_violation_reasons(child_df, CHILD, parent_dfs), "id", "reasons"
        )
        == expected_reasons
    )
    assert collect_sorted_rows(find_orphans(child_df, CHILD, parent_dfs)) == [
        ("code", 3, "e ")
    ]
    assert collect_sorted_rows(find_key_violations(child_df, CHILD, ["id"])) == [
        (3, 2, False)
    ]
    assert collect_sorted_rows(
        find_key_violations(child_df, CHILD, ["label", "code"])
    ) == [(1, 2, False), (2, 1, True)]
