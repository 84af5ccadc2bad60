"""Tests that physical query plans scale to large tables."""

import inspect
import re

import pytest

from staymart.catalog import QUERIES
from staymart.model import BOOKING_FIELDS, STAGING
from staymart.operators.numbering import sort_by_position
from staymart.plans.dimensions import DimensionBuilder
from staymart.plans.extract import load_bookings
from staymart.plans.fact import build_fact
from staymart.sources.csv import parse_lines, read_lines
from staymart.sources.inputs import BOOKING_LINES, Inputs
from staymart.sources.scratch import materialise
from staymart.sources.warehouse import Warehouse
from tests.samples import make_booking_line, write_exports
from tests.support import get_query_plan, capture_query_plans

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

PROFILES_AND_REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("quality", "reports")
    and len(inspect.signature(query).parameters) == 2
]


def get_max_method_size(df):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


@pytest.fixture
def static_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("name", PROFILES_AND_REPORTS)
def test_no_forced_broadcast_cross_join_python_udf_or_global_window(
    shuffling_spark, awkward_dir, name
):
    plan = "".join(
        capture_query_plans(lambda: QUERIES[name](shuffling_spark, awkward_dir))
    )
    assert not re.search(r"Broadcast|CartesianProduct|Python|Pandas|InArrow", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("long_names", {"src_row", "name", "email"}, "IsNotNull(name)"),
        (
            "cohort_retention",
            {"customer_id", "arrival_date", "is_cancelled"},
            "EqualTo(is_cancelled",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, supplied_dir, name, columns, pushed
):
    plan = get_query_plan(QUERIES[name](spark, supplied_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert pushed in plan


def test_line_parsing_stays_within_jit_limit(static_spark, awkward_dir):
    lines_df = Inputs(static_spark, awkward_dir)[BOOKING_LINES]
    assert (
        get_max_method_size(parse_lines(lines_df, BOOKING_FIELDS))
        < MAX_JIT_METHOD_BYTES
    )


def test_fact_build_scans_staging_once_and_stays_within_jit_limit(
    static_spark, supplied_dir, monkeypatch
):
    staging_df = Inputs(static_spark, supplied_dir)[STAGING]
    draft = Warehouse(static_spark).begin()
    written_dfs = []
    DimensionBuilder(draft).build(staging_df)
    monkeypatch.setattr(
        draft, "write_checked", lambda table, rows, quarantine: written_dfs.append(rows)
    )
    build_fact(draft, staging_df)
    (fact_df,) = written_dfs
    assert get_query_plan(fact_df).count(f"{STAGING.name}.parquet") == 1
    assert get_max_method_size(fact_df) < MAX_JIT_METHOD_BYTES


def test_fact_build_avoids_shuffle_despite_src_row_gaps(static_spark, supplied_dir):
    staging_df = materialise(
        Inputs(static_spark, supplied_dir)[STAGING].where("src_row % 7 != 0"), "gaps"
    )
    draft = Warehouse(static_spark).begin()
    DimensionBuilder(draft).build(staging_df)
    *_, plan = capture_query_plans(lambda: build_fact(draft, staging_df))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[src_row#\w+,hotel#", plan).start()
    ]
    assert "BroadcastHashJoin" in plan_above_scan and not re.search(
        "Exchange|Sort|Window", plan_above_scan
    )


def test_csv_lines_are_not_written_before_parsing(spark, warehouse, tmp_path):
    lines_df = read_lines(
        spark.read,
        write_exports(tmp_path / "exports", {"a.csv": [make_booking_line()]}),
    )
    *earlier_plans, final_plan = capture_query_plans(
        lambda: load_bookings(warehouse.begin(), lines_df)
    )
    assert "value#" in final_plan and not any(
        "value#" in plan for plan in earlier_plans
    )


def test_line_parsing_avoids_interpreted_higher_order_functions(
    static_spark, awkward_dir
):
    lines_df = Inputs(static_spark, awkward_dir)[BOOKING_LINES]
    assert "lambdafunction" not in get_query_plan(parse_lines(lines_df, BOOKING_FIELDS))


def test_sort_by_position_computes_each_row_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    source_df = spark.range(30_000).selectExpr("id * 7 % 30000 AS position")
    df = source_df.mapInArrow(count_rows, source_df.schema).union(
        spark.sql("SELECT CAST(NULL AS bigint)")
    )
    sorted_df = sort_by_position(df, "position", source_df)
    assert [position for (position,) in sorted_df.collect()] == [None, *range(30_000)]
    assert row_counter.value == 30_000
