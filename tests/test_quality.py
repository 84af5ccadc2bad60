"""Tests for data profiling and quality checks, including result ordering and persisted output."""

import re

import pytest

from staymart.model import BOOKING_FEED, COUNTRY, HOTEL, ROOM_TYPE, STAGING
from staymart.plans.extract import rejected_lines_table
from staymart.plans.queries import load_country_csv
from staymart.quality import columns, queries
from staymart.quality.bookings import find_exact_duplicates
from staymart.sources.inputs import BOOKING_LINES
from staymart.streaming.queries import release_held_messages
from tests.samples import (
    BOOKING_HEADER,
    booking,
    make_booking_line,
    make_message,
    write_tables,
)
from tests.support import create_df, get_query_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (queries.duplicate_names, "occurrences"),
        (queries.repeat_customers, "total_bookings"),
    ],
)
def test_rankings_are_sorted_descending_with_nulls_last(
    shuffling_spark, awkward_dir, query, measure
):
    values = [row[measure] for row in query(shuffling_spark, awkward_dir).collect()]
    assert len(set(values)) > 5
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def test_rejected_country_lines_are_stored_with_reasons(spark, awkward_dir, warehouse):
    load_country_csv(spark, awkward_dir, warehouse.location)
    assert collect_sorted_rows(
        warehouse.read(rejected_lines_table(COUNTRY)),
        "line_no",
        "reason",
        "unfit_field",
    ) == [
        (4, "duplicate", None),
        (7, "malformed", None),
        (8, "malformed", None),
        (9, "unfit", "alpha3"),
        (10, "unfit", "alpha3"),
        (11, "unfit", "alpha3"),
        (12, "unfit", "country"),
        (14, "malformed", None),
    ]


def test_rows_with_similar_string_representations_are_not_duplicates(spark):
    texts = [
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("a", None),
    ]
    df = create_df(
        spark,
        "src_row bigint, x string, y string",
        [(i, *pair) for i, pair in enumerate(texts)],
    )
    assert collect_sorted_rows(find_exact_duplicates(df)) == [(0, 6, 2)]


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    incoming_lines = [BOOKING_HEADER, make_booking_line(), make_booking_line(meal="HB")]
    tables = {
        STAGING: [
            booking(1),
            booking(2, meal="bb", company="4", phone_number="other"),
            booking(3, meal="Undefined", agent="", hotel="Birch Inn"),
            booking(4, meal="ALL", adults=None),
        ],
        BOOKING_LINES: [
            (line_no, "a.csv", line_no, line)
            for line_no, line in enumerate(incoming_lines, 1)
        ],
        BOOKING_FEED: [
            make_message(i, i, "new", 0, hotel=hotel)
            for i, hotel in enumerate(["Alder Lodge", "BIRCH INN", "Cedar Quay"], 1)
        ],
        COUNTRY: [("XAA", "Aland")],
        HOTEL: [(1, "Alder Lodge")],
        ROOM_TYPE: [(1, "A", 1)],
    }
    return write_tables(tmp_path_factory.mktemp("few"), tables)


def test_dimension_lookups_return_expected_keys(spark, few_rows):
    keys = collect_sorted_rows(
        queries.probe_dimension_lookups(spark, few_rows),
        "src_row",
        "meal_id",
        "agent_id",
        "company_id",
    )
    assert keys == [
        (1, 1, 9, None),
        (2, 1, 9, 4),
        (3, None, None, None),
        (4, 2, 9, None),
    ]


def test_batch_drift_returns_expected_metrics(spark, few_rows):
    drift_df = queries.batch_drift(spark, few_rows).filter(
        "column_name IN ('hotel', 'meal', 'market_segment')"
    )
    assert collect_sorted_rows(drift_df) == [
        ("hotel", 0, 0, 0.25),
        ("market_segment", 0, 0, 0),
        ("meal", 1, 1, 0.5),
    ]


def test_quarantine_summary_counts_rejections_by_table_and_reason(spark, few_rows):
    assert collect_sorted_rows(queries.quarantine_summary(spark, few_rows)) == [
        ("meal", "meal_code:length", 1, 4),
        ("reservation", "guest_adults:required", 1, 4),
        ("reservation", "meal_id:no_parent", 1, 4),
        ("reservation_room", "reservation_id:no_parent", 1, 4),
    ]


def test_reconciliation_counts_altered_values(spark, few_rows):
    reconciliation_df = queries.reconcile_values(spark, few_rows).filter("same < 4")
    assert collect_sorted_rows(reconciliation_df) == [
        ("meal", 2, 1, 0, 1),
        ("phone_number", 3, 0, 1, 0),
    ]


def test_held_messages_are_released_when_hotel_resolves(spark, few_rows):
    assert collect_sorted_rows(release_held_messages(spark, few_rows)) == [
        (2, 2, "Birch Inn", True),
        (3, 3, None, False),
    ]


@pytest.mark.parametrize("row_count", [600, 1200])
def test_dependency_profiling_scales_partitions_with_row_count(
    shuffling_spark, monkeypatch, row_count
):
    monkeypatch.setattr(columns, "TASK_PAIRS", 100)
    df = shuffling_spark.range(row_count).selectExpr(
        "string(id div 3) AS guest", "string(sign(id % 3)) AS room"
    )
    profile_df = columns.profile_functional_dependencies(df, ["guest", "room"])
    _, *partition_counts = re.findall(
        r"Exchange \w+\(.*, (\d+)\)", get_query_plan(profile_df, "simple")
    )
    assert partition_counts == [str(row_count // 100)] * 3
    guest_count = row_count // 3
    assert collect_sorted_rows(profile_df) == [
        ("guest", "room", guest_count, guest_count, guest_count),
        ("room", "guest", 2, 2, row_count - 3),
    ]
