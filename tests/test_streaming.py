"""Streaming jobs give the same tables whatever the delivery order, and wherever they are interrupted."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staymart.catalog import FEED_JOBS, QUERIES
from staymart.model import BOOKING_FEED, STAGING
from staymart.plain_sql import statement
from staymart.plans.extract import rejected_lines_table
from staymart.session import STATE_SETTINGS, settings_unless_set
from staymart.sources.inputs import Inputs
from staymart.sources.upserts import read_current
from staymart.sources.warehouse import Draft, Warehouse
from staymart.streaming import activity, current, landing, queries, replay, sinks
from staymart.streaming.replay import catch_up, read_feed
from staymart.updates.increments import import_tables
from tests.awkward import generate_edge_case_tables
from tests.samples import (
    create_arrow_table,
    make_booking_line,
    make_message,
    write_exports,
    write_tables,
)
from tests.support import (
    Interrupted,
    assert_same_table,
    fail_on_call,
    collect_sorted_rows,
    run_sql,
)

READERS = {
    "landed_messages": lambda tables: landing.read_landed_messages(tables.warehouse),
    "resolved_messages": landing.read_keyed_messages,
    "current_bookings": lambda tables: read_current(tables, current.CURRENT_BOOKINGS),
    "live_customers": lambda tables: current.read_live_customers(tables).drop(
        "guest", "customer_id"
    ),
    "rooms_on_books": lambda tables: tables.read(current.ROOMS_ON_BOOKS),
    "hourly_activity": lambda tables: tables.read(activity.HOURLY_ACTIVITY),
    "quick_cancellations": lambda tables: tables.read(activity.QUICK_CANCELLATIONS),
    "guest_sessions": lambda tables: read_current(tables, activity.GUEST_SESSIONS),
}

# Statements of what a query returns apart from the keys that it is free to choose.
ORACLES_WITHOUT_SURROGATE_KEYS = {
    "stream_customer_dimension": "_best_guest_records",
    "sync_warehouse": "_synced_bookings",
}


class StreamingJobRunner:
    """One job with its own landing folder and warehouse. Every delivery is a restart."""

    def __init__(self, spark, folder, job):
        self.spark = spark.newSession()
        self.job = job
        self.feed = folder / "feed"
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.warehouse = Warehouse(self.spark, str(folder / "warehouse"))
        self.feed.mkdir(parents=True)

    def deliver(self, *messages):
        name = f"{len(list(self.feed.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(BOOKING_FEED, messages), self.feed / name)
        catch_up(
            self.spark,
            FEED_JOBS[self.job](read_feed(self.spark, str(self.feed)), self.warehouse),
        )
        return READERS[self.job](self.warehouse.snapshot())


@pytest.mark.parametrize("job", READERS)
def test_order_repeats_and_a_replayed_batch_change_nothing(
    spark, awkward_dir, tmp_path, job
):
    at_once = StreamingJobRunner(spark, tmp_path / "at-once", job)
    piecemeal = StreamingJobRunner(spark, tmp_path / "piecemeal", job)
    if job == landing.RESOLVED_MESSAGES.name:
        for follower in (at_once, piecemeal):
            import_tables(
                follower.warehouse, Inputs(follower.spark, awkward_dir).stored()
            )
    messages = generate_edge_case_tables(seed=11)[BOOKING_FEED]
    expected = collect_sorted_rows(at_once.deliver(*messages))

    random.Random(1).shuffle(messages)
    piecemeal.deliver(*messages[:180])
    # The job is lost after its tables took the batch, but before Spark noted that.
    for note in tmp_path.glob("piecemeal/warehouse/streams/*/progress/commits/*"):
        note.unlink()
    assert (
        expected and collect_sorted_rows(piecemeal.deliver(*messages[120:])) == expected
    )


def test_a_batch_that_fails_before_its_commit_is_applied_after_the_restart(
    spark, tmp_path, monkeypatch
):
    books = StreamingJobRunner(spark, tmp_path, "rooms_on_books")
    books.deliver(make_message(1, 1, "new", 0))
    fail_on_call(monkeypatch, Draft, "commit")
    with pytest.raises(StreamingQueryException, match=Interrupted.__name__):
        books.deliver(make_message(2, 2, "new", 1))
    assert collect_sorted_rows(
        books.warehouse.read(current.ROOMS_ON_BOOKS), "bookings"
    ) == [(1,)]
    assert collect_sorted_rows(
        books.deliver(make_message(3, 3, "new", 2)), "bookings", "nights", "revenue"
    ) == [(3, 9, 720)]
    assert books.deliver(
        *(make_message(3 + ref, ref, "delete", 5) for ref in (1, 2, 3))
    ).isEmpty()


def test_only_a_newer_message_revives_a_deleted_booking(spark, tmp_path):
    bookings = StreamingJobRunner(spark, tmp_path, "current_bookings")
    assert bookings.deliver(make_message(2, 7, "delete", 10)).isEmpty()
    assert bookings.deliver(make_message(3, 7, "new", 0)).isEmpty()
    assert collect_sorted_rows(
        bookings.deliver(make_message(1, 7, "amend", 20)), "message_id", "message_count"
    ) == [(1, 3)]


def test_a_late_message_joins_two_sessions(spark, tmp_path):
    sessions = StreamingJobRunner(spark, tmp_path, "guest_sessions")
    shown = ("first_message_id", "messages", "cancellations")
    apart = sessions.deliver(
        make_message(5, 1, "new", 0), make_message(6, 1, "cancel", 60)
    )
    assert collect_sorted_rows(apart, *shown) == [(5, 1, 0), (6, 1, 1)]
    assert collect_sorted_rows(
        sessions.deliver(make_message(4, 1, "amend", 30, name="ANA SILVA")), *shown
    ) == [(4, 3, 1)]


def test_a_guest_keeps_their_key_when_a_better_record_arrives(spark, tmp_path):
    customers = StreamingJobRunner(spark, tmp_path, "live_customers")
    customers.deliver(
        make_message(5, 1, "new", 0), make_message(6, 2, "new", 0, name=None)
    )
    better = {"previous_cancellations": 2}
    newcomer = make_message(1, 3, "new", 1, name="Eli Lee")
    customers.deliver(
        newcomer,
        make_message(7, 2, "amend", 1, name=None, **better),
        make_message(8, 1, "amend", 1, **better),
    )
    stored = current.read_live_customers(customers.warehouse.snapshot())
    expected = [(1, "Ana Silva", 8), (2, None, 7), (3, "Eli Lee", 1)]
    assert collect_sorted_rows(stored, "customer_id", "name", "message_id") == expected


@pytest.mark.parametrize("folder", ["supplied_dir", "awkward_dir", "empty_dir"])
def test_streamed_customers_are_each_guests_best_record(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = queries.stream_customer_dimension(spark, data_dir).toArrow()
    assert sorted(customers["customer_id"].to_pylist()) == list(
        range(1, len(customers) + 1)
    )
    assert_same_table(
        customers.drop_columns("customer_id"),
        run_sql(data_dir, statement("_best_guest_records")),
    )


def test_each_landed_file_is_ingested_once(spark, warehouse, tmp_path):
    for files in (
        {"b.csv": [make_booking_line(adults=1), "cut"]},
        {},
        {"a.csv": [make_booking_line(adults=2)]},
    ):
        catch_up(
            spark,
            landing.ingest_csv_files(
                write_exports(tmp_path / "landing", files), warehouse
            ),
        )
    staged = warehouse.read(STAGING, lineage=True)
    assert [
        row[1:] for row in collect_sorted_rows(staged, "src_row", "file_name", "adults")
    ] == [("b.csv", 1), ("a.csv", 2)]
    assert collect_sorted_rows(
        warehouse.read(rejected_lines_table(STAGING)), "file_name", "line_no"
    ) == [("b.csv", 3)]


def test_a_failed_backfill_of_files_can_be_repeated(
    spark, awkward_dir, warehouse, monkeypatch
):
    fail_on_call(monkeypatch, Draft, "commit", when=lambda draft: draft.version == 1)
    with pytest.raises(StreamingQueryException):
        queries.stream_csv_ingest(spark, awkward_dir, warehouse.location)
    totals = queries.stream_csv_ingest(spark, awkward_dir, warehouse.location)
    assert_same_table(
        totals.toArrow(), run_sql(awkward_dir, statement("stream_csv_ingest"))
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_every_streaming_query_survives_a_failure_at_a_commit(
    spark, awkward_dir, monkeypatch, subtests, moment
):
    """Each fails once at its second commit or, if it makes none, before the second start of its stream."""
    add_manifest = Warehouse.add_manifest
    start = replay.catch_up
    spared = set()
    started = set()

    def failing_commit(warehouse, version, *contents):
        fails = version == 2 and warehouse.spark not in spared
        if not fails or moment == "after":
            add_manifest(warehouse, version, *contents)
        if fails:
            raise Interrupted

    def failing_start(session, writer):
        if (
            session in started - spared
            and session.conf.get("spark.staymart.query") == "stream_land_messages"
        ):
            raise Interrupted
        started.add(session)
        start(session, writer)

    def run_twice(name):
        session = spark.newSession()
        location = Warehouse(spark).location
        session.conf.set("spark.sql.shuffle.partitions", "2")
        session.conf.set("spark.staymart.query", name)
        with pytest.raises((Interrupted, StreamingQueryException)):
            QUERIES[name](session, awkward_dir, location)
        spared.add(session)
        return QUERIES[name](session, awkward_dir, location).toArrow()

    monkeypatch.setattr(Warehouse, "add_manifest", failing_commit)
    monkeypatch.setattr(replay, "catch_up", failing_start)
    names = [
        name for name, query in QUERIES.items() if query.__module__ == queries.__name__
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        running = {name: pool.submit(run_twice, name) for name in names}
    for name, outcome in running.items():
        with subtests.test(name):
            expected = run_sql(
                awkward_dir, statement(ORACLES_WITHOUT_SURROGATE_KEYS.get(name, name))
            )
            assert_same_table(outcome.result().select(expected.column_names), expected)


def test_a_backfill_of_a_longer_feed_adds_only_its_new_messages(
    spark, warehouse, tmp_path
):
    for count in (1, 2):
        feed = {
            BOOKING_FEED: [
                make_message(number, number, "new", 0) for number in range(count)
            ]
        }
        hours = queries.stream_hourly_activity(
            spark, write_tables(tmp_path / str(count), feed), warehouse.location
        )
        assert collect_sorted_rows(hours, "messages") == [(count,)]


def test_only_ids_pass_through_python_on_their_way_to_the_current_bookings(
    spark, warehouse, tmp_path, monkeypatch
):
    thinned = []
    monkeypatch.setattr(
        sinks, "drop_repeats", lambda rows, *keys: thinned.append(rows.columns) or rows
    )
    current.track_bookings(read_feed(spark, str(tmp_path)), warehouse)
    assert thinned == [["message_id", "booking_ref"]]


def test_borrowed_settings_yield_to_the_session_and_are_taken_back(spark):
    session = spark.newSession()
    chosen = next(iter(STATE_SETTINGS))
    with settings_unless_set(
        session, {chosen: "other", "spark.staymart.example": "on"}
    ):
        assert (
            session.conf.get(chosen),
            session.conf.get("spark.staymart.example"),
        ) == (STATE_SETTINGS[chosen], "on")
    assert session.conf.get("spark.staymart.example", None) is None
