"""Entry points that run the streaming jobs against a data directory.

Each backfills one job from the directory's archive in several deliveries, restarting the query between them, and
returns the table that the job maintains in the warehouse at ``location``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from staymart.functions.numbers import sum_money
from staymart.model import BOOKING_FEED, HOTEL, RESERVATION, ROOM_TYPE, STAGING
from staymart.operators.joins import lookup_join
from staymart.plans.build import build_from_staging
from staymart.plans.extract import rejected_lines_table
from staymart.sources.archive import restore_files
from staymart.sources.inputs import BOOKING_LINES, Inputs
from staymart.sources.upserts import read_current
from staymart.sources.warehouse import Snapshot, Warehouse
from staymart.streaming import activity, current, landing
from staymart.streaming.replay import FeedJob, backfill, backfill_feed
from staymart.updates.increments import import_tables
from staymart.updates.merges import merge_dimensions
from staymart.updates.sync import read_synced


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    job: FeedJob,
    **options: object,
) -> Snapshot:
    warehouse = Warehouse(spark, location)
    backfill_feed(
        Inputs(spark, data_dir)[BOOKING_FEED],
        warehouse,
        job.__name__,
        partial(job, **options),
    )
    return warehouse.snapshot()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the booking files into staging and return control totals for each file."""
    warehouse = Warehouse(spark, location)
    lines = Inputs(spark, data_dir)[BOOKING_LINES]
    folder = f"{warehouse.location}/landing/bookings"
    backfill(
        spark,
        folder,
        partial(restore_files, lines),
        partial(landing.ingest_csv_files, folder, warehouse),
    )
    snapshot = warehouse.snapshot()
    return (
        snapshot.read_or_empty(STAGING, lineage=True)
        .unionByName(
            snapshot.read_or_empty(rejected_lines_table(STAGING)),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            count("src_row").alias("loaded"),
            count("reason").alias("rejected"),
            sum_money("adr").alias("adr_total"),
        )
    )


def stream_land_messages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the deduplicated change feed by date, flagging messages sent more than 24 hours after the change."""
    messages = landing.read_landed_messages(
        _run_feed_job(spark, data_dir, location, landing.land_messages).warehouse
    )
    return messages.select(
        "message_id",
        "booking_ref",
        "change_kind",
        "changed_at",
        "change_date",
        "is_late",
    )


def stream_resolve_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Attach dimension keys to change messages. Messages with an unknown room are held in a separate table."""
    inputs = Inputs(spark, data_dir)
    dimensions = {table: inputs[table] for table in landing.MESSAGE_DIMENSIONS}
    snapshot = _run_feed_job(
        spark, data_dir, location, landing.resolve_messages, dimensions=dimensions
    )
    return landing.read_keyed_messages(snapshot).select(
        "message_id", "booking_ref", *landing.RESOLVED_KEYS, "is_held"
    )


def release_held_messages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge staged hotels and rooms into the dimensions, retry held messages and report which were released."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, location)
    import_tables(
        warehouse, {table: inputs[table] for table in landing.MESSAGE_DIMENSIONS}
    )
    backfill_feed(
        inputs[BOOKING_FEED],
        warehouse,
        "held_messages",
        landing.resolve_messages,
        deliveries=1,
    )
    with warehouse.begin() as draft:
        held_messages = draft.read_or_empty(landing.HELD_MESSAGES)
        merge_dimensions(
            draft,
            inputs[STAGING],
            {table: draft.read(table) for table in (HOTEL, ROOM_TYPE)},
        )
        landing.release_held_messages(draft)
    retried_messages = landing.read_keyed_messages(draft).join(
        held_messages, "message_id", "semi"
    )
    return lookup_join(retried_messages, draft.read(HOTEL), [HOTEL.id]).selectExpr(
        "message_id", "booking_ref", "hotel_name", "NOT is_held AS released"
    )


def sync_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse if needed, then apply the change feed to its dimension, fact and bridge tables."""
    warehouse = Warehouse(spark, location)
    if not warehouse.snapshot().has(RESERVATION):
        build_from_staging(warehouse, Inputs(spark, data_dir)[STAGING], bridge=True)
    keys = (
        "booking_ref",
        "message_id",
        "reservation_id",
        "built_id",
        "customer_id",
        "reserved_room_id",
    )
    fact = read_synced(
        _run_feed_job(spark, data_dir, warehouse.location, current.track_warehouse)
    )
    return fact.select(*keys, "is_cancelled", "arrival_date", "departure_date", "adr")


def stream_current_bookings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the change feed and return the latest state of each booking that has not been deleted."""
    bookings = read_current(
        _run_feed_job(spark, data_dir, location, current.track_bookings),
        current.CURRENT_BOOKINGS,
    )
    return bookings.select(
        "booking_ref",
        "message_id",
        "changed_at",
        "hotel",
        "reservation_status",
        "adr",
        "message_count",
    )


def stream_customer_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the change feed and return one record per guest, with a stable surrogate key."""
    customers = current.read_live_customers(
        _run_feed_job(spark, data_dir, location, current.track_customers)
    )
    contact_columns = ("name", "c_email", "c_phone_no", "c_credit_last")
    return customers.select(
        "customer_id",
        "message_id",
        *contact_columns,
        "c_completed_book",
        "c_cancelled_book",
        "country_id",
    )


def stream_rooms_on_books(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the change feed and return expected nights and revenue by hotel and arrival month."""
    return _run_feed_job(
        spark, data_dir, location, current.track_rooms_on_books
    ).read_or_empty(current.ROOMS_ON_BOOKS)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the change feed and return hourly and rolling 24-hour activity for each change kind."""
    return _run_feed_job(
        spark, data_dir, location, activity.count_hourly_activity
    ).read_or_empty(activity.HOURLY_ACTIVITY)


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the change feed and return bookings cancelled within 24 hours of being made."""
    snapshot = _run_feed_job(
        spark, data_dir, location, activity.pair_quick_cancellations
    )
    return snapshot.read_or_empty(activity.QUICK_CANCELLATIONS)


def stream_change_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the change feed and return guest sessions, split by more than 30 minutes of inactivity."""
    sessions = read_current(
        _run_feed_job(spark, data_dir, location, activity.track_sessions),
        activity.GUEST_SESSIONS,
    )
    return sessions.select(
        "first_message_id", "started_at", "ended_at", "messages", "cancellations"
    )
