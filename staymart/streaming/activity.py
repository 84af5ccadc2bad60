"""Event-time streaming jobs: hourly activity, quick cancellations and guest sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.bookings import guest_key
from staymart.functions.dates import (
    elapsed_microseconds,
    floor_time,
    microseconds,
    shift_time,
)
from staymart.functions.numbers import MONEY_TYPE, sum_money
from staymart.operators.grouping import alias_columns, sum_columns
from staymart.operators.repeats import drop_repeats
from staymart.operators.timelines import assign_island_ids
from staymart.schema import Field, Table
from staymart.sources.scratch import materialise
from staymart.sources.upserts import read_current, upsert
from staymart.sources.warehouse import Draft, Warehouse
from staymart.streaming.sinks import commit_each_batch, deduplicate_messages

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    (
        Field("hour_start", "timestamp"),
        Field("change_kind", "string"),
        Field("messages", "bigint"),
        Field("bookings", "bigint"),
        Field("adr_total", MONEY_TYPE),
        Field("messages_24h", "bigint"),
    ),
    key=("hour_start", "change_kind"),
)

QUICK_CANCELLATIONS = Table(
    "quick_cancellations",
    (
        Field("new_message_id", "bigint"),
        Field("cancel_message_id", "bigint"),
        Field("booking_ref", "bigint"),
        Field("booked_at", "timestamp"),
        Field("cancelled_at", "timestamp"),
        Field("hotel", "string"),
        Field("adr", "decimal(10,2)"),
    ),
    key=("new_message_id", "cancel_message_id"),
)

GUEST_SESSIONS = Table(
    "guest_sessions",
    (
        Field("name_key", "string"),
        Field("email_key", "string"),
        Field("first_message_id", "bigint"),
        Field("started_at", "timestamp"),
        Field("ended_at", "timestamp"),
        Field("messages", "bigint"),
        Field("cancellations", "bigint"),
    ),
    key=("first_message_id",),
    # Parquet has no statistics for Spark timestamps, so also store the end time as epoch seconds for data skipping.
    lineage=(Field("ended_second", "bigint"),),
)

_HOUR = timedelta(hours=1)
_GUEST_KEY = ("name_key", "email_key")


def count_hourly_activity(
    messages: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Aggregate messages by UTC hour and change kind, with a rolling 24-hour message count.

    Late messages update the hours they belong to. A booking is counted only on its first occurrence per hour and
    kind, which makes the distinct count additive across micro-batches.
    """
    hourly_messages = messages.withColumn("hour_start", floor_time("changed_at", _HOUR))
    key = HOURLY_ACTIVITY.key
    new_messages = deduplicate_messages(hourly_messages, *key, "adr")
    new_bookings = drop_repeats(
        hourly_messages.select(*key, "booking_ref"), *key, "booking_ref"
    )
    increments = new_messages.selectExpr(
        *key, "1 AS messages", "0 AS bookings", "adr AS adr_total"
    ).unionByName(
        new_bookings.selectExpr(
            *key, "0 AS messages", "1 AS bookings", "NULL AS adr_total"
        )
    )
    kind_window = Window.partitionBy("change_kind").orderBy(unix_micros("hour_start"))
    rolling_24h_window = kind_window.rangeBetween(-microseconds(23 * _HOUR), 0)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        hourly_totals = (
            draft.read_or_empty(HOURLY_ACTIVITY)
            .unionByName(batch, allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                *sum_columns("messages", "bookings"),
                sum_money("adr_total").alias("adr_total"),
            )
        )
        draft.write(
            HOURLY_ACTIVITY,
            hourly_totals.withColumn(
                "messages_24h", F.sum("messages").over(rolling_24h_window)
            ),
        )

    return commit_each_batch(increments, warehouse, HOURLY_ACTIVITY.name, process_batch)


def pair_quick_cancellations(
    messages: DataFrame, warehouse: Warehouse, within: timedelta = 24 * _HOUR
) -> DataStreamWriter:
    """Append a row for each new booking and each cancellation that follows it ``within`` the given interval.

    Messages may arrive in either order. The stream-stream join key is the booking plus a time bucket, so only
    messages close in event time are compared.
    """
    kind = col("change_kind")
    time_bucket = floor_time("changed_at", within)
    bookings = deduplicate_messages(
        messages.filter(kind == "new"), "booking_ref", "changed_at", "hotel", "adr"
    ).select(
        col("message_id").alias("new_message_id"),
        "booking_ref",
        col("changed_at").alias("booked_at"),
        "hotel",
        "adr",
        explode(array(time_bucket, shift_time(time_bucket, within))).alias("slot"),
    )
    cancellations = deduplicate_messages(
        messages.filter(kind == "cancel"), "booking_ref", "changed_at"
    ).select(
        col("message_id").alias("cancel_message_id"),
        "booking_ref",
        col("changed_at").alias("cancelled_at"),
        time_bucket.alias("slot"),
    )
    is_within_interval = elapsed_microseconds("booked_at", "cancelled_at").between(
        0, microseconds(within)
    )
    pairs = bookings.join(cancellations, ["booking_ref", "slot"]).filter(
        is_within_interval
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        draft.write(QUICK_CANCELLATIONS, batch, append=True)

    return commit_each_batch(pairs, warehouse, QUICK_CANCELLATIONS.name, process_batch)


def track_sessions(
    messages: DataFrame, warehouse: Warehouse, gap: timedelta = _HOUR / 2
) -> DataStreamWriter:
    """Sessionize each guest's messages by an inactivity ``gap``. A late message may merge two sessions.

    Messages in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated. This limits
    skew: each guest contributes at most one row per bucket to the merge with stored sessions. Stored sessions that
    ended more than ``gap`` before the batch's earliest message are not read.
    """
    guest_messages = messages.dropna(subset=["name", "email"])
    single_message_sessions = deduplicate_messages(
        guest_messages, "name", "email", "changed_at", "change_kind"
    ).select(
        *alias_columns(guest_key()),
        col("message_id").alias("first_message_id"),
        col("changed_at").alias("started_at"),
        col("changed_at").alias("ended_at"),
        lit(1).alias("messages"),
        (col("change_kind") == "cancel").cast("int").alias("cancellations"),
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        buckets = batch.groupBy(*_GUEST_KEY, floor_time("started_at", gap)).agg(
            *alias_columns(_session_aggregates())
        )
        incoming = materialise(buckets.select(*GUEST_SESSIONS.columns), "session-slots")
        (cutoff,) = incoming.agg(
            F.min(unix_seconds(shift_time("started_at", -gap)))
        ).first()
        existing = read_current(
            draft,
            GUEST_SESSIONS,
            incoming.select(*_GUEST_KEY),
            within=col("ended_second") >= cutoff,
        )
        updates = _merge_sessions(existing, incoming, gap).withColumn(
            "ended_second", unix_seconds("ended_at")
        )
        upsert(
            draft,
            GUEST_SESSIONS,
            updates,
            deleted=col("absorbed"),
            order="ended_second",
        )

    return commit_each_batch(
        single_message_sessions, warehouse, GUEST_SESSIONS.name, process_batch
    )


def _merge_sessions(
    existing: DataFrame, incoming: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and extended sessions, plus the existing sessions merged into them, flagged as ``absorbed``."""
    sessions = existing.withColumn("is_fresh", lit(False)).unionByName(
        incoming.withColumn("is_fresh", lit(True))
    )
    window = Window.partitionBy(*_GUEST_KEY, "session_no")
    key = GUEST_SESSIONS.id
    aggregates = {
        name: expr.over(window)
        for name, expr in _session_aggregates().items()
        if name != key
    }
    flags = {
        "absorbed": col(key) > F.min(key).over(window),
        "changed": bool_or("is_fresh").over(window),
    }
    return (
        assign_island_ids(
            sessions,
            _GUEST_KEY,
            "started_at",
            shift_time("ended_at", gap),
            "session_no",
        )
        .withColumns(aggregates | flags)
        .filter("changed AND NOT (is_fresh AND absorbed)")
    )


def _session_aggregates() -> dict[str, Column]:
    return {
        "first_message_id": F.min("first_message_id"),
        "started_at": F.min("started_at"),
        "ended_at": F.max("ended_at"),
        "messages": F.sum("messages"),
        "cancellations": F.sum("cancellations"),
    }
