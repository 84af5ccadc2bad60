"""Append-only ingestion jobs: CSV files into staging, and change messages either raw or with dimension keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, shiftright, when
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.dates import elapsed_microseconds, microseconds, utc_date
from staymart.model import BOOKING_FEED, HOTEL, MARKET_SEGMENT, MEAL, ROOM_TYPE
from staymart.plans.extract import get_max_src_row, load_bookings
from staymart.plans.keys import resolve_dimension_keys
from staymart.schema import Field, Table
from staymart.sources.csv import CsvLayout, read_lines
from staymart.sources.files import Folder
from staymart.sources.warehouse import Draft, Snapshot, Warehouse
from staymart.streaming.sinks import (
    commit_each_batch,
    deduplicate_messages,
    create_stream_writer,
)
from staymart.updates.changes import is_delete

LANDED_MESSAGES = Table(
    "landed_messages",
    (*BOOKING_FEED.fields, Field("is_late", "boolean"), Field("change_date", "date")),
    BOOKING_FEED.key,
)

MESSAGE_DIMENSIONS = (HOTEL, ROOM_TYPE, MARKET_SEGMENT, MEAL)
RESOLVED_KEYS = ("hotel_id", "ms_id", "meal_id", "reserved_room_id", "assigned_room_id")
_RESOLVED_MESSAGE_FIELDS = (
    *BOOKING_FEED.fields,
    *(Field(key, "bigint") for key in RESOLVED_KEYS),
)
RESOLVED_MESSAGES = Table(
    "resolved_messages", _RESOLVED_MESSAGE_FIELDS, BOOKING_FEED.key
)
HELD_MESSAGES = Table("held_messages", _RESOLVED_MESSAGE_FIELDS, BOOKING_FEED.key)

# Write each day's messages in blocks of 2^20 consecutive IDs to avoid both small files and skew on high-volume days.
_LOG_MESSAGES_PER_FILE = 20


def ingest_csv_files(
    folder: str, warehouse: Warehouse, layout: CsvLayout = CsvLayout()
) -> DataStreamWriter:
    """Append each new booking file in ``folder`` to staging, routing malformed lines to the rejects table."""

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        load_bookings(draft, lines, get_max_src_row(draft), layout)

    return commit_each_batch(
        read_lines(warehouse.spark.readStream, folder),
        warehouse,
        "csv_ingest",
        process_batch,
    )


def land_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    late_after: timedelta = timedelta(hours=24),
) -> DataStreamWriter:
    """Deduplicate messages, flag those sent late, and append them to a table partitioned by UTC change date."""
    enriched = deduplicate_messages(messages).withColumns(
        {
            "is_late": elapsed_microseconds("changed_at", "sent_at")
            > microseconds(late_after),
            "change_date": utc_date("changed_at"),
        }
    )
    repartitioned = enriched.repartition(
        "change_date", shiftright("message_id", _LOG_MESSAGES_PER_FILE)
    )
    writer = create_stream_writer(repartitioned, warehouse, LANDED_MESSAGES.name)
    return (
        writer.format("parquet")
        .partitionBy("change_date")
        .option("path", _landed_path(warehouse))
    )


def read_landed_messages(warehouse: Warehouse) -> DataFrame:
    """Read the landed messages. Committed files are tracked by Spark's file sink log, not the warehouse manifest."""
    path = _landed_path(warehouse)
    if not Folder(warehouse.spark, path).names():
        return warehouse.snapshot().read_or_empty(LANDED_MESSAGES)
    return warehouse.spark.read.schema(LANDED_MESSAGES.ddl()).parquet(path)


def resolve_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    dimensions: Mapping[Table, DataFrame] | None = None,
) -> DataStreamWriter:
    """Look up hotel, segment, meal and room keys. Messages with an unknown reserved room go to ``HELD_MESSAGES``.

    If ``dimensions`` is omitted, each batch is resolved against the warehouse's current dimension tables.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _route_messages(draft, batch, dimensions or _read_message_dimensions(draft))

    return commit_each_batch(
        deduplicate_messages(messages.filter(~is_delete())),
        warehouse,
        RESOLVED_MESSAGES.name,
        process_batch,
    )


def release_held_messages(draft: Draft) -> None:
    """Retry key lookups for held messages against the draft's dimensions. Those with an unknown room remain held."""
    held_messages = draft.read_or_empty(HELD_MESSAGES).drop(*RESOLVED_KEYS)
    draft.drop(HELD_MESSAGES)
    _route_messages(draft, held_messages, _read_message_dimensions(draft))


def read_keyed_messages(tables: Snapshot) -> DataFrame:
    """Return the union of resolved and held messages, with an ``is_held`` flag."""
    resolved = tables.read_or_empty(RESOLVED_MESSAGES).withColumn("is_held", lit(False))
    return resolved.unionByName(
        tables.read_or_empty(HELD_MESSAGES).withColumn("is_held", lit(True))
    )


def _read_message_dimensions(tables: Snapshot) -> dict[Table, DataFrame]:
    return {table: tables.read(table) for table in MESSAGE_DIMENSIONS}


def _route_messages(
    draft: Draft, messages: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> None:
    status = when(isnull("reserved_room_id"), "held").otherwise("resolved")
    routes = {"resolved": [RESOLVED_MESSAGES], "held": [HELD_MESSAGES]}
    draft.write_split(
        RESOLVED_MESSAGES.conform(resolve_dimension_keys(messages, dimensions)),
        status,
        routes,
        append=True,
    )


def _landed_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/streams/{LANDED_MESSAGES.name}/table"
