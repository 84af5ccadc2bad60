"""Streaming jobs that maintain the current state of the warehouse, bookings, customers and rooms on the books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from staymart.concurrency import run_concurrently
from staymart.functions.bookings import (
    arrival_date,
    booked_nights,
    previous_booking_count,
    guest_key,
)
from staymart.functions.folding import unaccented_lower
from staymart.functions.numbers import MONEY_TYPE, sum_money
from staymart.model import (
    BOOKING_COLUMNS,
    BOOKING_FEED,
    BOOKING_FIELDS,
    CUSTOMER,
    RESERVATION,
)
from staymart.operators.grouping import (
    alias_columns,
    pick_survivors,
    sum_columns,
    union_all,
)
from staymart.operators.numbering import assign_surrogate_keys
from staymart.operators.pruning import build_key_range_predicate
from staymart.plans.customers import GUEST_COLUMNS, customer_columns
from staymart.schema import Field, Table
from staymart.sources.scratch import materialise
from staymart.sources.upserts import read_current, upsert
from staymart.sources.warehouse import Draft, Snapshot, Warehouse
from staymart.streaming.sinks import commit_each_batch, deduplicate_messages
from staymart.updates.changes import is_delete, latest_message
from staymart.updates.sync import apply_messages

_LATEST_MESSAGE_FIELDS = tuple(
    BOOKING_FEED[name] for name in ("booking_ref", "message_id", "changed_at")
)

CURRENT_BOOKINGS = Table(
    "current_bookings",
    (*_LATEST_MESSAGE_FIELDS, *BOOKING_FIELDS, Field("message_count", "bigint")),
    key=("booking_ref",),
)

# The guest key is a struct so that joins are null-safe for guests with no name or email.
_GUEST_KEY_FIELD = Field("guest", "struct<name_key:string,email_key:string>")
LIVE_CUSTOMERS = Table(
    "live_customers",
    (
        _GUEST_KEY_FIELD,
        Field("message_id", "bigint"),
        CUSTOMER["name"],
        *CUSTOMER.fields[1:],
    ),
    key=("guest",),
)
LIVE_CUSTOMER_KEYS = Table(
    "live_customer_keys", (_GUEST_KEY_FIELD, CUSTOMER[CUSTOMER.id]), key=("guest",)
)
_LAST_CUSTOMER_KEY_MARKER = f"{LIVE_CUSTOMERS.name}:last_key"

_ON_BOOKS_KEY_FIELDS = (Field("hotel_key", "string"), Field("arrival_month", "date"))
_ON_BOOKS_MEASURE_FIELDS = (
    Field("bookings", "bigint"),
    Field("nights", "bigint"),
    Field("revenue", MONEY_TYPE),
)
ROOMS_ON_BOOKS = Table(
    "rooms_on_books",
    (*_ON_BOOKS_KEY_FIELDS, *_ON_BOOKS_MEASURE_FIELDS),
    key=("hotel_key", "arrival_month"),
)

# Each booking's contribution to ROOMS_ON_BOOKS. Closed and deleted bookings remain as tombstones that contribute
# nothing, so older messages that arrive late are ignored.
BOOK_ENTRIES = Table(
    "book_entries",
    (*_LATEST_MESSAGE_FIELDS, *_ON_BOOKS_KEY_FIELDS, *_ON_BOOKS_MEASURE_FIELDS),
    key=("booking_ref",),
)


def track_warehouse(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply the change feed to an existing warehouse. Each batch updates the dimensions, fact and bridge atomically."""
    return commit_each_batch(messages, warehouse, RESERVATION.name, apply_messages)


def track_bookings(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each booking's latest state and message count, removing bookings whose latest message is a delete.

    Duplicates cannot change which message is latest, so full messages are aggregated without deduplication. Only
    the IDs are deduplicated, for the count. Those rows have a null timestamp and are never selected as the latest.
    """
    count_rows = deduplicate_messages(messages, "booking_ref").select(
        "booking_ref", lit(True).alias("counts")
    )
    latest = latest_message(
        ["message_id", "changed_at", "change_kind", *BOOKING_COLUMNS]
    )
    bookings = (
        messages.unionByName(count_rows, allowMissingColumns=True)
        .groupBy("booking_ref")
        .agg(latest.alias("latest"), count("counts").alias("message_count"))
        .select("booking_ref", "latest.*", "message_count")
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        upsert(draft, CURRENT_BOOKINGS, batch, deleted=is_delete())

    return commit_each_batch(
        bookings, warehouse, CURRENT_BOOKINGS.name, process_batch
    ).outputMode("update")


def track_customers(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the record with the most previous bookings for each guest, under a stable surrogate key.

    The state store holds each guest's record, so batches read no stored tables. Duplicate messages do not change the
    surviving record. A guest is new if all their messages share one batch timestamp, and is assigned the next key.
    """
    candidates = messages.filter(~is_delete()).select(
        "message_id", *GUEST_COLUMNS, current_timestamp().alias("batch_time")
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    survivors = pick_survivors(
        candidates,
        {"guest": struct(*alias_columns(guest_key()))},
        previous_booking_count(),
        "message_id",
        is_new,
    )
    customers = survivors.select(
        "guest", "is_new", "message_id", "name", *alias_columns(customer_columns())
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        updates = materialise(batch, "guests")
        last_key = draft.marks.get(_LAST_CUSTOMER_KEY_MARKER, 0)
        new_customers = updates.filter("is_new")
        draft.write(
            LIVE_CUSTOMER_KEYS,
            assign_surrogate_keys(new_customers, CUSTOMER.id, ["message_id"], last_key),
            append=True,
        )
        upsert(draft, LIVE_CUSTOMERS, updates)
        draft.marks[_LAST_CUSTOMER_KEY_MARKER] = last_key + new_customers.count()

    return commit_each_batch(
        customers, warehouse, LIVE_CUSTOMERS.name, process_batch
    ).outputMode("update")


def read_live_customers(snapshot: Snapshot) -> DataFrame:
    return read_current(snapshot, LIVE_CUSTOMERS).join(
        snapshot.read_or_empty(LIVE_CUSTOMER_KEYS), "guest"
    )


def track_rooms_on_books(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain open bookings, nights and revenue by hotel and arrival month.

    The summary is updated incrementally: each batch retracts its bookings' previous entries and adds the new ones,
    without re-aggregating other bookings. The entries and the summary are committed atomically.
    """
    measure_columns = [field.name for field in _ON_BOOKS_MEASURE_FIELDS]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch = materialise(batch, "entries")
        booking_refs = batch.select("booking_ref")
        in_key_range = build_key_range_predicate(
            draft.read_or_empty(BOOK_ENTRIES), booking_refs
        )
        old_entries = materialise(
            read_current(
                draft, BOOK_ENTRIES, only=booking_refs.distinct(), within=in_key_range
            ),
            "old-entries",
        )
        latest = (
            old_entries.unionByName(batch)
            .groupBy("booking_ref")
            .agg(latest_message(BOOK_ENTRIES.columns).alias("entry"))
        )
        new_entries = latest.select("entry.*")
        retractions = old_entries.withColumns(
            {name: -col(name) for name in measure_columns}
        )
        contributions = (draft.read_or_empty(ROOMS_ON_BOOKS), retractions, new_entries)
        summary = (
            union_all(df.select(*ROOMS_ON_BOOKS.columns) for df in contributions)
            .filter(col("bookings") != 0)
            .groupBy(*ROOMS_ON_BOOKS.key)
            .agg(
                *sum_columns("bookings", "nights"),
                sum_money("revenue").alias("revenue"),
            )
            .filter(col("bookings") > 0)
        )
        run_concurrently(
            warehouse.spark,
            lambda: draft.write(ROOMS_ON_BOOKS, summary),
            lambda: upsert(draft, BOOK_ENTRIES, new_entries),
        )

    return commit_each_batch(
        _build_book_entries(messages), warehouse, ROOMS_ON_BOOKS.name, process_batch
    )


def _build_book_entries(messages: DataFrame) -> DataFrame:
    enriched = messages.withColumns(
        {
            "hotel_key": unaccented_lower("hotel"),
            "arrival_month": trunc(arrival_date(), "month"),
            "nights": booked_nights(null_as_zero=True),
        }
    )
    is_open = (
        ~is_delete()
        & (col("is_canceled") == 0)
        & isnotnull("hotel_key")
        & isnotnull("arrival_month")
    )
    measures = {
        "bookings": when(is_open, 1).otherwise(0),
        "revenue": col("adr") * col("nights"),
    }
    return BOOK_ENTRIES.conform(enriched.withColumns(measures))
