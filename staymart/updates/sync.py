"""Apply booking changes (CDC) to an existing warehouse's dimensions, fact table and room bridge table.

A message's ``booking_ref`` is the ``src_row`` of a staged booking or the number of a new one. The fact table stores it
as ``src_row`` in both cases. Each batch writes only the rows that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from staymart.concurrency import run_concurrently
from staymart.model import (
    BOOKING_COLUMNS,
    BOOKING_VERSIONS,
    RESERVATION,
    RESERVATION_ROOM,
)
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import assign_surrogate_keys, get_max_key
from staymart.operators.pruning import build_key_range_predicate, build_key_prefilter
from staymart.plans.dimensions import DIMENSIONS
from staymart.plans.fact import build_bridge, build_reservation_rows
from staymart.schema import Table
from staymart.sources.scratch import materialise, scratch_scope
from staymart.sources.upserts import read_current, upsert
from staymart.sources.warehouse import ROW_LOCATION, PUBLISHED, Draft, Snapshot
from staymart.updates.changes import is_delete, latest_message
from staymart.updates.increments import (
    LAST_KEY_MARKER,
    extend_dimensions,
    guest_keys_table,
    get_max_reservation_key,
)

_GUEST_KEYS = guest_keys_table("changes")


def apply_messages(draft: Draft, messages: DataFrame) -> None:
    """Upsert or delete each booking's reservation from its latest message, unless a newer one was already applied.

    Dimension members are added from every message, including stale ones, so delivery order, batching and duplicates
    affect only the values of new surrogate keys. Invalid rows are flagged, never quarantined.
    """
    spark = draft.warehouse.spark
    with scratch_scope(spark):
        messages = materialise(messages, "messages")
        upsert_messages = messages.filter(~is_delete()).withColumnRenamed(
            "message_id", "src_row"
        )
        _, changes = run_concurrently(
            spark,
            lambda: extend_dimensions(
                draft, upsert_messages, _GUEST_KEYS, key_holders=DIMENSIONS
            ),
            lambda: _delete_superseded_bookings(draft, messages),
        )
        rows = materialise(
            build_reservation_rows(
                draft, changes.filter(~is_delete()), draft.read(_GUEST_KEYS)
            ),
            "fact-rows",
        )
        run_concurrently(
            spark,
            lambda: draft.write_checked(
                RESERVATION, rows, quarantine=False, append=True
            ),
            lambda: build_bridge(draft, rows.withColumn(PUBLISHED, lit(True))),
            lambda: upsert(draft, BOOKING_VERSIONS, changes),
        )
        draft.drop(_GUEST_KEYS)


def read_synced(tables: Snapshot) -> DataFrame:
    """Read the fact table with each reservation's ``booking_ref``, latest ``message_id`` (if any) and ``built_id``."""
    versions = read_current(tables, BOOKING_VERSIONS).select(
        "src_row", "message_id", "built_id"
    )
    built_id = when(isnull("message_id"), col(RESERVATION.id)).otherwise(
        col("built_id")
    )
    fact = lookup_join(tables.read(RESERVATION, lineage=True), versions, ["src_row"])
    return fact.withColumn("built_id", built_id).withColumnRenamed(
        "src_row", "booking_ref"
    )


def _delete_superseded_bookings(draft: Draft, messages: DataFrame) -> DataFrame:
    """Delete fact and bridge rows superseded by newer messages, and return those messages with reservation keys."""
    latest = latest_message(
        ["message_id", "changed_at", "change_kind", *BOOKING_COLUMNS]
    ).alias("latest")
    latest_messages = (
        messages.groupBy(col("booking_ref").alias("src_row"))
        .agg(latest)
        .select("src_row", "latest.*")
    )
    booking_refs = messages.select(col("booking_ref").alias("src_row"))
    in_key_range = build_key_range_predicate(
        draft.read_written(RESERVATION), booking_refs
    )

    message_version = struct("changed_at", "message_id")
    applied_versions = read_current(
        draft, BOOKING_VERSIONS, only=booking_refs, within=in_key_range
    )
    applied_versions = applied_versions.select(
        "src_row", message_version.alias("applied"), RESERVATION.id, "built_id"
    )
    newer_messages = latest_messages.join(applied_versions, "src_row", "left").filter(
        isnull("applied") | (message_version > col("applied"))
    )
    newer_messages = materialise(newer_messages, "newer-messages")
    changed_refs = newer_messages.select("src_row")
    prefilter = build_key_prefilter(
        draft.read_written(RESERVATION), changed_refs, col("src_row").cast("bigint")
    )

    def delete_superseded_rows(table: Table) -> DataFrame:
        rows = lookup_join(
            draft.read_built(table, placed=True, sieve=prefilter).filter(in_key_range),
            changed_refs,
            ["src_row"],
            "semi",
        )
        rows = materialise(
            rows.select(*ROW_LOCATION, "src_row", RESERVATION.id), "superseded"
        )
        draft.retire(table, rows)
        return rows

    max_key = get_max_reservation_key(draft)
    superseded, _ = run_concurrently(
        draft.warehouse.spark,
        lambda: delete_superseded_rows(RESERVATION),
        lambda: delete_superseded_rows(RESERVATION_ROOM),
    )
    stored_ids = superseded.groupBy("src_row").agg(
        F.min(RESERVATION.id).alias("stored_id")
    )
    keyed = newer_messages.join(stored_ids, "src_row", "left").withColumns(
        {
            RESERVATION.id: coalesce(RESERVATION.id, "stored_id"),
            "built_id": when(isnull("applied"), col("stored_id")).otherwise(
                col("built_id")
            ),
        }
    )
    new_bookings = assign_surrogate_keys(
        keyed.filter(isnull(RESERVATION.id)), RESERVATION.id, ["src_row"], max_key
    )
    changes = materialise(
        keyed.filter(isnotnull(RESERVATION.id)).unionByName(new_bookings), "changes"
    )
    draft.marks[LAST_KEY_MARKER] = max(
        max_key, get_max_key(changes.select(RESERVATION.id))
    )
    return changes
