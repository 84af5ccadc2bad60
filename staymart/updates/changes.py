"""Corrections to stored tables: booking changes, guest contact history and customer deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from staymart.concurrency import run_concurrently
from staymart.functions.bookings import guest_key
from staymart.functions.numbers import add_counts
from staymart.model import BOOKING_COLUMNS, CUSTOMER, RESERVATION
from staymart.operators.grouping import alias_columns, survivor
from staymart.operators.joins import lookup_join
from staymart.operators.timelines import build_scd2_versions
from staymart.plans.keys import stored_customer_match_key
from staymart.schema import Field, Table
from staymart.sources.warehouse import Draft
from staymart.updates.merges import INSERTED, KEPT, UPDATED

CUSTOMER_HISTORY = Table(
    "customer_history",
    (
        Field("guest_ref", "bigint"),
        Field("version_no", "bigint"),
        Field("phone_number", "string"),
        Field("country", "string"),
        Field("valid_from", "timestamp"),
        Field("valid_to", "timestamp"),
    ),
    key=("guest_ref", "version_no"),
)

CUSTOMER_REDIRECTS = Table(
    "customer_redirects",
    (Field("dropped_id", "bigint"), Field("surviving_id", "bigint")),
    key=("dropped_id",),
)

REKEYED_RESERVATION = RESERVATION.with_lineage(Field("old_customer_id", "bigint"))


def is_delete() -> Column:
    return col("change_kind") == "delete"


def latest_message(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of ``columns`` from the latest message by event time, regardless of order or duplicates."""
    return max_by(struct(*columns), struct("changed_at", "message_id"))


def apply_changes(staging: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply each booking's latest message to staging as an upsert or delete, and add an ``action`` column.

    Staging is joined only to the changed booking keys, so a batch small enough to broadcast avoids shuffling it.
    """
    messages = messages.withColumnRenamed("booking_ref", "src_row")
    changed_keys = messages.select("src_row").distinct()
    matched_keys = staging.join(changed_keys, "src_row", "semi").select(
        "src_row", lit(UPDATED).alias("action")
    )
    upserts = (
        messages.groupBy("src_row")
        .agg(latest_message(["change_kind", *BOOKING_COLUMNS]).alias("latest"))
        .select("src_row", "latest.*")
        .filter(~is_delete())
        .join(matched_keys, "src_row", "left")
        .fillna(INSERTED, "action")
    )
    unchanged = staging.join(changed_keys, "src_row", "anti").withColumn(
        "action", lit(KEPT)
    )
    return unchanged.unionByName(upserts.drop("change_kind"), allowMissingColumns=True)


def build_contact_history(messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each guest's phone and country. ``guest_ref`` is their first ``message_id``."""
    key = guest_key()
    contacts = (
        messages.filter(~is_delete())
        .dropna(subset=["name", "email"])
        .groupBy(*alias_columns(key), "changed_at")
        .agg(
            max_by(struct("phone_number", "country"), "message_id").alias("contact"),
            F.min("message_id").alias("guest_ref"),
        )
    )
    versions = build_scd2_versions(
        contacts, list(key), "changed_at", "contact", "guest_ref", timedelta(hours=1)
    )
    return versions.select(
        "guest_ref", "version_no", "contact.*", "valid_from", "valid_to"
    )


def build_customer_redirects(customers: DataFrame) -> DataFrame:
    """Map each duplicate customer ID to the surviving ID, the one with the most previous bookings."""
    match_key = stored_customer_match_key()
    candidates = (
        customers.dropna(subset=["c_first_name", "c_last_name"])
        .filter(col("c_email") != "")
        .withColumns(match_key)
    )
    surviving_id = survivor(
        [CUSTOMER.id], add_counts("c_completed_book", "c_cancelled_book"), CUSTOMER.id
    )[CUSTOMER.id]
    match_groups = candidates.groupBy(*match_key).agg(
        surviving_id.alias("surviving_id"), count("*").alias("copies")
    )
    return (
        lookup_join(
            candidates, match_groups.filter("copies > 1"), list(match_key), "inner"
        )
        .filter(col(CUSTOMER.id) != col("surviving_id"))
        .select(col(CUSTOMER.id).alias("dropped_id"), "surviving_id")
    )


def deduplicate_customers(
    draft: Draft, customers: DataFrame, reservations: DataFrame
) -> None:
    """Write the redirects, the deduplicated customers and the fact table rekeyed to the surviving IDs."""
    draft.write(CUSTOMER_REDIRECTS, build_customer_redirects(customers))
    redirects = draft.read(CUSTOMER_REDIRECTS).withColumnRenamed(
        "dropped_id", CUSTOMER.id
    )
    rekeyed = lookup_join(reservations, redirects, [CUSTOMER.id]).withColumns(
        {
            "old_customer_id": col(CUSTOMER.id),
            CUSTOMER.id: coalesce("surviving_id", CUSTOMER.id),
        }
    )
    run_concurrently(
        draft.warehouse.spark,
        lambda: draft.write(REKEYED_RESERVATION, rekeyed),
        lambda: draft.write(CUSTOMER, customers.join(redirects, CUSTOMER.id, "anti")),
    )
