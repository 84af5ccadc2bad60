"""Views over the stored warehouse: Spark SQL temp views, and the fact table joined to its dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from staymart.functions.bookings import repaired_country
from staymart.functions.folding import match_key
from staymart.functions.numbers import sum_money
from staymart.model import (
    COUNTRY,
    CUSTOMER,
    HOTEL,
    RESERVATION,
    RESERVATION_ROOM,
    ROOM_ROLES,
    ROOM_TYPE,
    STAGING,
)
from staymart.operators.joins import lookup_join
from staymart.plans.build import DERIVED_TABLES
from staymart.plans.extract import rejected_lines_table
from staymart.plans.members import TEXT_DIMENSIONS, rejected_values_table
from staymart.sources.warehouse import Snapshot


def register_views(snapshot: Snapshot) -> None:
    """Register a temp view for each table in the snapshot, and for its quarantined, flagged and rejected records."""
    for table in (STAGING, COUNTRY, *DERIVED_TABLES):
        sources = (
            table,
            table.quarantine,
            table.flagged,
            rejected_lines_table(table),
            rejected_values_table(table),
        )
        for source in filter(snapshot.has, sources):
            snapshot.read(source, lineage=source != table).createOrReplaceTempView(
                source.name
            )


def denormalise_reservations(
    snapshot: Snapshot, customer_columns: Sequence[str] = ("c_email", "c_phone_no")
) -> DataFrame:
    """Join each reservation to its hotel, room codes, segment, channel, meal, customer type and ``customer_columns``."""
    customers = snapshot.read(CUSTOMER, lineage=True).select(
        CUSTOMER.id, *customer_columns
    )
    joined = lookup_join(
        snapshot.read(RESERVATION, lineage=True), customers, [CUSTOMER.id]
    )

    rooms = snapshot.read(ROOM_TYPE)
    reserved = rooms.selectExpr(
        "room_id AS reserved_room_id", "room_code AS reserved_room_code", "hotel_id"
    )
    assigned = rooms.selectExpr(
        "room_id AS assigned_room_id", "room_code AS assigned_room_code"
    )
    joined = lookup_join(
        lookup_join(joined, reserved, ["reserved_room_id"]),
        assigned,
        ["assigned_room_id"],
    )

    for table, (_, label_column) in TEXT_DIMENSIONS.items():
        joined = lookup_join(
            joined, snapshot.read(table).select(table.id, label_column), [table.id]
        )
    return joined


def read_loaded_bookings(snapshot: Snapshot) -> DataFrame:
    """Return each staged booking with its country name and the parsed status date from the fact table.

    Useful as a quick check that an export was parsed correctly: a wrong date format leaves all dates null.
    """
    status_dates = snapshot.read_built(RESERVATION).select(
        "src_row", "reservation_status_date"
    )
    country_names = snapshot.read(COUNTRY).select(
        match_key(COUNTRY.id).alias("country_key"), "country_name"
    )
    with_country = lookup_join(
        snapshot.read(STAGING),
        country_names,
        {"country_key": match_key(repaired_country())},
    )
    return with_country.drop("reservation_status_date").join(status_dates, "src_row")


def read_room_bridge(snapshot: Snapshot) -> DataFrame:
    """Return the room bridge table with both room codes, flagging rows where the room type changed."""
    bridge = snapshot.read(RESERVATION_ROOM, lineage=True)
    for role in ROOM_ROLES:
        codes = snapshot.read(ROOM_TYPE).selectExpr(
            f"room_id AS {role}_room", f"room_code AS {role}_code"
        )
        bridge = lookup_join(bridge, codes, [f"{role}_room"])
    room_changed = (col("reserved_room") != col("assigned_room")).alias("room_changed")
    return bridge.select(
        "src_row",
        *RESERVATION_ROOM.columns,
        "reserved_code",
        "assigned_code",
        room_changed,
    )


def compute_hotel_totals(snapshot: Snapshot) -> DataFrame:
    """Compute fact table control totals per hotel, for reconciling two builds of the same input."""
    rooms = snapshot.read(ROOM_TYPE).selectExpr(
        "room_id AS reserved_room_id", "hotel_id"
    )
    totals = (
        lookup_join(snapshot.read(RESERVATION), rooms, ["reserved_room_id"])
        .groupBy("hotel_id")
        .agg(
            count("*").alias("reservations"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("reserved_room_id").alias("room_types"),
            sum_money("adr").alias("adr_total"),
        )
    )
    return lookup_join(totals, snapshot.read(HOTEL), [HOTEL.id]).select(
        "hotel_name", *totals.columns[1:]
    )
