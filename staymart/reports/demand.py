"""Room demand reports: occupancy, booking pace, lead times and room type changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    lead,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
)

from staymart.functions.numbers import add_counts
from staymart.operators.joins import lookup_join
from staymart.reports.stays import is_stay, share_of_total, with_hotel


def nightly_occupancy(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count occupied rooms and guests per hotel and night, with a seven-night moving average of rooms.

    Includes nights with zero occupancy. Uses a running sum of arrival and departure deltas, so the cost of
    processing a stay does not depend on its length.
    """
    party_size = add_counts(
        "guest_adults", "guest_children", "guest_babies", null_as_zero=True
    )
    stay_events = expr("stack(2, arrival_date, 1, departure_date, -1) AS (day, step)")
    daily_deltas = (
        with_hotel(reservations.filter(is_stay()), rooms)
        .select("hotel_id", party_size.alias("party"), stay_events)
        .groupBy("hotel_id", "day")
        .agg(
            F.sum("step").alias("rooms"),
            F.sum(col("step") * col("party")).alias("guests"),
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("day")
    running_totals = {
        measure: F.sum(measure).over(hotel_window) for measure in ("rooms", "guests")
    }
    occupancy = daily_deltas.withColumns(
        running_totals | {"until": lead("day").over(hotel_window)}
    )
    rolling_window = Window.partitionBy("hotel_id").orderBy("night").rowsBetween(-6, 0)
    night = explode(sequence("day", date_sub("until", 1))).alias("night")
    return occupancy.select("hotel_id", night, "rooms", "guests").withColumn(
        "rooms_avg_7", avg("rooms").over(rolling_window)
    )


def booking_pace(
    reservations: DataFrame,
    rooms: DataFrame,
    horizons: Sequence[int] = (0, 7, 30, 90, 180),
) -> DataFrame:
    """Count on-the-books reservations per hotel and arrival date as of each horizon, in days before arrival."""

    def count_on_books(days_before: int) -> Column:
        as_of_date = date_sub("arrival_date", days_before)
        already_cancelled = coalesce(
            col("is_cancelled") & (col("reservation_status_date") <= as_of_date),
            lit(False),
        )
        active_count = count_if(
            (col("booking_date") <= as_of_date) & ~already_cancelled
        )
        return struct(
            lit(days_before).alias("days_before"), active_count.alias("on_books")
        )

    return (
        with_hotel(
            reservations.dropna(
                subset=["booking_date", "arrival_date", "is_cancelled"]
            ),
            rooms,
        )
        .groupBy("hotel_id", "arrival_date")
        .agg(
            array(*map(count_on_books, horizons)).alias("views"),
            count_if(~col("is_cancelled")).alias("final_arrivals"),
        )
        .select("hotel_id", "arrival_date", inline("views"), "final_arrivals")
    )


def lead_times(reservations: DataFrame) -> DataFrame:
    """Compute exact lead time statistics per segment and cancellation status from a histogram of days."""
    return (
        reservations.withColumn("days", datediff("arrival_date", "booking_date"))
        .filter(col("days") >= 0)
        .groupBy("ms_id", "is_cancelled", "days")
        .count()
        .groupBy("ms_id", "is_cancelled")
        .agg(
            F.sum("count").alias("reservations"),
            (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
            percentile("days", 0.5, col("count")).alias("median_days"),
            percentile("days", 0.9, col("count")).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def room_type_changes(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute reservation count, share and mean rate for each pair of reserved and assigned room types."""
    assignments = (
        reservations.filter(~col("is_cancelled"))
        .groupBy("reserved_room_id", "assigned_room_id")
        .agg(
            count("*").alias("reservations"),
            try_divide(F.sum("adr").cast("double"), count("adr")).alias("mean_adr"),
        )
    )
    reserved_rooms = rooms.selectExpr(
        "room_id AS reserved_room_id", "room_code AS reserved_code", "hotel_id"
    )
    assigned_rooms = rooms.selectExpr(
        "room_id AS assigned_room_id", "room_code AS assigned_code"
    )
    assignments = lookup_join(
        assignments, reserved_rooms, ["reserved_room_id"], "inner"
    )
    return lookup_join(
        assignments, assigned_rooms, ["assigned_room_id"], "inner"
    ).select(
        "reserved_room_id",
        "assigned_room_id",
        "hotel_id",
        "reserved_code",
        "assigned_code",
        "reservations",
        share_of_total("reservations", "reserved_room_id").alias("reserved_share"),
        "mean_adr",
    )
