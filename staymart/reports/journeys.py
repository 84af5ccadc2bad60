"""Customer journey reports that relate each reservation to the same customer's other reservations.

A single customer, such as a tour operator, can heavily skew the fact table. To avoid self-joins and large window
partitions, reservations are reduced to a daily timeline per customer and the window results are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    isnull,
    lag,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from staymart.functions.numbers import sum_money
from staymart.operators.grouping import alias_columns
from staymart.operators.joins import lookup_join
from staymart.operators.timelines import PRECEDING_ROWS, assign_island_ids
from staymart.reports.stays import is_stay, revenue, with_hotel
from staymart.sources.scratch import materialise


def prior_bookings(reservations: DataFrame) -> DataFrame:
    """For each reservation, count the customer's other reservations completed or cancelled before its booking date."""
    customer_reservations = reservations.dropna(subset="customer_id")
    events_expr = "stack(2, reservation_status_date, is_cancelled, false, booking_date, NULL, true) AS (day, outcome, books)"
    daily_counts = (
        customer_reservations.selectExpr("customer_id", events_expr)
        .dropna(subset="day")
        .groupBy("customer_id", "day")
        .agg(
            count_if(~col("outcome")).alias("completed"),
            count_if("outcome").alias("cancelled"),
            bool_or("books").alias("books"),
        )
    )
    prior_days_window = (
        Window.partitionBy("customer_id").orderBy("day").rowsBetween(*PRECEDING_ROWS)
    )
    # Latest completion date after excluding one of the current day's completions.
    second_latest_date = when(col("completed") > 1, col("day")).when(
        col("completed") == 1, col("latest")
    )
    customer_history = (
        daily_counts.withColumn(
            "latest",
            F.max(when(col("completed") > 0, col("day"))).over(prior_days_window),
        )
        .select(
            "customer_id",
            col("day").alias("booking_date"),
            "books",
            "latest",
            F.max(second_latest_date).over(prior_days_window).alias("runner_up"),
            zeroifnull(F.sum("completed").over(prior_days_window)).alias(
                "completed_before"
            ),
            zeroifnull(F.sum("cancelled").over(prior_days_window)).alias(
                "cancelled_before"
            ),
        )
        .filter("books")
    )

    # A reservation whose status date precedes its booking date appears in its own history and must be excluded.
    own_outcome = when(
        col("reservation_status_date") < col("booking_date"), col("is_cancelled")
    )
    counts_as_completed = own_outcome.eqNullSafe(False)
    counts_as_cancelled = own_outcome.eqNullSafe(True)
    is_latest = counts_as_completed & (col("reservation_status_date") == col("latest"))
    return lookup_join(
        customer_reservations,
        customer_history,
        ["customer_id", "booking_date"],
        "inner",
    ).select(
        "reservation_id",
        "customer_id",
        (col("completed_before") - counts_as_completed.cast("int")).alias(
            "prior_completed"
        ),
        (col("cancelled_before") - counts_as_cancelled.cast("int")).alias(
            "prior_cancelled"
        ),
        when(is_latest, col("runner_up"))
        .otherwise(col("latest"))
        .alias("last_completed_date"),
    )


def overlapping_stays(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find each customer's overlapping stays, with overlap counts across all hotels and within the same hotel.

    The overlap count is the number of stays that start before this one ends, minus those that end on or before
    its arrival date, minus one for the stay itself.
    """
    customer_stays = with_hotel(
        reservations.filter(is_stay()).dropna(subset="customer_id"),
        rooms,
        keep_unknown=True,
    )
    # Wrap hotel_id in a struct to make the join key null-safe, so stays with an unknown hotel are not dropped.
    stays = customer_stays.withColumn("place", struct("hotel_id"))
    daily_counts = (
        stays.selectExpr(
            "customer_id",
            "place",
            "stack(2, arrival_date, true, departure_date, false) AS (day, begins)",
        )
        .groupBy("customer_id", "place", "day")
        .agg(count_if("begins").alias("begun"), count_if(~col("begins")).alias("ended"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("day"))
    customer_hotel_window = Window.partitionBy("customer_id", "place").orderBy(
        unix_date("day")
    )
    sum_exprs = {}
    for scope, window in {
        "anywhere": customer_window,
        "here": customer_hotel_window,
    }.items():
        prior_days_window = window.rangeBetween(*PRECEDING_ROWS)
        sum_exprs[f"begun_{scope}"] = zeroifnull(F.sum("begun").over(prior_days_window))
        sum_exprs[f"ended_{scope}"] = F.sum("ended").over(window)
    running_totals = materialise(
        daily_counts.select("customer_id", "place", "day", *alias_columns(sum_exprs)),
        "stay-calendar",
    )

    stays_with_counts = stays
    for event, date_column in {
        "begun": "departure_date",
        "ended": "arrival_date",
    }.items():
        event_totals = running_totals.selectExpr(
            "customer_id",
            "place",
            f"day AS {date_column}",
            f"{event}_anywhere",
            f"{event}_here",
        )
        stays_with_counts = lookup_join(
            stays_with_counts,
            event_totals,
            ["customer_id", "place", date_column],
            "inner",
            key_source=stays,
        )
    return stays_with_counts.selectExpr(
        "reservation_id",
        "customer_id",
        "begun_anywhere - ended_anywhere - 1 AS overlap_count",
        "IF(hotel_id IS NULL, 0, begun_here - ended_here - 1) AS same_hotel_count",
    ).filter("overlap_count > 0")


def merge_stays_into_trips(reservations: DataFrame) -> DataFrame:
    """Merge each customer's overlapping and back-to-back stays into trips, with days since the previous trip."""
    arrivals = (
        reservations.filter(is_stay())
        .dropna(subset="customer_id")
        .groupBy("customer_id", "arrival_date")
        .agg(
            F.max("departure_date").alias("departure_date"),
            count("*").alias("stays"),
            F.sum(revenue()).alias("earned"),
        )
    )
    previous_end = lag("trip_end").over(
        Window.partitionBy("customer_id").orderBy("trip_no")
    )
    return (
        assign_island_ids(
            arrivals, ["customer_id"], "arrival_date", col("departure_date"), "trip_no"
        )
        .groupBy("customer_id", col("trip_no").cast("int").alias("trip_no"))
        .agg(
            F.min("arrival_date").alias("trip_start"),
            F.max("departure_date").alias("trip_end"),
            F.sum("stays").alias("stays"),
            sum_money("earned").alias("revenue"),
        )
        .withColumn("days_since_last", datediff("trip_start", previous_end))
    )


def next_bookings(reservations: DataFrame) -> DataFrame:
    """Find the customer's next booking after each cancellation, with days to rebook and the change in rate.

    A reservation with out-of-order dates could match itself, so the first two bookings after each date are kept.
    """
    cancellations = reservations.filter("is_cancelled").dropna(
        subset=["customer_id", "reservation_status_date"]
    )
    same_day_window = Window.partitionBy("customer_id", "booking_date").orderBy(
        "reservation_id"
    )
    # Spark also applies this window group limit map-side, before the shuffle.
    candidate_bookings = (
        reservations.dropna(subset=["customer_id", "booking_date"])
        .withColumn("place", row_number().over(same_day_window))
        .filter(col("place") <= 2)
        .selectExpr(
            "customer_id",
            "booking_date AS day",
            "struct(booking_date, reservation_id, adr) AS booking",
        )
    )
    cancellation_dates = cancellations.selectExpr(
        "customer_id", "reservation_status_date AS day"
    ).distinct()
    descending_window = Window.partitionBy("customer_id").orderBy(
        desc("day"), desc_nulls_first("booking.reservation_id")
    )
    later_bookings_window = descending_window.rowsBetween(*PRECEDING_ROWS)
    next_booking_lookup = (
        candidate_bookings.unionByName(cancellation_dates, allowMissingColumns=True)
        .withColumn("first", F.min("booking").over(later_bookings_window))
        .withColumn(
            "second",
            F.min(when(isnotnull("booking"), col("first"))).over(later_bookings_window),
        )
        .filter(isnull("booking") & isnotnull("first"))
        .selectExpr("customer_id", "day AS reservation_status_date", "first", "second")
    )
    next_booking = expr("IF(first.reservation_id = reservation_id, second, first)")
    return lookup_join(
        cancellations, next_booking_lookup, ["customer_id", "reservation_status_date"]
    ).select(
        "reservation_id",
        next_booking["reservation_id"].alias("next_reservation_id"),
        datediff(next_booking["booking_date"], "reservation_status_date").alias(
            "days_to_rebook"
        ),
        (next_booking["adr"] - col("adr")).alias("adr_change"),
    )
