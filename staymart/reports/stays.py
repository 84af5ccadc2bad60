"""Shared report helpers for filtering stays, computing revenue and looking up hotels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, try_divide

from staymart.operators.joins import lookup_join


def is_stay() -> Column:
    """Return a predicate for stays: non-cancelled reservations of at least one night."""
    return expr("NOT is_cancelled AND departure_date > arrival_date")


def nights() -> Column:
    return datediff("departure_date", "arrival_date")


def revenue() -> Column:
    return col("adr") * nights()


def with_hotel(
    reservations: DataFrame, rooms: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the ``hotel_id`` of the reserved room. Unmatched reservations are dropped unless ``keep_unknown`` is set."""
    hotel_lookup = rooms.dropna(subset="hotel_id").selectExpr(
        "room_id AS reserved_room_id", "hotel_id"
    )
    return lookup_join(
        reservations,
        hotel_lookup,
        ["reserved_room_id"],
        "left" if keep_unknown else "inner",
    )


def share_of_total(measure: str, *partition_keys: str) -> Column:
    """Return each row's share of its partition's total ``measure``, or null if the total is 0."""
    return try_divide(
        col(measure).cast("double"),
        F.sum(measure).over(Window.partitionBy(*partition_keys)).cast("double"),
    )
