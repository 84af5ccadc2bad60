"""Approximate aggregations that use small, mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    trunc,
)

from staymart.reports.stays import with_hotel
from staymart.schema import Field, Table

GUEST_SKETCHES = Table(
    "guest_sketches",
    (
        Field("hotel_id", "bigint"),
        Field("arrival_month", "date"),
        Field("reservations", "bigint"),
        Field("guests", "binary"),
    ),
    key=("hotel_id", "arrival_month"),
)

# 2^14 HyperLogLog buckets take at most 16 KB, and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Tracking this many values limits the error of each count to 0.1% of the column's row count.
_MAX_TRACKED_VALUES = 4000


def build_guest_sketches(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of customer IDs per hotel and arrival month."""
    return (
        with_hotel(reservations.dropna(subset=["customer_id", "arrival_date"]), rooms)
        .groupBy("hotel_id", trunc("arrival_date", "month").alias("arrival_month"))
        .agg(
            count("*").alias("reservations"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("guests"),
        )
    )


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct guests per hotel and month, per hotel, per month and overall."""
    return sketches.cube(*GUEST_SKETCHES.key).agg(
        F.sum("reservations").alias("reservations"),
        hll_sketch_estimate(hll_union_agg("guests")).alias("approx_guests"),
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each text column, with approximate counts.

    Returns every value that makes up at least ``min_share`` of non-null rows, and none below half that share.
    """
    top_k = expr(
        f"approx_top_k(value, {round(2 / min_share)}, {max(_MAX_TRACKED_VALUES, round(40 / min_share))})"
    )
    return (
        rows.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name")
        .agg(count("*").alias("total"), top_k.alias("commonest"))
        .select(
            "column_name", "total", inline("commonest").alias("value", "approx_count")
        )
        .filter(col("approx_count") >= 0.75 * min_share * col("total"))
        .drop("total")
    )
