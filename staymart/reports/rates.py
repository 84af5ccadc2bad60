"""Nightly rate percentiles and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    quarter,
    when,
    year,
)

from staymart.operators.joins import lookup_join
from staymart.reports.stays import with_hotel
from staymart.sources.scratch import materialise


def rate_outliers(reservations: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find rates more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their room type and quarter.

    Exact quartiles are computed from a histogram of distinct rates to avoid sorting reservations.
    """
    group_keys = ["reserved_room_id", "quarter"]
    priced_reservations = reservations.dropna(
        subset=["adr", "reserved_room_id", "arrival_date"]
    )
    priced_reservations = priced_reservations.withColumn(
        "quarter", quarter("arrival_date")
    )
    group_window = Window.partitionBy(*group_keys)

    def compute_quartile(n: int) -> Column:
        return F.min(
            when(4 * col("at_or_below") >= n * col("total"), col("adr"))
        ).alias(f"q{n}")

    quartiles = (
        priced_reservations.groupBy(*group_keys, "adr")
        .count()
        .withColumn("at_or_below", F.sum("count").over(group_window.orderBy("adr")))
        .withColumn("total", F.sum("count").over(group_window))
        .groupBy(*group_keys)
        .agg(compute_quartile(1), compute_quartile(3))
    )
    adr = col("adr")
    q1 = col("q1")
    q3 = col("q3")
    outlier_side = when(adr < q1 - iqr_multiplier * (q3 - q1), "low").when(
        adr > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    return (
        lookup_join(
            priced_reservations,
            materialise(quartiles, "quartiles"),
            group_keys,
            "inner",
        )
        .select(
            "reservation_id",
            "reserved_room_id",
            "adr",
            "q1",
            "q3",
            outlier_side.alias("side"),
        )
        .dropna(subset="side")
    )


def rate_quantiles(
    reservations: DataFrame,
    rooms: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate rate percentiles per hotel and year, excluding cancellations. Rank error is at most ``1 / accuracy``."""
    approx_rates = percentile_approx(
        "adr", [pct / 100 for pct in percentiles], accuracy
    )
    exploded_rates = explode(map_from_arrays(lit(list(percentiles)), "rates")).alias(
        "pct", "approx_adr"
    )
    return (
        with_hotel(
            reservations.filter(~col("is_cancelled")).dropna(
                subset=["adr", "arrival_date"]
            ),
            rooms,
        )
        .groupBy("hotel_id", year("arrival_date").alias("arrival_year"))
        .agg(count("*").alias("reservations"), approx_rates.alias("rates"))
        .select("*", exploded_rates)
        .select("hotel_id", "arrival_year", "pct", "reservations", "approx_adr")
    )
