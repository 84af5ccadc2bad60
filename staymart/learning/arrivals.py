"""Weekly arrival forecasts: each hotel's level of the past year, shaped by its own annual wave.

Every step is an aggregate over weeks, so all hotels are fitted at once.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sin,
    unix_date,
    when,
)

from staymart.reports.stays import with_hotel

_WEEKS_PER_YEAR = 52
_RADIANS_PER_DAY = 2 * math.pi / 365.2425

# The annual wave's first two harmonics. Each is damped as if this many evenly spread arrivals had been seen too,
# so a hotel with little history gets a flat forecast and not a noisy one.
_HARMONIC_DAMPING = {1: 20, 2: 1000}


def forecast_weekly_arrivals(
    reservations: DataFrame, rooms: DataFrame, start: date, weeks: int = 12
) -> DataFrame:
    """Each hotel's ``forecast`` for the weeks from ``start``, learned from earlier arrivals, beside the actual ones."""
    arrivals = with_hotel(
        reservations.filter(~col("is_cancelled")).dropna(subset="arrival_date"), rooms
    )
    week = col("week")
    weekly = (
        arrivals.groupBy(
            "hotel_id",
            floor(datediff("arrival_date", lit(start)) / 7).cast("int").alias("week"),
        )
        .agg(count("*").alias("arrivals"))
        .withColumn("weeks_open", -F.min(week).over(Window.partitionBy("hotel_id")))
        .filter(col("weeks_open") > 0)
    )

    def arrivals_in_last(span: Column | int) -> Column:
        return when(week.between(-span, -1), col("arrivals")).otherwise(0)

    angle = unix_date(date_add(lit(start), 7 * week + 3)) * _RADIANS_PER_DAY
    waves = {
        f"{wave.__name__}_{harmonic}": (wave(harmonic * angle), damping)
        for harmonic, damping in _HARMONIC_DAMPING.items()
        for wave in (sin, cos)
    }
    # Only whole years count towards the wave, or the seasons seen once more than the others would look busier.
    in_whole_years = arrivals_in_last(
        col("weeks_open") - col("weeks_open") % _WEEKS_PER_YEAR
    )
    level = F.sum(arrivals_in_last(_WEEKS_PER_YEAR)) / least(
        F.max("weeks_open"), lit(_WEEKS_PER_YEAR)
    )
    amplitudes = (
        (2 * F.sum(in_whole_years * wave) / (F.sum(in_whole_years) + damping)).alias(
            name
        )
        for name, (wave, damping) in waves.items()
    )
    actuals = array(
        *(
            F.sum(when(week == ahead, col("arrivals")).otherwise(0))
            for ahead in range(weeks)
        )
    )
    models = weekly.groupBy("hotel_id").agg(
        level.alias("level"), *amplitudes, actuals.alias("actuals")
    )
    season = sum((col(name) * wave for name, (wave, _) in waves.items()), lit(1.0))
    return models.select(
        "*", posexplode("actuals").alias("week", "actual_arrivals")
    ).select(
        "hotel_id",
        date_add(lit(start), 7 * week).alias("week_start"),
        "actual_arrivals",
        (col("level") * greatest(season, lit(0.0))).alias("forecast"),
    )
