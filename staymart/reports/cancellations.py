"""Cancellation rates by dimension and by frequent reservation pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    size,
    try_divide,
    when,
)

from staymart.functions.numbers import sum_money
from staymart.operators.grouping import sum_columns
from staymart.reports.stays import nights, revenue, with_hotel
from staymart.sources.scratch import materialise

CUBE_AXES = ("hotel_id", "ms_id", "dc_id", "deposit_type")
PATTERN_COLUMNS = (
    "agent_id",
    "ct_id",
    "dc_id",
    "deposit_type",
    "meal_id",
    "ms_id",
    "req_car_parking",
    "special_req",
)


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("reservations"),
        count_if("is_cancelled").alias("cancelled"),
    ]


def _sum_aggregates() -> list[Column]:
    return sum_columns("reservations", "cancelled")


def cancellation_cube(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute cancellation rate and lost revenue by hotel, segment, channel and deposit type, with all subtotals.

    Pre-aggregates to the finest grain so the cube expands aggregated rows rather than individual reservations.
    """
    lost_revenue = when(col("is_cancelled") & (nights() > 0), revenue())
    return (
        with_hotel(reservations.dropna(subset="is_cancelled"), rooms, keep_unknown=True)
        .groupBy(*CUBE_AXES)
        .agg(*_count_aggregates(), F.sum(lost_revenue).alias("lost"))
        .cube(*CUBE_AXES)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *_sum_aggregates(),
            sum_money("lost").alias("lost_revenue"),
        )
        .withColumn("cancel_rate", col("cancelled") / col("reservations"))
        .select(
            "rolled_up",
            *CUBE_AXES,
            "reservations",
            "cancelled",
            "cancel_rate",
            "lost_revenue",
        )
    )


def frequent_patterns(
    reservations: DataFrame,
    columns: Sequence[str] = PATTERN_COLUMNS,
    min_support_pct: int = 1,
) -> DataFrame:
    """Find ``column=value`` itemsets in at least ``min_support_pct`` percent of reservations, with their ``lift``.

    Lift is the itemset's cancellation rate divided by the overall rate. An itemset's support cannot exceed that
    of its items, so infrequent items are pruned and identical baskets aggregated before subsets are counted.
    Each column has at most ``100 / min_support_pct`` frequent values, which bounds the rows collected to the driver.
    """
    group_counts = materialise(
        reservations.dropna(subset="is_cancelled")
        .groupBy(*columns)
        .agg(*_count_aggregates()),
        "kinds",
    )
    total, total_cancelled = (
        count or 0 for count in group_counts.agg(*_sum_aggregates()).first()
    )
    is_frequent = 100 * col("reservations") >= min_support_pct * total

    items = array_compact(
        array(*(expr(f"'{column}=' || string(`{column}`)") for column in columns))
    )
    item_counts = (
        group_counts.withColumn("item", explode(items))
        .groupBy("item")
        .agg(*_sum_aggregates())
    )
    frequent_items = [row.item for row in item_counts.filter(is_frequent).collect()]
    baskets = group_counts.groupBy(
        F.filter(items, lambda item: item.isin(frequent_items)).alias("items")
    ).agg(*_sum_aggregates())

    subset_items = (
        expr(f"IF(getbit(chosen, {i}) = 1, items[{i}], NULL)")
        for i in range(len(columns))
    )
    return (
        baskets.filter(size("items") > 0)
        .withColumn(
            "chosen", expr("explode(sequence(1, shiftleft(1, size(items)) - 1))")
        )
        .groupBy(
            concat_ws(",", *subset_items).alias("pattern"),
            bit_count("chosen").alias("item_count"),
        )
        .agg(*_sum_aggregates())
        .filter(is_frequent)
        .withColumn(
            "lift",
            try_divide(
                col("cancelled") / col("reservations") * total, lit(total_cancelled)
            ),
        )
    )
