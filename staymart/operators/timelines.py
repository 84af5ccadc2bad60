"""Per-key timeline operators. Each key's window is bounded by the number of time buckets in the calendar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from staymart.functions.dates import floor_time

PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def assign_island_ids(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end: Column, id_col: str
) -> DataFrame:
    """Assign gaps-and-islands IDs to each key's intervals, starting at 1.

    An interval extends an island if it starts at or before the island's latest ``end``. Callers must pre-aggregate
    intervals that start in the same day or time bucket, which bounds the rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    extends_island = col(start_col) <= F.max(end).over(
        window.rowsBetween(*PRECEDING_ROWS)
    )
    flagged = intervals.withColumn("_opens", when(extends_island, 0).otherwise(1))
    return flagged.withColumn(id_col, F.sum("_opens").over(window)).drop("_opens")


def build_scd2_versions(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    label_col: str,
    bucket_size: timedelta,
) -> DataFrame:
    """Build SCD Type 2 versions, one per state change. The input must have one non-null state per key and time.

    Returns the keys, each key's minimum ``label_col``, ``state_col``, ``version_no``, ``valid_from`` and ``valid_to``.
    Changes are detected within time buckets. Only bucket summaries are windowed across the whole key, to determine
    whether a bucket's first row is a change, how many versions precede it and when the next version starts.
    """
    bucket_keys = [*keys, "_slot"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col)
    previous_state = lag(state_col).over(bucket_window)
    candidates = (
        states.withColumn("_slot", floor_time(time_col, bucket_size))
        .withColumns(
            {
                "_is_first": previous_state.isNull(),
                "_repeats": previous_state.eqNullSafe(col(state_col)),
                label_col: F.min(label_col).over(Window.partitionBy(*bucket_keys)),
            }
        )
        .filter(~col("_repeats"))
    )

    is_inner_change = ~col("_is_first")
    bucket_summaries = candidates.groupBy(*bucket_keys).agg(
        min_by(state_col, time_col).alias("first_state"),
        max_by(state_col, time_col).alias("last_state"),
        F.min(time_col).alias("first_time"),
        F.min(when(is_inner_change, col(time_col))).alias("first_inner_change"),
        count_if(is_inner_change).alias("inner_changes"),
        F.min(label_col).alias(label_col),
    )
    key_window = Window.partitionBy(*keys)
    asc_window = key_window.orderBy("_slot")
    desc_window = key_window.orderBy(desc("_slot"))
    starts_version = ~lag("last_state").over(asc_window).eqNullSafe(col("first_state"))
    change_count = col("inner_changes") + col("_opens").cast("int")
    first_change = when(col("_opens"), col("first_time")).otherwise(
        col("first_inner_change")
    )
    bucket_context = bucket_summaries.withColumn("_opens", starts_version).select(
        *bucket_keys,
        "_opens",
        zeroifnull(
            F.sum(change_count).over(asc_window.rowsBetween(*PRECEDING_ROWS))
        ).alias("_versions_before"),
        F.min(first_change)
        .over(desc_window.rowsBetween(*PRECEDING_ROWS))
        .alias("_next_change"),
        F.min(label_col).over(key_window).alias(label_col),
    )

    return (
        candidates.drop(label_col)
        .join(bucket_context, bucket_keys)
        .filter(is_inner_change | col("_opens"))
        .select(
            *keys,
            label_col,
            state_col,
            (col("_versions_before") + row_number().over(bucket_window)).alias(
                "version_no"
            ),
            col(time_col).alias("valid_from"),
            coalesce(lead(time_col).over(bucket_window), "_next_change").alias(
                "valid_to"
            ),
        )
    )
