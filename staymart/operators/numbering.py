"""Global running totals and gapless surrogate keys without a single-partition sort."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, pmod, zeroifnull

from staymart.operators.grouping import union_all
from staymart.operators.joins import lookup_join
from staymart.operators.sizes import is_tiny
from staymart.sources.scratch import materialise

# Tables with at most this many rows are not worth range partitioning.
SINGLE_RANGE_ROWS = 10_000

# A task buffers its range up to three times: for the sort, the window sum and the partitioned write.
_TARGET_RANGE_ROWS = 400_000

# These cap the sample collected to the driver for range planning at two million values, reached at 20 billion rows.
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 40


def assign_surrogate_keys(
    rows: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    after: int = 0,
    order_source: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``, independent of input partitioning.

    ``order_cols`` must uniquely identify a row, and the first must be a non-null integer. If it is the only order
    column and has no gaps, the keys are derived from it without a shuffle.

    Planning takes up to three column-pruned scans of ``rows``, so pass a materialised table, or provide one with
    exactly the same order values as ``order_source``.
    """
    source = rows if order_source is None else order_source
    position_col, *tiebreakers = order_cols
    if is_tiny(source):
        return _cumulative_sum_by_range(
            rows, key_col, order_cols, lit(1), after, source, cuts=[]
        )
    row_count, min_position, max_position = source.agg(
        count("*"), F.min(position_col), F.max(position_col)
    ).first()
    if row_count and not tiebreakers and max_position - min_position + 1 == row_count:
        return rows.withColumn(
            key_col, col(position_col).cast("bigint") - min_position + (after + 1)
        )
    return _cumulative_sum_by_range(
        rows,
        key_col,
        order_cols,
        lit(1),
        after,
        source,
        _sample_range_boundaries(source, position_col, row_count),
    )


def assign_keys_in_file_order(
    rows: DataFrame, key_col: str, position_col: str, after: int, source: DataFrame
) -> DataFrame:
    """Like :func:`assign_surrogate_keys`, but order whole files to avoid a shuffle when ``position_col`` has gaps.

    ``rows`` must be the rows of the materialised ``source`` table. Each key is the row's index in its Parquet file,
    offset by the row counts of files that start at lower positions. Falls back to ordering by ``position_col``
    unless the rows are contiguous within each file.
    """
    row_count, min_position, max_position = source.agg(
        count("*"), F.min(position_col), F.max(position_col)
    ).first()
    if not row_count or max_position - min_position + 1 == row_count:
        return rows.withColumn(
            key_col,
            col(position_col).cast("bigint") - (min_position or 0) + (after + 1),
        )
    if source._jdf.queryExecution().analyzed().metadataOutput().size() == 1:
        file_path = col("_metadata.file_path")
        row_index = col("_metadata.row_index")
        extents = (
            F.min(position_col).alias("start"),
            F.min(row_index).alias("first"),
            F.max(row_index).alias("last"),
        )
        file_stats = materialise(
            source.groupBy(file_path.alias("_file")).agg(
                count("*").alias("rows"), *extents
            ),
            "files",
        )
        if file_stats.filter("last - first + 1 != rows").isEmpty():
            offsets = add_running_total(
                file_stats, "through", "start", "rows"
            ).selectExpr("_file", "through - last AS _offset")
            joined = lookup_join(
                rows.withColumns({"_file": file_path, key_col: row_index}),
                offsets,
                ["_file"],
                "inner",
            )
            return joined.withColumn(
                key_col, col(key_col) + col("_offset") + after
            ).drop("_file", "_offset")
    return _cumulative_sum_by_range(
        rows,
        key_col,
        [position_col],
        lit(1),
        after,
        source,
        _sample_range_boundaries(source, position_col, row_count),
    )


def add_running_total(
    rows: DataFrame, output_col: str, order_col: str, amount_col: str
) -> DataFrame:
    """Add a running total of integer ``amount_col`` to a materialised table, by a unique numeric ``order_col``."""
    cuts = (
        [] if is_tiny(rows) else _sample_range_boundaries(rows, order_col, rows.count())
    )
    return _cumulative_sum_by_range(
        rows, output_col, [order_col], col(amount_col), 0, rows, cuts
    )


def rank_descending(rows: DataFrame, measure_col: str, output_col: str) -> DataFrame:
    """Add each row's rank by descending ``measure_col``, which must not be null. Ties behave as in SQL ``RANK``.

    Only distinct values are sorted, so a very frequent value does not cause partition skew.
    """
    materialised = materialise(rows, "ranked")
    value_counts = materialise(
        materialised.groupBy((-col(measure_col)).alias("_negated")).count(), "rank-ties"
    )
    ranks = add_running_total(value_counts, "_through", "_negated", "count").select(
        "_negated", (col("_through") - col("count") + 1).alias(output_col)
    )
    return lookup_join(materialised, ranks, {"_negated": -col(measure_col)})


def sort_by_position(
    rows: DataFrame, position_col: str, order_source: DataFrame
) -> DataFrame:
    """Sort a DataFrame that is expensive to compute by an integer column, nulls first.

    ``orderBy`` would recompute it to sample range boundaries, so the materialised ``order_source`` is sampled instead.
    """
    cuts = (
        []
        if is_tiny(order_source)
        else _sample_range_boundaries(order_source, position_col, order_source.count())
    )
    if not cuts:
        return rows.orderBy(position_col)
    partitioned = _with_range_id(rows, position_col, cuts).repartitionById(
        len(cuts) + 1, zeroifnull("_range")
    )
    return partitioned.drop("_range").sortWithinPartitions(position_col)


def get_max_key(*key_dfs: DataFrame) -> int:
    """Return the maximum value across single-column DataFrames, or 0 if there are no values."""
    (max_key,) = union_all(df.toDF("used") for df in key_dfs).agg(F.max("used")).first()
    return 0 if max_key is None else max_key


def _cumulative_sum_by_range(
    rows: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    weight: Column,
    start: int,
    source: DataFrame,
    cuts: list[float],
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``weight``, offset by ``start``.

    Rows are partitioned into ranges of similar size on the first order column. Each task sums one range and adds
    the total of the preceding ranges, so the result does not depend on the range boundaries in ``cuts``.
    """
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if not cuts:
        # Use a single range. Rows are shuffled into it, so upstream stages still run in parallel.
        partitioned = rows.withColumn("_range", pmod(F.hash(order_cols[0]), lit(1)))
        offset = lit(start)
    else:
        totals = dict(
            _with_range_id(source, order_cols[0], cuts)
            .groupBy("_range")
            .agg(F.sum(weight))
            .collect()
        )
        offsets = list(
            accumulate(
                (totals.get(index, 0) for index in range(len(cuts))), initial=start
            )
        )
        offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
        partitioned = _with_range_id(rows, order_cols[0], cuts).repartitionById(
            len(offsets), "_range"
        )
    return partitioned.withColumn(output_col, F.sum(weight).over(window) + offset).drop(
        "_range"
    )


def _with_range_id(rows: DataFrame, column: str, cuts: list[float]) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol=column, outputCol="_range"
    )
    return bucketizer.transform(rows).withColumn("_range", col("_range").cast("int"))


def _sample_range_boundaries(
    rows: DataFrame, column: str, row_count: int
) -> list[float]:
    """Estimate boundaries that split a column into ranges of similar size, using a bounded sample."""
    if row_count <= SINGLE_RANGE_ROWS:
        return []
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / SINGLE_RANGE_ROWS),
    )
    range_count = min(
        max(2, parallelism, math.ceil(row_count / _TARGET_RANGE_ROWS)), _MAX_RANGES
    )
    fraction = range_count * _SAMPLES_PER_RANGE / row_count
    sample = sorted(
        float(value)
        for (value,) in rows.select(column).sample(fraction, seed=1).collect()
    )
    return sorted(
        {sample[len(sample) * index // range_count] for index in range(1, range_count)}
    )
