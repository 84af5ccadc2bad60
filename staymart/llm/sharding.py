"""Sharding by histogram sort (Kale and Krishnan, 1993): find the splitters first, then shuffle every row once.

Candidate boundaries (probes) are sent to all partitions, which count the exact bytes between them. If no probe is
close enough to a target boundary, the interval around that target is refined. Each pass reads only a narrow table
of keys and sizes, and returns a bounded number of counts. Only DataFrame functions are used.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from staymart.llm.corpus import temp_column_names, text_or_empty
from staymart.sources.scratch import materialise

# Storage per document in addition to its text: the id.
ROW_OVERHEAD_BYTES = 8

_PROBES_PER_INTERVAL = 64
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

# Each shard is sorted in several ranges to keep parallelism high with few shards. This limits the total range count.
_MAX_RANGES = 8192

# A position in the sort order: (key, document id).
Position = tuple[int, int]


class _Boundary(NamedTuple):
    """A sort position with the exact cumulative byte and row counts before it."""

    position: Position
    bytes: int
    rows: int


class _Interval(NamedTuple):
    """The rows between two boundaries, with the (min, max) of their keys and of their ids."""

    start: _Boundary
    stop: _Boundary
    keys: tuple[int, int]
    ids: tuple[int, int]


def document_size() -> Column:
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def content_key() -> Column:
    """Return a hash key that orders documents pseudorandomly while keeping identical texts adjacent."""
    return xxhash64(text_or_empty())


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Range-partition rows by a bigint ``key``, then ``doc_id``, into shards of nearly equal total ``size``.

    Adds ``shard`` and ``slot`` (the row's zero-based index in its shard), replacing any columns with those names. The
    key defaults to :func:`content_key` and the size to :func:`document_size`. A shard's size deviates from the mean by
    at most ``tolerance`` times the mean or the largest row size, whichever is greater. Rows with the same key stay in
    one shard unless that would violate this bound, so a skewed key holding a third of the bytes is split by id.

    Null text is treated as empty, null size as zero, and null keys and ids sort last. Rows with the same key and id
    are never split, regardless of size, and get consecutive slots. Small inputs may leave shards empty, and empty
    input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = content_key() if key is None else key
    size = document_size() if size is None else size
    position = struct(
        _nulls_last_key(key).alias("key"), _nulls_last_key(col("doc_id")).alias("id")
    )
    row_sizes = documents.select(
        position.alias("position"), coalesce(size.cast("bigint"), lit(0)).alias("size")
    )

    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges_per_shard = math.ceil(min(shuffle_partitions, _MAX_RANGES) / num_shards)
    boundaries = _find_boundaries(
        materialise(row_sizes, "shard-weights"),
        num_shards * ranges_per_shard,
        tolerance / num_shards / 2,
    )
    slot_offsets = [
        boundary.rows - boundaries[i - i % ranges_per_shard].rows
        for i, boundary in enumerate(boundaries)
    ]

    position_col, range_col = temp_column_names(documents, "position", "range")
    splitters = [
        boundary.position
        for boundary in boundaries[1:]
        if boundary.position[0] <= _HIGHEST
    ]
    with_ranges = documents.withColumn(position_col, position).withColumn(
        range_col, _bisect_right(splitters, col(position_col))
    )
    rank = row_number().over(
        Window.partitionBy(range_col).orderBy(
            f"{position_col}.key", f"{position_col}.id"
        )
    )
    slot = _json_literal(slot_offsets, "array<bigint>")[col(range_col)] + rank - 1
    repartitioned = with_ranges.repartitionById(len(boundaries), range_col)
    return repartitioned.withColumns(
        {"shard": (col(range_col) / ranges_per_shard).cast("int"), "slot": slot}
    ).drop(position_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output as Parquet partitioned by shard, with file names sorting in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_boundaries(
    row_sizes: DataFrame, num_ranges: int, tolerance: float
) -> list[_Boundary]:
    """Find the starts of ``num_ranges`` equal-sized ranges, with ``tolerance`` as a fraction of total bytes."""
    stats = row_sizes.agg(
        *_interval_aggregates(), F.max("size").alias("largest")
    ).first()
    origin = _Boundary((_LOWEST, _LOWEST), 0, 0)
    if not stats.bytes:
        return [origin]
    intervals = [_build_interval(origin, stats)]
    boundaries = [origin]
    targets = [stats.bytes * i / num_ranges for i in range(1, num_ranges)]
    while targets:
        starts = [interval.start.bytes for interval in intervals]
        unresolved = {}
        for target in targets:
            interval = intervals[bisect_right(starts, target) - 1]
            nearest = min(
                interval.start,
                interval.stop,
                key=lambda boundary: abs(boundary.bytes - target),
            )
            if abs(
                nearest.bytes - target
            ) <= tolerance * stats.bytes or _is_unsplittable(interval, stats.largest):
                boundaries.append(nearest)
            else:
                unresolved[target] = interval
        targets, intervals = list(unresolved), _refine_intervals(
            row_sizes, sorted(set(unresolved.values()))
        )
    return sorted(boundaries)


def _is_unsplittable(interval: _Interval, max_row_bytes: int) -> bool:
    """Return whether the interval has a single key, and either a single id or at most ``max_row_bytes`` bytes."""
    is_small = interval.stop.bytes - interval.start.bytes <= max_row_bytes
    return interval.keys[0] == interval.keys[1] and (
        is_small or interval.ids[0] == interval.ids[1]
    )


def _refine_intervals(
    row_sizes: DataFrame, intervals: list[_Interval]
) -> list[_Interval]:
    """Probe the intervals in one pass and return their non-empty subintervals."""
    if not intervals:
        return []
    # Bin n lies between probes n - 1 and n. Bins between two intervals have no parent and are skipped.
    probes: list[Position] = []
    parents: list[_Interval | None] = [None]
    for interval in intervals:
        bin_starts = [interval.start.position, *_probe_positions(interval)]
        probes += [*bin_starts, interval.stop.position]
        parents += [*[interval] * len(bin_starts), None]
    bin_index = _bisect_right(
        [probe for probe in probes if probe[0] <= _HIGHEST], col("position")
    )
    histogram = (
        row_sizes.groupBy(bin_index.alias("bin")).agg(*_interval_aggregates()).collect()
    )

    refined: list[_Interval] = []
    next_starts = {interval: interval.start for interval in intervals}
    for row in sorted(histogram):
        if parent := parents[row.bin]:
            refined.append(_build_interval(next_starts[parent], row))
            next_starts[parent] = refined[-1].stop
    return refined


def _probe_positions(interval: _Interval) -> list[Position]:
    """Return evenly spaced positions that split an interval by key, or by id if it has a single key."""
    split_by_key = interval.keys[0] < interval.keys[1]
    low, high = interval.keys if split_by_key else interval.ids
    points = sorted(
        {
            low + 1 + (high - low) * step // _PROBES_PER_INTERVAL
            for step in range(_PROBES_PER_INTERVAL)
        }
    )
    return [
        (point, _LOWEST) if split_by_key else (interval.keys[0], point)
        for point in points
    ]


def _interval_aggregates() -> list[Column]:
    extents = (
        array(F.min(f"position.{field}"), F.max(f"position.{field}")).alias(field)
        for field in ("key", "id")
    )
    return [F.sum("size").alias("bytes"), count("*").alias("rows"), *extents]


def _build_interval(start: _Boundary, stats: Row) -> _Interval:
    (min_key, max_key), (min_id, max_id) = stats.key, stats.id
    stop_position = (
        (max_key, max_id + 1)
        if min_key == max_key and max_id < _HIGHEST
        else (max_key + 1, _LOWEST)
    )
    stop = _Boundary(stop_position, start.bytes + stats.bytes, start.rows + stats.rows)
    return _Interval(start, stop, (min_key, max_key), (min_id, max_id))


def _bisect_right(positions: Sequence[Position], position: Column) -> Column:
    """Count the sorted ``positions`` at or before each row's ``position``, using binary search."""
    position_array = _json_literal(
        [{"key": key, "id": doc_id} for key, doc_id in positions],
        "array<struct<key: bigint, id: bigint>>",
    )
    strides = _json_literal(
        [1 << bit for bit in reversed(range(len(positions).bit_length()))], "array<int>"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(position_array, index + stride - 1) <= position, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _json_literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _nulls_last_key(value: Column) -> Column:
    return coalesce(value.cast("bigint"), lit(_HIGHEST))
