"""Streaming deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_repeats(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting each key in the first batch it appears in. State holds only keys.

    Streaming ``dropDuplicates`` has no map-side aggregation, so alone it would shuffle all duplicates to one task.
    Spark cannot prune columns through this operator, so select the required columns first.
    """
    return deduplicate_within_batches(stream, *keys).dropDuplicates(list(keys))


def deduplicate_within_batches(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch (about 10,000 rows), without a shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"_place": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].to_numpy())

    return rows.mapInArrow(deduplicate, rows.schema)
