"""Skew-tolerant joins to lookup tables of any size that have few rows per key."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from staymart.operators.sizes import (
    fits_broadcast,
    is_costly_to_measure,
    is_tiny,
    is_estimated_small,
)
from staymart.sources.scratch import materialise

# Any less frequent key holds under 0.5% of the rows and is left to AQE's skew join handling.
_MAX_SALTED_KEYS = 200

# Salts hash to arbitrary partitions, so a hot key needs more salts than there are tasks to spread evenly.
_SALTS_PER_TASK = 4

# Fraction of a large input sampled to detect hot keys. Missing one affects performance, not correctness.
_SAMPLE_FRACTION = 0.02


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a ``left``, ``inner``, ``semi`` or ``anti`` join. Null keys never match.

    ``on`` lists join keys common to both sides, or maps columns of ``table`` to expressions over ``rows``; mapped
    columns are dropped from the result. The table is broadcast if it is small in memory. Otherwise both sides are
    shuffled and hot keys are salted. Detecting hot keys takes an extra scan of the join keys in ``rows``; pass
    ``key_source`` to scan a cheaper DataFrame with the same keys instead.
    """
    key_exprs = dict(on) if isinstance(on, Mapping) else {}
    keyed = rows.withColumns(key_exprs)
    keys = list(on)
    if is_costly_to_measure(table):
        table = materialise(table, "lookup")
    if fits_broadcast(table):
        joined = keyed.join(broadcast(table), keys, how)
    else:
        # Force a sort-merge join, or Spark would auto-broadcast the table based on its compressed file size.
        table = table.hint("merge") if is_estimated_small(table) else table
        source = rows if key_source is None else key_source
        sample = source if is_tiny(source) else source.sample(_SAMPLE_FRACTION, seed=1)
        hot_hashes = _find_hot_key_hashes(sample.withColumns(key_exprs), keys)
        joined = (
            _salted_join(keyed, table, keys, how, hot_hashes)
            if hot_hashes
            else keyed.join(table, keys, how)
        )
    return joined.drop(*key_exprs) if key_exprs else joined


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_key_hashes(rows: DataFrame, keys: list[str]) -> list[int]:
    """Return the hashes of keys that each exceed half an average shuffle partition, using a fixed-size sketch."""
    summary = (
        rows.select(xxhash64(*keys).alias("key_hash"))
        .selectExpr(
            "count(*) AS row_count",
            f"approx_top_k(key_hash, {_MAX_SALTED_KEYS}, 2000) AS commonest",
        )
        .first()
    )
    threshold = summary.row_count / _get_shuffle_partitions(rows) / 2
    return [key_hash for key_hash, count in summary.commonest if count > threshold]


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot_hashes: list[int]
) -> DataFrame:
    """Join with hot keys salted by input partition id, which keeps the salt stable across task retries."""
    salt_count = _SALTS_PER_TASK * _get_shuffle_partitions(rows)
    is_hot = xxhash64(*keys).isin(hot_hashes)
    salt_col = f"_salt_{uuid.uuid4().hex[:8]}"
    salted_rows = rows.withColumn(
        salt_col, when(is_hot, spark_partition_id() % salt_count).otherwise(0)
    )
    all_salts = sequence(lit(0), when(is_hot, salt_count - 1).otherwise(0))
    # Align the key types, since equal values only hash the same if their types match.
    typed_table = table.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    return salted_rows.join(
        typed_table.withColumn(salt_col, explode(all_salts)), [*keys, salt_col], how
    ).drop(salt_col)
