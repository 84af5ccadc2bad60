"""Data skipping and prefiltering for large tables, based on the keys in a batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from staymart.operators.sizes import (
    get_broadcast_limit,
    estimate_size_bytes,
    is_estimated_small,
)
from staymart.sources.scratch import materialise

RowFilter = Callable[[DataFrame], DataFrame]

_MAX_RANGES = 64

# Bloom filter sizing: target keys per 64-bit word (until the size cap is hit), and bytes per word once broadcast.
_KEYS_PER_WORD, _WORD_BYTES = 4, 64


def build_key_range_predicate(table: DataFrame, keys_df: DataFrame) -> Column:
    """Build a range predicate that covers every key in ``keys_df`` and enables Parquet page skipping.

    ``keys_df`` must be materialised and have a single integer column, named as in ``table``.
    Small tables are scanned in full.
    """
    if is_estimated_small(table):
        return lit(True)
    (key,) = keys_df.columns
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket_width = (max_key - min_key) // _MAX_RANGES + 1
    ranges = (
        keys_df.groupBy(expr(f"`{key}` div {bucket_width}"))
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    return expr(
        " OR ".join(
            f"`{key}` >= {low} AND `{key}` <= {high}" for _, low, high in ranges
        )
    )


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


def build_key_prefilter(table: DataFrame, batch: DataFrame, key: Column) -> RowFilter:
    """Build a filter that keeps every row whose ``key`` is in the batch, including null, plus a few false positives.

    The filter needs no shuffle, so it removes most of the shuffle from a later exact join. Keys are broadcast as a
    Bloom filter capped at the broadcast limit, whose false positive rate rises as it fills. Filtering is skipped
    if the table is small or no larger than the batch.
    """
    max_words = get_broadcast_limit(table) // _WORD_BYTES
    if (
        not max_words
        or is_estimated_small(table)
        or estimate_size_bytes(table) <= estimate_size_bytes(batch)
    ):
        return keep_all
    key_hash = xxhash64(key)
    word_idx = pmod(
        shiftright("_hash", 12),
        lit(min(batch.count() // _KEYS_PER_WORD + 1, max_words)),
    )
    mask = expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom_df = (
        batch.select(key_hash.alias("_hash"))
        .groupBy(word_idx.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    bloom_df = broadcast(materialise(bloom_df, "sieve"))
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return (
        lambda rows: rows.withColumn("_hash", key_hash)
        .join(bloom_df, might_contain, "semi")
        .drop("_hash")
    )
