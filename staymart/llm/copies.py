"""Number duplicate rows, so that hash partitioning can use the index as a salt and spread them across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from staymart.llm.corpus import temp_column_names
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialise

# Duplicates are numbered within chunks of 2 ** 20 materialised rows, which caps the size of a window partition.
_CHUNK_BITS = 20


def with_duplicate_index(
    rows: DataFrame,
    output_col: str,
    key_cols: Sequence[str],
    content_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a zero-based bigint index within each group of equal ``key_cols`` and ``content_cols``, nulls included.

    Only ``key_cols`` are scanned for all rows, so they should be narrow. Rows with a unique key are neither
    materialised nor sorted. Rows are compared by a 64-bit hash, so on a collision two groups are numbered as one.
    """
    (hash_col,) = temp_column_names(rows, "key")
    on = {hash_col: xxhash64(*key_cols)}
    duplicate_keys = materialise(
        rows.groupBy(on[hash_col].alias(hash_col))
        .count()
        .filter("count > 1")
        .drop("count"),
        "repeated",
    )
    first_index = lit(0).cast("bigint")
    if duplicate_keys.isEmpty():
        return rows.withColumn(output_col, first_index)
    numbered = _number_duplicates(
        lookup_join(rows, duplicate_keys, on, "semi"),
        output_col,
        xxhash64(*key_cols, *content_cols),
    )
    return (
        lookup_join(rows, duplicate_keys, on, "anti")
        .withColumn(output_col, first_index)
        .union(numbered)
    )


def _number_duplicates(
    rows: DataFrame, output_col: str, group_key: Column
) -> DataFrame:
    """Number the duplicates within each chunk, offset by the group's row count in earlier chunks."""
    wrapped = rows.select(struct("*"), group_key, monotonically_increasing_id()).toDF(
        "row", "kind", "place"
    )
    chunked = materialise(wrapped, "copies").withColumn(
        "stretch", shiftright("place", _CHUNK_BITS)
    )
    offset = F.sum("count").over(Window.partitionBy("kind").orderBy("stretch")) - col(
        "count"
    )
    chunk_offsets = (
        chunked.groupBy("kind", "stretch")
        .count()
        .select("kind", "stretch", offset.alias("before"))
    )
    joined = lookup_join(
        chunked,
        materialise(chunk_offsets.filter("before > 0"), "copies-before"),
        ["kind", "stretch"],
    )
    index = (
        zeroifnull("before")
        + row_number().over(Window.partitionBy("kind", "stretch").orderBy("place"))
        - 1
    )
    return joined.withColumn("number", index).select(
        "row.*", col("number").alias(output_col)
    )
