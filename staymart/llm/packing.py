"""Pack tokenized documents into as few training sequences as possible using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces that fit. It then
replaces the shortest of them with two unpacked pieces if that leaves less unused capacity.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from staymart.llm.copies import with_duplicate_index
from staymart.llm.corpus import temp_column_names
from staymart.llm.tokens import tokenize_into_pieces
from staymart.session import settings_unless_set
from staymart.shipping import ship_library
from staymart.sources.scratch import materialise

# Pieces are hash-partitioned into pools of about this size, which are packed independently. All pools have the same
# length distribution, so the overhead is about one sequence per pool.
POOL_PIECES = 8192

_PIECE_COLUMNS = ("doc_id", "piece", "length")

# Keep Arrow batches small: materialising the pieces runs the tokenizer, and a worker holds several copies of each batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def pack_documents(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Only documents longer than ``max_tokens`` are split. See :func:`staymart.llm.tokens.tokenize_into_pieces` and
    :func:`pack_pieces` for details and edge cases.
    """
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer_path, max_tokens, end_id), max_tokens
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset``, packed contiguously from zero.

    Existing ``sequence_id`` and ``offset`` columns are replaced. Other columns are preserved and never sent to Python
    workers. Duplicate rows are each packed, to support mixtures that upsample documents. They are assigned to pools
    round-robin, so two copies cannot share a sequence unless there are more copies than pools. Ties are broken by
    ``doc_id`` and ``piece``, so the result does not depend on partitioning. A null length is treated as zero, a length
    over ``max_tokens`` raises an error, and empty input gives empty output.
    """
    ship_library(pieces.sparkSession)
    (row_id_col,) = temp_column_names(pieces, "row")
    with_row_ids = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    with settings_unless_set(pieces.sparkSession, _SMALL_BATCH_CONF):
        materialised = materialise(with_row_ids, "pieces")
    pool_count = max(1, math.ceil(materialised.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in ("copy", *_PIECE_COLUMNS)])
        lengths = pool["length"].fill_null(0).to_pylist()
        bin_ids, offsets = np.zeros((2, len(pool)), np.int64)
        for bin_id, bin_items in enumerate(best_two_fit(lengths, max_tokens)):
            offset = 0
            for item in bin_items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += lengths[item]
        sequence_ids = bin_ids * pool_count + pool["pool"][0].as_py()
        return pa.table(
            {row_id_col: pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sizes = with_duplicate_index(
        materialised.select(*_PIECE_COLUMNS, col(row_id_col).alias("row")),
        "copy",
        _PIECE_COLUMNS,
    )
    pooled = sizes.withColumn(
        "pool",
        (pmod(xxhash64(*_PIECE_COLUMNS), lit(pool_count)) + col("copy")) % pool_count,
    )
    assignments = pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    return materialised.join(assignments.hint("merge"), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins, yielding each bin as a list of indices into ``lengths``."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than {capacity} tokens.")
    pending = _PendingItems(lengths)
    while pending.sizes:
        bin_items: list[int] = []
        free_space = pending.fill(bin_items, capacity)
        if free_space and len(bin_items) > 1:
            min_size = lengths[bin_items[-1]]
            pair = pending.tightest_pair(free_space + min_size)
            if sum(pair) > min_size:
                pending.put(bin_items.pop(), min_size)
                bin_items.extend(pending.take(size) for size in pair)
                pending.fill(bin_items, free_space + min_size - sum(pair))
        yield bin_items


class _PendingItems:
    """Unpacked items indexed by size. ``sizes`` holds the distinct sizes in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.sizes: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, size: int) -> None:
        if not self._items[size]:
            insort(self.sizes, size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect_right(self.sizes, size) - 1]
        return self._items[size].pop()

    def fill(self, bin_items: list[int], free_space: int) -> int:
        """Greedily move the largest items that fit into ``bin_items`` and return the remaining free space."""
        while n_candidates := bisect_right(self.sizes, free_space):
            size = self.sizes[n_candidates - 1]
            bin_items.append(self.take(size))
            free_space -= size
        return free_space

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the two items that best fill ``free_space``, or an empty tuple if no pair fits."""
        best_pair, best_total = (), 0
        low = 0
        high = bisect_right(self.sizes, free_space) - 1
        while low <= high and best_total < free_space:
            small, large = self.sizes[low], self.sizes[high]
            if small + large > free_space:
                high -= 1
                continue
            if small + large > best_total and (
                low < high or len(self._items[small]) > 1
            ):
                best_pair = (large, small)
                best_total = small + large
            low += 1
        return best_pair
