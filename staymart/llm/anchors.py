"""Select the small subset of suffixes that must be sorted to find all repeated substrings in a corpus.

A *window* is a substring of the minimum repeat length. Its *anchor* is the substring, a little over half as long,
with the lowest hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal windows have the same anchor at the same
offset, and about a dozen consecutive windows, a *span*, share one anchor. So only suffixes that start at an anchor
need sorting, and only if that anchor also occurs in another document. Hash collisions can add unnecessary suffixes,
but never drop any.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.arrays import pack, unpack

# Anchor classes: unique to one document, shared between documents, or a hot key too frequent for a single task.
ALONE, SHARED, HOT = 0, 1, 2

# The byte range ``[start, stop)`` of a block, and the ``anchor`` position where the suffix to be sorted begins.
SPAN_DTYPE = np.dtype([("start", "i4"), ("anchor", "i4"), ("stop", "i4")])

_ANCHOR_COUNT_DTYPE = np.dtype(
    [("hash", "u4"), ("stretches", "u2"), ("in_several", "?")]
)
_MAX_ANCHOR_COUNT = np.iinfo(np.uint16).max

# Windows are hashed in chunks that fit the CPU cache, with the position in the chunk stored in the hash's low bits.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """A group of documents concatenated in id order, so that every pass sees the same layout."""

    doc_ids: pa.ChunkedArray
    content: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table) -> Block:
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        return cls(sorted_docs["doc_id"], *unpack(sorted_docs["text"]))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.rows_at(positions)
        ]


def anchor_length(window_size: int) -> int:
    return max(8, window_size * 9 // 16)


def classify_anchors(
    blocks: DataFrame, window_size: int, bucket_count: int, hot_threshold: int
) -> DataFrame:
    """Count and classify all anchors in the corpus. Return ``block, bucket, verdicts`` for :func:`find_shared_spans`.

    Counts are pre-aggregated per block, so even the most frequent anchor shuffles one small record per block.
    """

    def count_block_anchors(documents: pa.Table) -> pa.Table:
        block = Block.of(documents)
        spans, hashes = _compute_anchor_spans(block, window_size, bucket_count)
        distinct, first, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        rows = block.rows_at(spans["start"])
        stats = np.zeros(len(distinct), _ANCHOR_COUNT_DTYPE)
        stats["hash"], stats["stretches"] = distinct, np.minimum(
            counts, _MAX_ANCHOR_COUNT
        )
        stats["in_several"][inverse[rows != rows[first][inverse]]] = True
        buckets, starts = np.unique(
            (distinct >> 32).astype(np.int32), return_index=True
        )
        block_ids = pa.repeat(documents["block"][0], len(buckets))
        return pa.table(
            {
                "block": block_ids,
                "bucket": buckets,
                "tallies": pack(stats, [*starts, len(stats)]),
            }
        )

    def classify_bucket(bucket: pa.Table) -> pa.Table:
        stats, offsets = unpack(bucket["tallies"], _ANCHOR_COUNT_DTYPE)
        _, inverse = np.unique(stats["hash"], return_inverse=True)
        is_shared = np.bincount(inverse, 1 + stats["in_several"]) > 1
        is_hot = np.bincount(inverse, stats["stretches"]) > min(
            hot_threshold, _MAX_ANCHOR_COUNT - 1
        )
        classes = np.select([~is_shared, is_hot], [ALONE, HOT], SHARED).astype(np.uint8)
        return bucket.select(["block", "bucket"]).append_column(
            "verdicts", pack(classes[inverse], offsets)
        )

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_anchors, "block int, bucket int, tallies binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        classify_bucket, "block int, bucket int, verdicts binary"
    )


def find_shared_spans(
    block: Block, classified: pa.Table, window_size: int, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's spans with a shared anchor, and its spans with a hot anchor."""
    spans, hashes = _compute_anchor_spans(block, window_size, bucket_count)
    classes, _ = unpack(classified.sort_by("bucket")["verdicts"])
    classes = classes[np.unique(hashes, return_inverse=True)[1]]
    return spans[classes == SHARED], spans[classes == HOT]


def _compute_anchor_spans(
    block: Block, window_size: int, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans that cover each window once, and their anchor hashes with the bucket in the upper 32 bits."""
    window_count = len(block.content) - window_size + 1
    if window_count <= 0:
        return np.empty(0, SPAN_DTYPE), np.empty(0, np.uint64)
    is_boundary = np.zeros(len(block.content) + 1, bool)
    is_boundary[block.bounds] = is_boundary[
        np.maximum(block.bounds[1:] - window_size + 1, block.bounds[:-1])
    ] = True

    chunk_results = []
    for offset in range(0, window_count, _CHUNK_SIZE):
        hashes = _substring_hashes(
            block.content[offset : offset + _CHUNK_SIZE + window_size - 1],
            anchor_length(window_size),
        )
        ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(ranks, window_size - anchor_length(window_size) + 1)
        splits = np.flatnonzero(
            np.append(True, minima[1:] != minima[:-1])
            | is_boundary[offset : offset + len(minima)]
        )
        positions = (minima[splits] & _POSITION_MASK).astype(np.int64)
        chunk_results.append((offset + splits, offset + positions, hashes[positions]))
    starts, anchors, hashes = map(np.concatenate, zip(*chunk_results))

    spans = np.empty(len(starts), SPAN_DTYPE)
    spans["start"], spans["anchor"] = starts, anchors
    spans["stop"] = np.append(starts[1:], window_count) + window_size - 1
    within_document = spans["stop"] <= block.bounds[block.rows_at(starts) + 1]
    hashes = _mix_bits(_mix_bits(hashes[within_document]))
    return (
        spans[within_document],
        (hashes >> 32) % bucket_count << 32 | hashes & 0xFFFFFFFF,
    )


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    words = _mix_bits(
        np.ndarray(len(content) - 7, np.uint64, content, strides=1).copy()
    )
    count = len(content) - length + 1
    hashes = words[length - 8 :].copy()
    for offset in range(0, length - 8, 8):
        hashes *= _GOLDEN_RATIO
        hashes += words[offset : offset + count]
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _GOLDEN_RATIO
    return mixed ^ mixed >> 32


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
