"""Remove passages that occur in an earlier document, using a distributed merge sort of suffixes.

1. Documents are partitioned into blocks of a few megabytes, and :mod:`staymart.llm.anchors` selects the suffixes
   to sort.
2. Each block sorts its suffixes, range-partitions the run by sampled splitters, and sends the parts front-coded.
3. Each range merges its runs with a loser tree. This yields its part of the suffix array and the longest common
   prefix (LCP) lengths, which identify the duplicate windows.
4. The matches are sent back to their source blocks, which remove the matched spans.

A suffix is compared only up to the end of its span, and carries its *lead*: the span's bytes before the anchor.
Spans with a hot anchor are instead expanded into one suffix per window, so splitters can spread them across ranges.
Identical suffixes are deduplicated within each run, so even a passage in a third of all documents is sent once per run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from staymart.llm.anchors import (
    SPAN_DTYPE,
    Block,
    anchor_length,
    classify_anchors,
    find_shared_spans,
)
from staymart.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, pack, unpack
from staymart.llm.copies import with_duplicate_index
from staymart.llm.corpus import text_or_empty
from staymart.llm.string_merge import (
    as_strings,
    common_prefix_lengths,
    front_decode,
    front_encode,
    merge_runs,
    prefix_mask,
)
from staymart.session import settings_unless_set
from staymart.shipping import ship_library
from staymart.sources.scratch import materialise

# A suffix in a run: ``shared`` is its LCP with the previous one, ``size`` its length and ``lead`` its lead's length.
_SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("shared", "i2"),
        ("size", "i2"),
        ("lead", "i2"),
    ]
)

# Remove bytes ``[low, high)`` relative to ``start``, using the range matched for the span that starts at ``like``.
_MATCH_DTYPE = np.dtype(
    [("start", "i4"), ("like", "i4"), ("low", "i2"), ("high", "i2")]
)

_RUNS_SCHEMA = "receiver int, block int, suffixes binary, tails binary, leads binary, findings binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"

# The first pass shuffles the corpus for a result a tenth of its size, so clean up its shuffle files before the second.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MIN_BLOCK_BYTES = 1 << 18
_SUFFIXES_PER_RUN = 1 << 17

# These limit the data collected and sent to every task. With more blocks than ranges, ranges are hash-subpartitioned.
MAX_RANGES = 2048
_SAMPLES_PER_RANGE = 32
_SAMPLED_BLOCKS = 6


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 6 << 20,
    hot_threshold: int = 1000,
) -> DataFrame:
    """Remove every byte in a ``min_bytes``-long substring that also occurs in a document with a smaller ``doc_id``.

    Returns, per input row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 byte offsets
    ``[start, stop)``, and the remaining bytes as ``kept``. A span may end inside a character, so ``kept`` is binary.
    Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not matched against each other,
    so duplicate rows get the same result even though they are assigned to different blocks. Texts are never
    truncated, other columns are ignored, and empty input returns no rows. ``block_bytes`` and ``hot_threshold``
    affect only task size, not the result.
    """
    if not 16 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be between 16 and 1000.")
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
    )
    sorter = _SuffixSort(
        min_bytes, max(math.ceil(total_bytes / block_bytes), parallelism)
    )

    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(sorter.block_count)) + col("copy")
    ) % sorter.block_count
    blocks = (
        with_duplicate_index(texts, "copy", ["doc_id"], ["text"])
        .withColumn("block", block_id.cast("int"))
        .drop("copy")
    )
    with settings_unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        anchor_classes = materialise(
            classify_anchors(blocks, min_bytes, sorter.block_count, hot_threshold),
            "anchor-verdicts",
        )
    splitters = _choose_splitters(sorter, blocks, anchor_classes)
    runs = _cogroup_by_block(blocks, anchor_classes).applyInArrow(
        lambda rows, told: sorter.send_runs(rows, told, splitters), _RUNS_SCHEMA
    )
    matches = runs.groupBy("receiver").applyInArrow(
        lambda received: sorter.merge(received), "block int, findings binary"
    )
    return _cogroup_by_block(blocks, matches).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _cogroup_by_block(blocks: DataFrame, messages: DataFrame):
    return blocks.groupBy("block").cogroup(messages.groupBy("block"))


def _choose_splitters(
    sorter: _SuffixSort, blocks: DataFrame, anchor_classes: DataFrame
) -> np.ndarray:
    """Choose keys that split the suffixes into balanced ranges. Blocks are random samples, so a few are enough."""
    is_sampled = col("block") < _SAMPLED_BLOCKS
    samples = _cogroup_by_block(
        blocks.filter(is_sampled), anchor_classes.filter(is_sampled)
    ).applyInArrow(lambda rows, told: sorter.sample(rows, told), "keys binary")
    keys = np.sort(
        np.frombuffer(
            b"".join(row["keys"] for row in samples.collect()), f"S{sorter.key_width}"
        )
    )
    return np.unique(_sample_evenly(keys, sorter.range_count)[1:])


def _sample_evenly(values: np.ndarray, count: int) -> np.ndarray:
    return values[np.arange(count) * len(values) // count] if len(values) else values


@dataclass(frozen=True)
class _SortedRun:
    """Sorted, distinct suffixes of one block, with match records for the duplicates that were dropped."""

    suffixes: np.ndarray
    keys: np.ndarray
    leads: np.ndarray
    findings: np.ndarray


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the suffix sort. A sort key is a one-byte whole-window flag followed by the suffix."""

    window: int
    block_count: int

    @property
    def key_width(self) -> int:
        return 1 + self.window

    @property
    def lead_width(self) -> int:
        return self.window - anchor_length(self.window)

    @property
    def range_count(self) -> int:
        return min(self.block_count, MAX_RANGES)

    def sample(self, documents: pa.Table, anchor_classes: pa.Table) -> pa.Table:
        sample_size = (
            self.range_count
            * _SAMPLES_PER_RANGE
            // min(self.block_count, _SAMPLED_BLOCKS)
        )
        keys = [
            self._routing_keys(run.keys[::8])
            for run in self._runs(documents, anchor_classes)
        ]
        sampled_keys = (
            _sample_evenly(np.concatenate(keys), sample_size).tobytes() if keys else b""
        )
        return pa.table({"keys": pa.array([sampled_keys], pa.binary())})

    def send_runs(
        self, documents: pa.Table, anchor_classes: pa.Table, splitters: np.ndarray
    ) -> pa.Table:
        """Return one row per run and receiver, plus one row of block-local matches that the merge passes through."""
        block_id = documents["block"][0]
        encoded_runs = []
        matches = [np.empty(0, _MATCH_DTYPE)]
        for run in self._runs(documents, anchor_classes):
            encoded_runs.append(
                self._front_coded(run, self._receivers(run.keys, splitters))
            )
            matches.append(run.findings)
        local_matches = pa.table(
            {
                "receiver": pa.repeat(block_id, 1),
                "findings": [np.concatenate(matches).tobytes()],
            }
        )
        empty_runs = pa.schema(
            dict.fromkeys(["suffixes", "tails", "leads"], pa.binary())
        ).empty_table()
        messages = pa.concat_tables(
            [local_matches, empty_runs, *encoded_runs], promote_options="default"
        )
        return messages.append_column("block", pa.repeat(block_id, len(messages)))

    def merge(self, received: pa.Table) -> pa.Table:
        """Merge the runs of one range and return, per source block, the windows that occur in an earlier document."""
        local_matches = received.select(["block", "findings"]).drop_null()
        runs = received.drop_columns("findings").drop_null()
        suffixes, offsets = unpack(runs["suffixes"], _SUFFIX_DTYPE)
        keys = front_decode(
            unpack(runs["tails"])[0],
            suffixes["shared"],
            suffixes["size"],
            self.key_width,
        )
        leads = np.zeros((len(suffixes), self.lead_width), np.uint8)
        leads[prefix_mask(suffixes["lead"], self.lead_width)] = unpack(runs["leads"])[0]

        order, lcps = merge_runs(keys, suffixes["shared"], offsets)
        low, high = self._repeated_extents(suffixes, leads, order, lcps)
        starts = suffixes["start"]
        matches = pack(
            _build_matches(starts, starts, low, high)[high > 0],
            sizes_to_offsets(high > 0)[offsets],
        )
        return pa.concat_tables(
            [
                local_matches,
                pa.table([runs["block"], matches], schema=local_matches.schema),
            ]
        )

    def _runs(
        self, documents: pa.Table, anchor_classes: pa.Table
    ) -> Iterator[_SortedRun]:
        block = Block.of(documents)
        shared_spans, hot_spans = find_shared_spans(
            block, anchor_classes, self.window, self.block_count
        )
        for offset in range(0, len(shared_spans), _SUFFIXES_PER_RUN):
            yield self._sorted_run(
                block,
                shared_spans[offset : offset + _SUFFIXES_PER_RUN],
                whole_windows=False,
            )
        for offset in range(0, len(hot_spans), _SUFFIXES_PER_RUN):
            yield from self._window_runs(
                block, hot_spans[offset : offset + _SUFFIXES_PER_RUN]
            )

    def _window_runs(self, block: Block, hot_spans: np.ndarray) -> Iterator[_SortedRun]:
        """Expand hot spans into runs of windows, skipping the majority that match an earlier document in the block."""
        matches = self._sorted_run(block, hot_spans, whole_windows=False).findings
        resolved = matches[matches["high"] > 0]
        unresolved = hot_spans[~np.isin(hot_spans["start"], resolved["start"])]
        batch_size = 2 * _SUFFIXES_PER_RUN // (self.lead_width + 1)
        for offset in range(0, len(unresolved), batch_size):
            run = self._sorted_run(
                block,
                self._windows(unresolved[offset : offset + batch_size]),
                whole_windows=True,
            )
            yield (
                run
                if offset
                else replace(run, findings=np.concatenate([resolved, run.findings]))
            )

    def _windows(self, spans: np.ndarray) -> np.ndarray:
        offsets = sizes_to_offsets(spans["stop"] - spans["start"] - self.window + 1)
        starts = (spans["start"] - offsets[:-1])[
            offsets_to_segment_ids(offsets)
        ] + np.arange(offsets[-1])
        return np.rec.fromarrays(
            [starts, starts, starts + self.window], dtype=SPAN_DTYPE
        )

    def _sorted_run(
        self, block: Block, spans: np.ndarray, whole_windows: bool
    ) -> _SortedRun:
        anchors = spans["anchor"]
        suffixes = np.zeros(len(spans), _SUFFIX_DTYPE)
        suffixes["doc_id"], suffixes["start"] = (
            block.ids_at(spans["start"]),
            spans["start"],
        )
        suffixes["size"], suffixes["lead"] = (
            1 + spans["stop"] - anchors,
            anchors - spans["start"],
        )

        # Each row holds the key, the lead (read backwards from the anchor), and the sizes of both.
        padded = np.pad(block.content, (self.lead_width, self.window))
        keys = sliding_window_view(padded, self.key_width)[
            anchors + self.lead_width - 1
        ]
        keys[:, 0] = whole_windows
        keys *= prefix_mask(suffixes["size"], self.key_width)
        leads = sliding_window_view(padded, self.lead_width)[anchors, ::-1]
        leads *= prefix_mask(suffixes["lead"], self.lead_width)
        rows = np.hstack(
            [
                keys,
                leads,
                np.column_stack([suffixes["size"], suffixes["lead"]]).view(np.uint8),
            ]
        )
        order = np.argsort(as_strings(rows), kind="stable")
        rows, suffixes = rows[order], suffixes[order]

        # Among identical rows, the first has the smallest id. Duplicates in later documents are removed entirely,
        # while duplicates with the same id inherit the first row's result.
        is_first = common_prefix_lengths(rows) < rows.shape[1]
        distinct_suffixes = suffixes[is_first]
        duplicates = suffixes[~is_first]
        originals = distinct_suffixes[np.cumsum(is_first)[~is_first] - 1]
        is_later = duplicates["doc_id"] > originals["doc_id"]
        reference_starts = np.where(is_later, duplicates["start"], originals["start"])
        matches = _build_matches(
            duplicates["start"],
            reference_starts,
            0,
            is_later * (duplicates["lead"] + duplicates["size"] - 1),
        )
        keys, leads, _ = np.hsplit(
            rows[is_first], [self.key_width, self.key_width + self.lead_width]
        )
        return _SortedRun(distinct_suffixes, keys, leads, matches)

    def _routing_keys(self, keys: np.ndarray) -> np.ndarray:
        """Truncate each key to the prefix that identical windows always share, so no splitter separates them."""
        return keys * prefix_mask(
            np.where(keys[:, 0], self.key_width, 1 + anchor_length(self.window)),
            self.key_width,
        )

    def _receivers(self, keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        routing_keys = self._routing_keys(keys)
        subpartition_count = math.ceil(self.block_count / self.range_count)
        hash_weights = np.random.RandomState(0).randint(1, 1 << 20, self.key_width)
        subpartition = (
            np.einsum("ij,j->i", routing_keys, hash_weights) % subpartition_count
        )
        return (
            np.searchsorted(splitters, as_strings(routing_keys), side="right")
            * subpartition_count
            + subpartition
        ).astype(np.int32)

    def _front_coded(self, run: _SortedRun, receivers: np.ndarray) -> pa.Table:
        order = np.argsort(receivers, kind="stable")
        suffixes = run.suffixes[order]
        keys = run.keys[order]
        leads = run.leads[order]
        receivers, starts = np.unique(receivers[order], return_index=True)
        offsets = np.append(starts, len(suffixes))
        suffixes["shared"] = common_prefix_lengths(keys)
        suffixes["shared"][starts] = 0
        tails, tail_sizes = front_encode(keys, suffixes["shared"], suffixes["size"])
        leads = leads[prefix_mask(suffixes["lead"], self.lead_width)]
        return pa.table(
            {
                "receiver": receivers,
                "suffixes": pack(suffixes, offsets),
                "tails": pack(tails, sizes_to_offsets(tail_sizes)[offsets]),
                "leads": pack(leads, sizes_to_offsets(suffixes["lead"])[offsets]),
            }
        )

    def _repeated_extents(
        self,
        suffixes: np.ndarray,
        leads: np.ndarray,
        order: np.ndarray,
        lcps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's ``[low, high)`` range covered by windows of earlier documents; ``high`` is zero if none.

        Windows starting ``lookback`` bytes before their anchors are equal if their leads match on the first
        ``lookback`` bytes and their suffixes match on the remaining bytes, making them adjacent in the suffix array.
        """
        lead_order = np.argsort(as_strings(leads), kind="stable")
        lead_lcps = common_prefix_lengths(leads[lead_order])
        rank = np.argsort(order)
        lead_rank = np.argsort(lead_order)
        doc_ids, sizes, lead_sizes = (
            np.ascontiguousarray(suffixes[field])
            for field in ("doc_id", "size", "lead")
        )
        low, high = np.zeros((2, len(suffixes)), np.int16)
        for lookback in range(self.lead_width + 1):
            key_length = self.key_width - lookback
            candidates = np.flatnonzero(
                (lead_sizes >= lookback) & (sizes >= key_length)
            )
            suffix_class = np.cumsum(lcps < key_length)[rank[candidates]]
            lead_class = np.cumsum(lead_lcps < lookback)[lead_rank[candidates]]
            windows, window_ids = np.unique(
                suffix_class * (len(suffixes) + 1) + lead_class, return_inverse=True
            )
            min_doc_ids = np.full(len(windows), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids[candidates])
            duplicates = candidates[doc_ids[candidates] > min_doc_ids[window_ids]]
            low[duplicates] = lead_sizes[duplicates] - lookback
            high[duplicates] = np.maximum(
                high[duplicates], low[duplicates] + self.window
            )
        return low, high


def _build_matches(
    starts: np.ndarray,
    reference_starts: np.ndarray,
    low: np.ndarray | int,
    high: np.ndarray,
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["like"], matches["low"], matches["high"] = (
        starts,
        reference_starts,
        low,
        high,
    )
    return matches


def _remove_spans(documents: pa.Table, told: pa.Table) -> pa.Table:
    block = Block.of(documents)
    starts, stops = _merge_removal_spans(
        block, unpack(told["findings"], _MATCH_DTYPE)[0]
    )
    rows = block.rows_at(starts)
    span_offsets = np.searchsorted(rows, np.arange(len(block.bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - block.bounds[rows], stops - block.bounds[rows]], ["start", "stop"]
    )

    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(block.content)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pack(
                block.content[keep_mask],
                block.bounds - sizes_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )


def _merge_removal_spans(
    block: Block, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the byte ranges to remove into sorted starts and stops that never cross a document boundary."""
    resolved = matches[matches["high"] > 0]
    if not len(resolved):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    resolved = resolved[np.argsort(resolved["start"])]
    references = resolved[
        np.searchsorted(resolved["start"], matches["like"], side="right") - 1
    ]
    has_reference = references["start"] == matches["like"]
    offsets = matches["start"][has_reference].astype(np.int64)
    references = references[has_reference]

    order = np.argsort(offsets + references["low"])
    starts = (offsets + references["low"])[order]
    stops = np.maximum.accumulate((offsets + references["high"])[order])
    is_new_span = np.append(
        True, (starts[1:] > stops[:-1]) | (np.diff(block.rows_at(starts)) > 0)
    )
    return starts[is_new_span], stops[np.append(is_new_span[1:], True)]
