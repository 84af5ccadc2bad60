"""Convert between Arrow batches and NumPy arrays inside a task, without creating a Python object per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[code] for code in codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries, so that no slice exceeds ``limit`` by more than the size of its last row."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes.to_numpy())[:-1] // limit, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text``, to bound a task's working memory."""
    for batch in batches:
        yield from split_batch_by_size(batch, pc.binary_length(batch["text"]), limit)
        # Workers outlive their tasks, and Arrow would hold on to freed memory that the executor's other processes need.
        pa.default_memory_pool().release_unused()


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of fixed-size records into one binary value."""
    byte_offsets = pa.array(
        np.asarray(offsets, np.int64) * records.itemsize, pa.int32()
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string values into a flat array of records and the offsets of each value."""
    combined = values.cast(pa.large_binary())
    combined = (
        combined.combine_chunks() if isinstance(combined, pa.ChunkedArray) else combined
    )
    if not len(combined):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = combined.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(combined) + 1, 8 * combined.offset
    )
    records = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return records, (byte_offsets - byte_offsets[0]) // records.itemsize


def split_words(texts: pa.Array) -> EncodedWords:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )
