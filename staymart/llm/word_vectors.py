"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), with per-document pooling.

Every word has a fixed, sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors
over the whole corpus, so words used in similar contexts get similar vectors. Suffix vectors are learned the same way
and provide a signal for words too rare to have a reliable vector. Words and suffixes are hashed into a fixed number
of slots, so the embedding table is 9 MB regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymart.llm.arrays import (
    offsets_to_segment_ids,
    pack,
    split_words,
    split_text_batches,
    unpack,
)
from staymart.llm.corpus import select_id_and_text
from staymart.shipping import ship_library

DIMENSIONS = 64

# A document vector concatenates three pooled vectors: words, suffixes, and suffixes of repeated words.
POOLED_DIMENSIONS = 3 * DIMENSIONS

_WORD_SLOTS, _ENDING_SLOTS = 1 << 15, 1 << 11
_SLOTS = _WORD_SLOTS + _ENDING_SLOTS
_SUFFIX_BYTES = 2
_INDEX_SIGNS = (1, -1, 1, -1)

# A word counts as repeated if it also occurs within this many preceding words.
_ECHO_WORDS = 8

# The table is split into this many bands for the shuffle, so that up to as many tasks can sum it in parallel.
_BANDS = 256


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Return one vector per slot: its normalised context vector plus half its normalised index vector."""
    ship_library(documents.sparkSession)
    schema = "band int, sums binary"
    partial_sums = (
        select_id_and_text(documents).select("text").mapInArrow(_sum_contexts, schema)
    )
    contexts = _add_bands(
        partial_sums.repartition("band")
        .mapInArrow(_merge_bands, schema)
        .toArrow()
        .to_batches()
    )

    index_vectors = np.zeros((_SLOTS, DIMENSIONS))
    np.put_along_axis(
        index_vectors, _index_dimensions().T, np.array(_INDEX_SIGNS), axis=1
    )
    return (
        _l2_normalize(contexts.reshape(_SLOTS, DIMENSIONS).astype(float))
        + _l2_normalize(index_vectors) / 2
    ).astype(np.float32)


def pool_documents(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool all words of each text into a vector of size ``POOLED_DIMENSIONS``. Texts without words get zeros."""
    word_slots, suffix_slots, offsets = _compute_slots(texts)
    doc_indices = offsets_to_segment_ids(offsets)
    is_repeat = np.zeros(len(word_slots), bool)
    for lag in range(1, _ECHO_WORDS + 1):
        is_repeat[lag:] |= (word_slots[lag:] == word_slots[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )

    def sum_vectors(slots: np.ndarray) -> np.ndarray:
        unique_slots, counts = np.unique(slots, return_counts=True)
        return np.einsum("i,ij->j", counts.astype(np.float32), vectors[unique_slots])

    pooled = np.zeros((len(texts), POOLED_DIMENSIONS), np.float32)
    for doc_index, (start, stop) in enumerate(pairwise(offsets.tolist())):
        doc_suffixes = suffix_slots[start:stop]
        slot_groups = (
            word_slots[start:stop],
            doc_suffixes,
            doc_suffixes[is_repeat[start:stop]],
        )
        pooled[doc_index] = np.concatenate(
            [sum_vectors(slots) for slots in slot_groups]
        ) / max(stop - start, 1)
    return pooled


def _compute_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash slots of each word and of its suffix, and the offsets that delimit each text's words."""

    def hash_values(values: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(crc32, values.to_numpy(zero_copy_only=False)), np.int64, len(values)
        )

    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.binary())
    suffixes = pc.binary_slice(
        pc.binary_reverse(vocabulary), 0, _SUFFIX_BYTES
    ).dictionary_encode()
    suffix_slots = (_WORD_SLOTS + hash_values(suffixes.dictionary) % _ENDING_SLOTS)[
        suffixes.indices.to_numpy()
    ]
    return (
        (hash_values(vocabulary) % _WORD_SLOTS)[words.codes],
        suffix_slots[words.codes],
        words.bounds,
    )


@cache
def _index_dimensions() -> np.ndarray:
    """Return the non-zero dimensions of the index vectors, by sign and slot. Each sign uses a disjoint range."""
    dims_per_sign = DIMENSIONS // len(_INDEX_SIGNS)
    local_dims = np.random.RandomState(0).randint(
        dims_per_sign, size=(len(_INDEX_SIGNS), _SLOTS)
    )
    return local_dims + dims_per_sign * np.arange(len(_INDEX_SIGNS))[:, None]


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's context vectors before the shuffle. Integer sums are order-independent."""
    sums = np.zeros(_SLOTS * DIMENSIONS, np.int64)
    for batch in split_text_batches(batches):
        *slot_groups, offsets = _compute_slots(batch["text"])
        bigram_starts = np.flatnonzero(np.diff(offsets_to_segment_ids(offsets)) == 0)
        for slots in slot_groups:
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            for target_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for dims, sign in zip(_index_dimensions(), _INDEX_SIGNS):
                    np.add.at(sums, target_offsets + dims[neighbours], sign)
    yield _to_band_batch(sums.reshape(_BANDS, -1))


def _merge_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _to_band_batch(_add_bands(batches))


def _add_bands(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros((_BANDS, _SLOTS * DIMENSIONS // _BANDS), np.int64)
    for batch in batches:
        for band, values in zip(
            batch["band"].to_pylist(),
            unpack(batch["sums"], np.int64)[0].reshape(-1, len(sums.T)),
        ):
            sums[band] += values
    return sums


def _to_band_batch(sums: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
    return pa.record_batch(
        {
            "band": nonzero,
            "sums": pack(
                sums[nonzero].ravel(), np.arange(len(nonzero) + 1) * sums.shape[1]
            ),
        }
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
