"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from staymart.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack,
    split_words,
    split_text_batches,
    unpack,
)
from staymart.llm.corpus import select_id_and_text
from staymart.shipping import ship_library

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker caches the token ids of this many short words (about 35 MB). Uncached words are re-encoded per batch.
_WORD_CACHE_SIZE = 250_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2000

# Encoding this text word by word gives different ids if the tokenizer keeps whitespace, or merges or marks across it.
_PROBE_TEXT = (
    "  It's one\ttest,\n\nof the 12 mixedCase WORDS  \r\nin café É. of the end "
)

# Most uncached words are Latin letters (below this code point) followed by at most one of these punctuation marks.
_LATIN_END = 0x250
_PUNCTUATION = ".,;:!?"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 values and ``start`` is
    the chunk's token offset in its document. ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to
    exist on the driver. A null or empty text yields one chunk containing only ``eos_id``. Every row is encoded
    without truncation, including duplicates and rows with a null id. Other columns are ignored, and empty input
    gives empty output.
    """
    spark = documents.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in split_text_batches(batches, 4 << 20):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            doc_chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // max_tokens))
            doc_indices = offsets_to_segment_ids(doc_chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            chunk_boundaries = np.append(
                offsets[doc_indices] + chunk_indices * max_tokens, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": np.diff(chunk_boundaries),
                    "ids": pack(ids, chunk_boundaries),
                }
            )

    texts = select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class _CachingEncoder:
    """Encoder that caches token ids per word if the tokenizer encodes whitespace-separated words independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._spellings = self._spell_letters()
        self._mark_ids = {
            mark: self._text_ids(mark)
            for mark in _PUNCTUATION
            if len(self._split(f"a{mark}")) == 2
        }
        letters = "".join(map(chr, self._spellings))
        marks = "".join(self._mark_ids)
        self._plain = re.compile(f"([ {letters}]+)([ {marks}]?)")
        has_word_suffix = bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )
        self._by_word = has_word_suffix and self._text_ids(_PROBE_TEXT) == b"".join(
            self._word_ids(_PROBE_TEXT.split())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return unpack(
                pa.array(map(self._text_ids, texts.to_pylist()), pa.large_binary()),
                TOKEN_ID_DTYPE,
            )
        words = split_words(texts)
        encoded = pa.array(
            self._recalled_ids(words.vocabulary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, word_offsets = unpack(encoded.take(words.codes), TOKEN_ID_DTYPE)
        return ids, word_offsets[words.bounds]

    def _recalled_ids(self, words: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            for index, ids in zip(
                indices, self._word_ids([words[index] for index in indices])
            ):
                encoded[index] = ids
                if (
                    len(self._known) < _WORD_CACHE_SIZE
                    and len(words[index]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[words[index]] = ids
        return encoded

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Encode each word. Simple Latin words skip normalisation and pre-tokenization, which dominate the runtime."""
        matches = list(map(self._plain.fullmatch, words))
        model_tokenize = self._tokenizer.model.tokenize

        def encode_simple_word(letters: str, mark: str) -> bytes:
            ids = [
                token.id for token in model_tokenize(letters.translate(self._spellings))
            ]
            return struct.pack(f"<{len(ids)}I", *ids) + self._mark_ids.get(mark, b"")

        fallback_words = [word for word, match in zip(words, matches) if not match]
        encoding = self._tokenizer.encode(
            fallback_words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(fallback_words) + 1))
        fallback_ids = iter(
            pack(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets).to_numpy(
                zero_copy_only=False
            )
        )
        return [
            encode_simple_word(*match.groups()) if match else next(fallback_ids)
            for match in matches
        ]

    def _spell_letters(self) -> dict[int, str]:
        """Map each Latin letter to its normalised mid-word form. Empty if a word could contain an added token."""
        if any(
            token.content.rstrip(_PUNCTUATION).isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return {}
        splits = {
            code: self._split(f"a{chr(code)}a")
            for code in range(_LATIN_END)
            if chr(code).isalpha()
        }
        return {
            code: parts[0][1:-1]
            for code, parts in splits.items()
            if re.fullmatch("a[^ ]+a", " ".join(parts))
        }

    def _split(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = normaliser.normalize_str(text) if normaliser else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(normalised)]
            if pre_tokenizer
            else [normalised]
        )

    def _text_ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
