"""Two-pass exact deduplication, in which the second pass shuffles only candidate duplicates.

The first pass adds each text's SHA-256 to a counting Bloom filter, and keeps one bit per counter: whether it reached
two. In the second pass, a row with any of its bits unset is guaranteed unique and skips the shuffle. The remaining
rows, which include a few false positives, are grouped by digest. Only DataFrame functions are used.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. Nothing is trimmed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
)

from staymart.llm.corpus import select_id_and_text, temp_column_names, text_or_empty
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialise

# The counters grow with the corpus, but the bits of the duplicate digests are folded into at most this many 64-bit
# words for the broadcast. At two duplicated texts per word, 99.9% of unique rows skip the shuffle, and at sixteen
# 80% do. Beyond that more rows are shuffled, but the result is the same.
MAX_FILTER_WORDS = 1 << 23
_ROWS_PER_WORD = 2

# A digest maps to one word, and to one bit in each of its four lanes, so that a probe is a single lookup.
_LANES, _LANE_BITS = 4, 16

# Matches runs of whitespace other than a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Exactly one row per duplicate group is kept, even among identical rows: one with the smallest ``doc_id``, nulls
    last. A null text is treated as empty, texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    digests = select_id_and_text(documents).select(
        "doc_id", _text_digest().alias("text_sha256")
    )
    digests = materialise(
        digests.withColumn("row", monotonically_increasing_id()), "digests"
    )
    unique, candidates = split_by_duplicate_filter(
        digests, "text_sha256", max_filter_words
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        min_by("row", _survivor_sort_key()).alias("keep_row"),
    )
    joined = lookup_join(
        candidates,
        materialise(groups, "copy-groups"),
        ["text_sha256"],
        "inner",
        key_source=digests,
    )
    return unique.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    ).union(
        joined.selectExpr(
            "doc_id", "keep_id", "group_size", "row = keep_row", "text_sha256"
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the full rows that :func:`find_exact_duplicates` keeps, deduplicating map-side before the shuffle."""
    digest_col, row_col = temp_column_names(documents, "digest", "row")
    hashed = documents.select(
        struct("*").alias(row_col), "doc_id", _text_digest().alias(digest_col)
    )
    unique, candidates = split_by_duplicate_filter(hashed, digest_col, max_filter_words)
    survivors = candidates.groupBy(digest_col).agg(
        min_by(row_col, _survivor_sort_key()).alias(row_col)
    )
    return unique.select(f"{row_col}.*").union(survivors.select(f"{row_col}.*"))


def split_by_duplicate_filter(
    rows: DataFrame, digest_col: str, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split by hex digest into guaranteed unique rows and candidate duplicates. Neither result needs a shuffle."""
    word_index = _parse_hex_slice(digest_col, _LANES, 15) % max(
        1, rows.count() // _ROWS_PER_WORD
    )
    bits = [
        (_parse_hex_slice(digest_col, lane, 1) + lane * _LANE_BITS).cast("int")
        for lane in range(_LANES)
    ]

    word_col, mask_col = temp_column_names(rows, "word", "twice")
    counters = (
        rows.select(word_index.alias(word_col), explode(array(*bits)).alias("bit"))
        .groupBy(word_col, "bit")
        .count()
    )
    words = (
        counters.filter("count > 1")
        .groupBy(word_col)
        .agg(bit_or(_bit_mask(col("bit"))).alias(mask_col))
    )
    folded = words.filter(bit_count(mask_col) >= _LANES).groupBy(
        (col(word_col) % max_filter_words).alias(word_col)
    )
    bloom_filter = broadcast(
        materialise(folded.agg(bit_or(mask_col).alias(mask_col)), "repeat-filter")
    )

    probe_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, bits))
    is_candidate = (word_index % max_filter_words == col(word_col)) & (
        bitwise_not(mask_col).bitwiseAND(probe_mask) == 0
    )
    return rows.join(bloom_filter, is_candidate, "anti"), rows.join(
        bloom_filter, is_candidate, "semi"
    )


def _text_digest() -> Column:
    # The coalesce makes the digest non-nullable, so the optimiser does not recompute it for a null check.
    return coalesce(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " "), 256), lit("")
    )


def _survivor_sort_key() -> Column:
    return struct(isnull("doc_id"), "doc_id")


def _parse_hex_slice(digest_col: str, start: int, length: int) -> Column:
    return conv(substring(digest_col, start + 1, length), 16, 10).cast("bigint")


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit)
