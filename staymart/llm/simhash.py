"""Near-duplicate detection by SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Similar texts have 64-bit fingerprints with a small Hamming distance. Each mask in a covering family defines one hash
table, keyed by the masked fingerprint. For any pair within the radius, at least one mask excludes all differing bits,
so the pair is guaranteed to share a bucket and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from staymart.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_batch_by_size,
    split_text_batches,
)
from staymart.llm.copies import with_duplicate_index
from staymart.llm.corpus import select_id_and_text, temp_column_names, text_or_empty
from staymart.operators.components import connected_components, min_reachable_nodes
from staymart.operators.grouping import alias_columns, union_all
from staymart.operators.joins import lookup_join
from staymart.operators.sizes import repartition_if_small
from staymart.shipping import ship_library
from staymart.sources.scratch import materialise

# Buckets with more members than this are split before being collected in a task.
BUCKET_LIMIT = 256

_BITS = 64
_HASH_SEED = 42

# Limits on how much a task processes at a time.
_SHINGLE_BATCH_SIZE = 50_000
_MEMBER_BATCH_SIZE = 20_000


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, a bigint ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Each connected component is labelled with
    its smallest ``doc_id``, or null if all its ids are null. Null, empty and blank texts have fingerprint zero, which
    is linked like any other. Texts are never truncated, duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows. ``bucket_limit`` affects only the query plan, not the result.
    """
    fingerprints = fingerprint_documents(documents, shingle_words)
    return _with_min_component_label(
        fingerprints, "doc_id", max_distance, bucket_limit
    ).withColumnRenamed("lowest", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per component. See :func:`find_near_duplicates` for components and text edge cases.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash. Each row is matched on its own text,
    even if its id is duplicated or null, and at most one copy of a duplicate row is kept.
    """
    copy_col, *rank_cols = temp_column_names(
        documents, "copy", "nameless", "id", "content", "repeat"
    )
    indexed = with_duplicate_index(documents, copy_col, ["doc_id"], [text_or_empty()])
    doc_id = col("doc_id").cast("bigint")
    rank_keys = dict(
        zip(
            rank_cols,
            (
                isnull(doc_id),
                zeroifnull(doc_id),
                xxhash64(text_or_empty()),
                col(copy_col),
            ),
        )
    )
    ranked = indexed.select(
        struct(*alias_columns(rank_keys)).alias("rank"), text_or_empty().alias("text")
    )
    fingerprints = _compute_fingerprints(
        repartition_if_small(ranked, "rank"), "rank", shingle_words
    )
    duplicates = _with_min_component_label(
        fingerprints, "rank", max_distance, BUCKET_LIMIT
    ).filter("rank != lowest")
    return lookup_join(
        indexed,
        materialise(duplicates.select("rank.*"), "outranked"),
        rank_keys,
        "anti",
    ).drop(copy_col)


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a SimHash ``fingerprint`` of the bits set in over half of the text's shingle hashes.

    Only ASCII letters are lowercased. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return _compute_fingerprints(select_id_and_text(documents), "doc_id", shingle_words)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending ``base_mask``, such that any ``radius`` other bits are all excluded by some mask.

    Each free bit gets a non-zero label of ``radius + 1`` bits. The mask for label ``v`` includes the bits whose label
    has an odd dot product with ``v``. For any ``radius`` labels, some non-zero ``v`` is orthogonal to all of them.
    Unit vectors are assigned first, so every mask gains a bit as long as more than ``radius`` bits are free.
    """
    labels = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    bit_values = {
        bit: -(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in free_bits
    }
    return [
        base_mask
        + sum(
            bit_values[bit]
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & v).bit_count() % 2
        )
        for v in labels
    ]


def link_close_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges ``a, b`` that yield the same connected components as linking all pairs within ``radius``.

    ``fingerprints`` must be distinct and materialised. Buckets with more than ``bucket_limit`` members are never
    collected. Their members can differ only outside the mask, so they are split with a covering family over those
    bits until all buckets are within the limit. Each bucket then contributes a spanning forest.
    """
    if bucket_limit < 1 << radius:
        raise ValueError(
            f"A radius of {radius} needs a bucket limit of at least {1 << radius}."
        )
    spark = fingerprints.sparkSession
    bucket_keys = ["mask", "key"]
    ship_library(spark)
    pending, masks, levels = (
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        mask_families = create_map(
            *(lit(item) for mask in masks for item in _mask_family_entry(radius, mask))
        )
        entries = pending.select(
            "fingerprint", explode(mask_families[col("mask")]).alias("mask")
        )
        entries = entries.withColumn("key", expr("fingerprint & mask"))
        # Deduplicate, since splitting two oversized buckets can produce the same sub-bucket.
        entries = entries.distinct() if levels else entries
        bucket_sizes = entries.groupBy(*bucket_keys).count()
        oversized = materialise(
            bucket_sizes.filter(col("count") > bucket_limit).select(*bucket_keys),
            "crowded-buckets",
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        levels.append(
            lookup_join(entries, oversized, bucket_keys, "anti") if masks else entries
        )
        if masks:
            pending = materialise(
                lookup_join(entries, oversized, bucket_keys, "semi"), "crowd"
            )
    buckets = union_all(
        level.groupBy(*bucket_keys).agg(collect_list("fingerprint").alias("members"))
        for level in levels
    )
    candidate_buckets = buckets.filter(size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        partial(_spanning_edges, radius=radius), "a bigint, b bigint"
    )


def _compute_fingerprints(
    texts: DataFrame, label_col: str, shingle_words: int
) -> DataFrame:
    """Return each row's ``label_col`` and the ``fingerprint`` of its ``text``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            fingerprints = b"".join(
                _simhash(text, shingle_words) for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {
                    label_col: batch[label_col],
                    "fingerprint": np.frombuffer(fingerprints, np.int64),
                }
            )

    ship_library(texts.sparkSession)
    schema = f"{label_col} {texts.schema[label_col].dataType.simpleString()}, fingerprint bigint"
    return texts.withColumn("text", col("text").cast("binary")).mapInArrow(
        fingerprint_batches, schema
    )


def _with_min_component_label(
    fingerprints: DataFrame, label_col: str, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``label_col`` and ``fingerprint``, with its component's minimum label as ``lowest``."""
    fingerprints = materialise(fingerprints, "fingerprints")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(label_col).alias("first"), F.count("*").alias("members")
    )
    groups = materialise(groups, "print-classes")
    edges = link_close_fingerprints(groups.select("fingerprint"), radius, bucket_limit)

    # Most documents are singletons that keep their own label, so only labels for duplicates are joined back.
    with_components = lookup_join(
        groups,
        connected_components(edges).toDF("fingerprint", "component"),
        ["fingerprint"],
    )
    duplicates = with_components.filter("component IS NOT NULL OR members > 1")
    duplicates = materialise(
        duplicates.withColumn("component", coalesce("component", "fingerprint")),
        "grouped",
    )
    min_labels = materialise(
        duplicates.groupBy("component").agg(F.min("first").alias("lowest")),
        "component-names",
    )
    label_lookup = lookup_join(duplicates, min_labels, ["component"], "inner").select(
        "fingerprint", "lowest"
    )
    labelled = lookup_join(
        fingerprints, materialise(label_lookup, "print-components"), ["fingerprint"]
    )
    return labelled.select(
        label_col, "fingerprint", coalesce("lowest", label_col).alias("lowest")
    )


def _mask_family_entry(radius: int, mask: int) -> tuple[np.int64, np.ndarray]:
    return np.int64(mask), np.array(covering_masks(radius, mask), np.int64)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hash_batch)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buckets in split_batch_by_size(
            batch, pc.list_value_length(batch["members"]), _MEMBER_BATCH_SIZE
        ):
            members = buckets["members"].flatten().to_numpy()
            pairs = _find_close_pairs(
                members,
                sizes_to_offsets(pc.list_value_length(buckets["members"]).to_numpy()),
                radius,
            )
            fingerprints, node_ids = np.unique(members, return_inverse=True)
            roots = fingerprints[
                min_reachable_nodes(node_ids[pairs], len(fingerprints))
            ]
            yield pa.record_batch(
                {
                    "a": roots[roots != fingerprints],
                    "b": fingerprints[roots != fingerprints],
                }
            )


def _find_close_pairs(
    members: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs of same-bucket members within Hamming distance ``radius``, vectorized across buckets."""
    bits = members.view(np.uint64)
    bucket_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    indices, pairs = np.arange(len(members)), []
    for gap in count(1):
        indices = indices[indices + gap < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + gap]) <= radius
        ]
        pairs.append(np.column_stack([matches, matches + gap]))
        if not len(indices):
            return np.concatenate(pairs)
