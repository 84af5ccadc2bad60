"""Test suffix sorting and repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import queries, suffix_dedup
from staymart.llm.arrays import sizes_to_offsets
from staymart.llm.string_merge import (
    common_prefix_lengths,
    front_decode,
    front_encode,
    merge_runs,
)
from staymart.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows

WINDOW_SIZE = 6


def compute_expected_rows(rows, window=50):
    documents = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window, results = {}, []
    for doc_id, rank, text in sorted(documents, key=lambda row: row[1]):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if (
                first_rank_by_window.setdefault(text[offset : offset + window], rank)
                < rank
            ):
                removal_mask[offset : offset + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return sort_nulls_first(results)


def generate_overlapping_texts(seed, count):
    """Generate documents that share substrings of varying length. A third also contain the same boilerplate."""
    rng = random.Random(seed)
    boilerplate = generate_prose(rng, 40)
    texts = [generate_prose(rng, 300)]
    for i in range(count):
        parts = [boilerplate] * (i % 3 == 0) * rng.randint(1, 2)
        for _ in range(4):
            source_text = rng.choice(texts)
            start = rng.randrange(len(source_text))
            parts += [
                source_text[start : start + rng.randrange(20, 130)],
                generate_prose(rng, rng.randrange(1, 9)),
            ]
        texts.append("".join(rng.sample(parts, len(parts))))
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=WINDOW_SIZE), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sort_order_and_prefix_lengths(runs):
    texts = [text.encode() for run in runs for text in sorted(run)]
    padded = [text.ljust(WINDOW_SIZE, b"\0") for text in texts]
    matrix = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_SIZE)
    sizes = np.array(list(map(len, texts)))
    run_offsets = sizes_to_offsets(list(map(len, runs)))
    prefix_lengths = common_prefix_lengths(matrix)
    prefix_lengths[run_offsets[:-1]] = 0
    tails, _ = front_encode(matrix, prefix_lengths, sizes)
    assert len(tails) == np.maximum(sizes - prefix_lengths, 0).sum()

    order, merged_prefix_lengths = merge_runs(
        front_decode(tails, prefix_lengths, sizes, WINDOW_SIZE),
        prefix_lengths,
        run_offsets,
    )
    merged = [padded[row] for row in order]
    assert sorted(order) == list(range(len(texts))) and merged == sorted(padded)
    assert list(merged_prefix_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize(
    ("block_bytes", "hot_above"),
    [(10**9, 1000), (5000, 1000), (5000, 8), (20_000, 0)],
    ids=lambda value: str(value),
)
def test_passage_removal_matches_brute_force(shuffling_spark, block_bytes, hot_above):
    rows = generate_overlapping_texts(seed=block_bytes + hot_above, count=200)
    deduplicated_df = remove_repeated_passages(
        create_documents_df(shuffling_spark, rows), 50, block_bytes, hot_above
    )
    assert collect_sorted_rows(deduplicated_df) == compute_expected_rows(rows)


@pytest.mark.parametrize("window", [16, 23, 300])
def test_custom_window_sizes_with_small_alphabet(spark, window):
    rng = random.Random(window)
    weights = (window, 1, 1)
    rows = [
        (doc_id, "".join(rng.choices("\0aé", weights, k=rng.randrange(900))))
        for doc_id in range(60)
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), window, 4000, 30)
    ) == compute_expected_rows(rows, window)


def test_handles_edge_case_rows(spark):
    rows = generate_edge_case_rows(long_words=30_000)
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == compute_expected_rows(rows)


def test_duplicate_rows_across_blocks_do_not_deduplicate_each_other(spark):
    rows = generate_overlapping_texts(seed=5, count=60)
    rows += [min(rows), rows[30], (None, generate_prose(random.Random(6), 50))] * 15
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), 50, 3000, 8)
    ) == compute_expected_rows(rows)


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    text = generate_prose(random.Random(3), 80).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:100]),
        (2, text[100:200] * 2),
        (3, f"<{text[:49]}>"),
        (4, f"[{text[10:60]}]"),
        (5, text[75:125]),
        (6, text[50:150]),
    ]
    deduplicated_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "removed") == [
        (1, []),
        (2, []),
        (3, []),
        (4, [(1, 51)]),
        (5, []),
        (6, [(0, 100)]),
    ]


def test_merges_when_block_count_exceeds_max_ranges(spark):
    rows = generate_overlapping_texts(seed=4, count=25)
    block_bytes = (
        sum(len(text) for _, text in rows) // (3 * suffix_dedup.MAX_RANGES) or 1
    )
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), 50, block_bytes, 6)
    ) == compute_expected_rows(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no_rows", "no_windows"]
)
def test_handles_input_without_full_windows(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == compute_expected_rows(rows)


def test_query_returns_per_document_summary(spark, data_root):
    data_dir = data_root / "sf0.001"
    documents = pq.read_table(data_dir / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in compute_expected_rows(
            zip(documents["doc_id"], documents["text"])
        )
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, str(data_dir)))
        == expected
    )
