"""Test that sequence packing preserves token ids exactly and leaves minimal unused capacity."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymart.llm import production, queries
from staymart.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from staymart.llm.tokens import tokenizer_file
from tests.llm.corpora import (
    create_documents_df,
    sort_nulls_first,
    generate_edge_case_rows,
)
from tests.support import create_df, collect_sorted_rows


def compute_expected_chunks(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sort_nulls_first(chunks)


def count_contiguous_sequences(packed_df, max_tokens):
    spans_by_sequence = defaultdict(list)
    for sequence_id, *span in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        spans_by_sequence[sequence_id].append(span)
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*spans)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and sum(lengths) <= max_tokens
        )
    return len(spans_by_sequence)


def test_replaces_smallest_item_with_tighter_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in bin_items] for bin_items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)))
def test_each_item_is_packed_once_and_fits_no_earlier_bin(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    for i, bin_items in enumerate(bins):
        free_space = 30 - sum(lengths[item] for item in bin_items)
        assert free_space >= 0 and all(
            lengths[item] > free_space
            for later_bin in bins[i + 1 :]
            for item in later_bin
        )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="longer"):
        list(best_two_fit([11], 10))


@pytest.mark.parametrize("tokenizer", [production.TOKENIZER, "byte_bpe_50k.json"])
def test_packed_token_ids_match_full_text_tokenization(spark, tokenizer):
    rng = random.Random(12)
    path = tokenizer_file(tokenizer)
    fragments = [
        *" \n\t'sA1.Σİ\x1f\x85\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}",
        "it",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ]
    rows += [
        *generate_edge_case_rows(long_words=8000),
        *((200 + num_words, "a " * num_words) for num_words in (62, 63, 64, 127)),
    ]
    packed_df = pack_documents(create_documents_df(spark, rows), path, max_tokens=64)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == compute_expected_chunks(rows, path, 64)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_contiguous_sequences(packed_df, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(
    spark, shuffling_spark
):
    rng = random.Random(13)
    rows = [
        (doc_id, 0, min(2048, math.ceil(rng.lognormvariate(6, 1))), "old")
        for doc_id in range(12_000)
    ]
    schema = "doc_id bigint, piece int, length bigint, offset string"
    packed_df = pack_pieces(create_df(spark, schema, rows), 2048, pool_pieces=3000)
    assert (
        count_contiguous_sequences(packed_df, 2048)
        <= 1.003 * sum(row[2] for row in rows) / 2048
    )
    assert collect_sorted_rows(
        pack_pieces(create_df(shuffling_spark, schema, rows[::-1]), 2048, 3000)
    ) == collect_sorted_rows(packed_df)


def test_duplicates_of_a_document_never_share_a_sequence(spark):
    rng = random.Random(14)
    rows = [(doc_id, 0, rng.randrange(1, 500)) for doc_id in range(500)] * 4
    packed_df = pack_pieces(
        create_df(spark, "doc_id bigint, piece int, length bigint", rows),
        2048,
        pool_pieces=500,
    )
    assert len(set(collect_sorted_rows(packed_df, "doc_id", "sequence_id"))) == len(
        rows
    )


def test_hot_key_is_spread_across_pools(spark):
    rows = [
        (None, 0, 1) if doc_id % 3 == 0 else (doc_id, 0, doc_id % 60)
        for doc_id in range(3000)
    ]
    packed_df = pack_pieces(
        create_df(spark, "doc_id bigint, piece int, length bigint", rows),
        64,
        pool_pieces=100,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "length"
    ) == sort_nulls_first(rows)
    assert (
        max(
            Counter(
                sequence_id % 30
                for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
            ).values()
        )
        < 150
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            pack_documents(
                create_documents_df(spark, []), tokenizer_file(production.TOKENIZER)
            )
        )
        == []
    )


def test_query_returns_checksum_for_each_chunk(spark, data_root):
    data_dir = data_root / "sf0.001"
    table = pq.read_table(data_dir / "documents.parquet").to_pydict()
    chunks = compute_expected_chunks(
        zip(table["doc_id"], table["text"]), tokenizer_file(production.TOKENIZER), 2048
    )
    packed_df = queries.best_fit_packing(spark, str(data_dir))
    assert [row[:5] for row in collect_sorted_rows(packed_df)] == [
        (*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in chunks
    ]
    assert (
        count_contiguous_sequences(packed_df, 2048)
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )
