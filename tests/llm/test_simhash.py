"""Test SimHash fingerprints and connected components against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from staymart.llm import queries
from staymart.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_close_fingerprints,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    create_documents_df,
    get_min_id,
    sort_nulls_first,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support import create_df, collect_sorted_rows

UINT64_MASK = 2**64 - 1


def to_signed_int64(bits):
    return bits - 2**64 if bits >> 63 else bits


def compute_expected_simhash(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_components(fingerprints, radius):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def compute_expected_rows(rows):
    fingerprints = [(doc_id, compute_expected_simhash(text)) for doc_id, text in rows]
    components = compute_expected_components([bits for _, bits in fingerprints], 2)
    component_ids = {
        members: get_min_id(i for i, bits in fingerprints if bits in members)
        for members in set(components.values())
    }
    return sort_nulls_first(
        (doc_id, to_signed_int64(bits), component_ids[components[bits]])
        for doc_id, bits in fingerprints
    )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for _ in range(6):
        words = generate_prose(rng, 900).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows()]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, *covering_masks(2)[:2]):
        masks, free_bits = covering_masks(radius, fixed_mask), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 1000), (2, 4), (3, 40)])
def test_dense_cluster_components_match_brute_force(spark, radius, bucket_limit):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = [1 << bit for bit in (*range(0, 63, 3), 63)]
    cluster = {
        centre ^ sum(rng.sample(variable_bits, rng.randrange(9))) for _ in range(500)
    }
    fingerprints = [
        to_signed_int64(bits)
        for bits in cluster | {rng.getrandbits(64) for _ in range(100)}
    ]
    edges_df = link_close_fingerprints(
        create_df(spark, "fingerprint bigint", zip(fingerprints)), radius, bucket_limit
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == compute_expected_components(fingerprints, radius)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_near_duplicate_components_match_brute_force(request, rows, session):
    expected = compute_expected_rows(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert (
        collect_sorted_rows(
            find_near_duplicates(
                create_documents_df(request.getfixturevalue(session), rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_deduplication_keeps_one_row_per_component(request, rows, session):
    duplicate_id_rows = [
        (7000, "a copy"),
        (7001, "A COPY"),
        (7001, "its own text"),
        (7002, "tie"),
        (7002, "TIE"),
    ]
    rows = [*rows, *duplicate_id_rows, (None, "LOST"), (None, "nameless and alone")]
    input_df = create_documents_df(request.getfixturevalue(session), rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes

    fingerprints = {text: compute_expected_simhash(text) for _, text in rows}
    components = compute_expected_components(list(fingerprints.values()), 2)
    expected = [
        (members, get_min_id(i for i, text in rows if fingerprints[text] in members))
        for members in set(components.values())
    ]
    assert Counter(
        (components[fingerprints[text]], i)
        for i, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_query_returns_hex_fingerprints(spark, data_root):
    data_dir = data_root / "sf0.001"
    documents = pq.read_table(data_dir / "documents.parquet").to_pydict()
    component_rows = compute_expected_rows(zip(documents["doc_id"], documents["text"]))
    expected = [
        (doc_id, f"{bits & UINT64_MASK:016x}", component_id)
        for doc_id, bits, component_id in component_rows
    ]
    assert (
        collect_sorted_rows(queries.simhash_near_dedup(spark, str(data_dir)))
        == expected
    )
