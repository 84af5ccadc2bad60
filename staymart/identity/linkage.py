"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969) without generating record pairs.

The model scores two records by which fields they agree on. The number of pairs that agree on a set of fields is
the product of the left and right record counts, summed over the set's values. Inclusion-exclusion converts those
sums into exact counts per agreement pattern across all pairs. The model is therefore trained on every pair, while
the cost scales with the number of records and a frequent value costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    lit,
    max_by,
    pmod,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from staymart.concurrency import run_concurrently
from staymart.functions.folding import match_key
from staymart.functions.text import extract_digits
from staymart.operators.joins import lookup_join
from staymart.plans.customers import customer_columns, deduplicate_guests
from staymart.sources.scratch import materialise

FIELDS = ("name", "email", "phone", "card", "country")

# An agreement pattern is a bitmask over FIELDS and also a row index into the agreement matrix.
_PATTERNS = range(2 ** len(FIELDS))
_AGREEMENT_MATRIX = np.array(
    [[pattern >> bit & 1 for bit in range(len(FIELDS))] for pattern in _PATTERNS],
    dtype=bool,
)

_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LinkModel:
    """The match prior and the per-field agreement probabilities for matches (m) and non-matches (u)."""

    prior: float
    agreement_if_same: np.ndarray
    agreement_by_chance: np.ndarray

    def probabilities(self) -> np.ndarray:
        """Return the posterior match probability for each agreement pattern."""
        m_probs = self.agreement_if_same
        u_probs = self.agreement_by_chance
        likelihood_ratios = np.where(
            _AGREEMENT_MATRIX, m_probs / u_probs, (1 - m_probs) / (1 - u_probs)
        ).prod(axis=1)
        return 1 / (1 + (1 - self.prior) / (self.prior * likelihood_ratios))


def link_guests(
    staging: DataFrame, customers: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Link each staged guest to the best-matching existing customer that agrees on at least one field.

    Guests are identified by the ``src_row`` kept after deduplication. ``agreed_on`` lists the matching fields,
    ``candidates`` counts the customers tied for best match, and ``customer_id`` is the lowest of their IDs. Every guest
    has a ``match_probability``; ``is_match`` is true if a customer was found and scores at least ``min_probability``.
    """
    guest_hashes, customer_hashes = run_concurrently(
        staging.sparkSession,
        lambda: hash_linkage_fields(
            deduplicate_guests(staging).withColumns(customer_columns()), "src_row"
        ),
        lambda: hash_linkage_fields(customers, "customer_id"),
    )
    shared_values = find_shared_values(guest_hashes, customer_hashes)
    links = find_best_links(
        guest_hashes,
        shared_values,
        fit_link_model(count_patterns(shared_values)),
        min_probability,
    )
    return links.withColumnsRenamed(
        {"record_id": "src_row", "linked_id": "customer_id"}
    )


def hash_linkage_fields(customers: DataFrame, id_col: str) -> DataFrame:
    """Select a ``record_id`` and a 64-bit hash of each normalised field. Empty fields become null."""
    cleaned = {
        "name": match_key(trim(concat("c_first_name", lit(" "), "c_last_name"))),
        "email": match_key(trim("c_email")),
        "phone": extract_digits("c_phone_no"),
        "card": extract_digits("c_credit_last"),
        "country": match_key("country_id"),
    }
    hashes = (
        when(cleaned[field] != "", xxhash64(lit(field), cleaned[field])).alias(field)
        for field in FIELDS
    )
    return materialise(
        customers.select(col(id_col).alias("record_id"), *hashes), "link-records"
    )


def find_shared_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each field-set hash (``value``) present on both sides, with the record count for each side."""
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    value_counts = (
        _explode_by_pattern(combined, _PATTERNS)
        .groupBy("value")
        .agg(
            count_if("is_left").alias("seekers"),
            count_if(~col("is_left")).alias("candidates"),
            F.min(when(~col("is_left"), col("record_id"))).alias("linked_id"),
        )
    )
    return materialise(
        value_counts.filter("seekers > 0 AND candidates > 0"), "shared-values"
    )


def count_patterns(shared_values: DataFrame) -> list[int]:
    """Count all left-right record pairs by their exact agreement pattern."""
    pair_count = col("seekers").cast("decimal(19,0)") * col("candidates")
    superset_counts = dict(
        shared_values.groupBy(_pattern_of_value()).agg(F.sum(pair_count)).collect()
    )
    counts = [int(superset_counts.get(pattern, 0)) for pattern in _PATTERNS]
    for bit in range(len(FIELDS)):
        for pattern in _PATTERNS:
            if not pattern >> bit & 1:
                counts[pattern] -= counts[pattern | 1 << bit]
    return counts


def fit_link_model(pattern_counts: Sequence[int]) -> LinkModel:
    """Fit the model by expectation maximisation, initially treating pairs that agree on 3+ fields as matches."""
    counts = np.array(pattern_counts, dtype=float)

    def estimate_agreement_rates(pair_counts: np.ndarray) -> np.ndarray:
        return (pair_counts @ _AGREEMENT_MATRIX + 0.5) / (pair_counts.sum() + 1)

    match_counts = counts * (_AGREEMENT_MATRIX.sum(axis=1) >= 3)
    for _ in range(_EM_ITERATIONS):
        u_probs = estimate_agreement_rates(counts - match_counts)
        # Enforce m >= u so agreement never lowers a score. find_best_links relies on this to search by field set.
        m_probs = np.maximum(estimate_agreement_rates(match_counts), u_probs)
        model = LinkModel(
            (match_counts.sum() + 0.5) / (counts.sum() + 1), m_probs, u_probs
        )
        match_counts = counts * model.probabilities()
    return model


def find_best_links(
    left: DataFrame, shared_values: DataFrame, model: LinkModel, min_probability: float
) -> DataFrame:
    """Find each left record's best match, using the highest-probability field set it shares with a right record."""
    probabilities = model.probabilities()
    ranked_patterns = sorted(
        _PATTERNS[1:], key=lambda pattern: (probabilities[pattern], pattern)
    )
    candidates = shared_values.withColumn("pattern", _pattern_of_value()).filter(
        "pattern != 0"
    )
    pattern_rank = array_position(
        lit(ranked_patterns).cast("array<int>"), col("pattern")
    )
    best_matches = (
        lookup_join(
            _explode_by_pattern(left, ranked_patterns), candidates, ["value"], "inner"
        )
        .groupBy("record_id")
        .agg(
            *(
                max_by(column, pattern_rank).alias(column)
                for column in ("linked_id", "pattern", "candidates")
            )
        )
    )
    pattern_labels = [
        ",".join(np.array(FIELDS)[field_mask]) for field_mask in _AGREEMENT_MATRIX
    ]
    probability = get(lit(probabilities.tolist()), zeroifnull("pattern"))
    return left.join(best_matches, "record_id", "left").select(
        "record_id",
        "linked_id",
        probability.alias("match_probability"),
        (isnotnull("linked_id") & (probability >= min_probability)).alias("is_match"),
        get(lit(pattern_labels), "pattern").alias("agreed_on"),
        zeroifnull("candidates").alias("candidates"),
    )


def _explode_by_pattern(df: DataFrame, patterns: Sequence[int]) -> DataFrame:
    """Emit one row per record and pattern with no null fields. ``value`` is their hash, with the pattern as low bits."""

    def build_hash_expr(pattern: int) -> str:
        fields = np.array(FIELDS)[_AGREEMENT_MATRIX[pattern]]
        return f"({' ^ '.join(['0L', *fields])}) & {-len(_PATTERNS)} | {pattern}"

    array_expr = (
        f"CAST(array({', '.join(map(build_hash_expr, patterns))}) AS array<bigint>)"
    )
    return df.selectExpr("*", f"explode({array_expr}) AS value").dropna(subset="value")


def _pattern_of_value() -> Column:
    return pmod("value", lit(len(_PATTERNS))).cast("int")
