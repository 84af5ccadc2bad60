"""Tests for record linkage against a brute-force reference and ground truth. All personal data is synthetic."""

import random
from collections import Counter

import pytest

from staymart.identity import linkage, queries
from staymart.model import CUSTOMER, STAGING
from staymart.plans.customers import customer_columns, deduplicate_guests
from staymart.sources.inputs import read_inputs
from tests.samples import booking, make_customer, create_table_df


def compute_agreement_pattern(left, right):
    agreements = (
        left[field] is not None and left[field] == right[field]
        for field in linkage.FIELDS
    )
    return sum(agrees << bit for bit, agrees in enumerate(agreements))


def test_patterns_and_links_match_brute_force(spark, awkward_dir):
    staging_df, customers_df = read_inputs(spark, awkward_dir, STAGING, CUSTOMER)
    hashed_guests_df = linkage.hash_linkage_fields(
        deduplicate_guests(staging_df).withColumns(customer_columns()), "src_row"
    )
    hashed_customers_df = linkage.hash_linkage_fields(customers_df, "customer_id")
    customer_rows = hashed_customers_df.collect()
    patterns = {
        guest.record_id: {
            c.record_id: compute_agreement_pattern(guest, c) for c in customer_rows
        }
        for guest in hashed_guests_df.collect()
    }

    shared_values = linkage.find_shared_values(hashed_guests_df, hashed_customers_df)
    pattern_counts = linkage.count_patterns(shared_values)
    assert Counter(dict(enumerate(pattern_counts))) == Counter(
        pattern for pairs in patterns.values() for pattern in pairs.values()
    )

    model = linkage.fit_link_model(pattern_counts)
    probabilities = model.probabilities()
    links = linkage.find_best_links(
        hashed_guests_df, shared_values, model, min_probability=0.5
    ).collect()
    assert len(links) == len(patterns) and any(link.candidates for link in links)
    for link in links:
        max_probability = max(
            probabilities[pattern] for pattern in patterns[link.record_id].values()
        )
        assert link.is_match == (
            max_probability >= 0.5
        ) and link.match_probability == pytest.approx(max_probability)
        assert (link.linked_id is not None) == any(patterns[link.record_id].values())
        if link.linked_id is not None:
            assert (
                probabilities[patterns[link.record_id][link.linked_id]]
                == link.match_probability
            )


def test_links_returning_guests_despite_changed_details(spark):
    rng = random.Random(2)

    def generate_person():
        return {
            "name": f"Given{rng.randrange(25)} Family{rng.randrange(40)}",
            "email": f"{rng.randrange(10**9)}@mail.example",
            "phone_number": f"+999-{rng.randrange(10**9)}",
            "credit_card": f"{rng.randrange(10**4):04}",
            "country": rng.choice(["XAA", "XAA", "XAB", "XAC", "XAD"]),
        }

    people = [generate_person() for _ in range(1500)]
    columns = (
        "c_first_name",
        "c_last_name",
        "c_email",
        "c_phone_no",
        "c_credit_last",
        "country_id",
    )
    customers = [
        make_customer(i, **dict(zip(columns, [*name.split(), *details])))
        for i, (name, *details) in enumerate(map(dict.values, people[:1000]))
    ]
    bookings = [
        booking(
            i,
            **person
            | {
                field: new_value
                for field, new_value in generate_person().items()
                if rng.random() < 0.2
            },
        )
        for i, person in enumerate(people[500:], 500)
    ]
    links = linkage.link_guests(
        create_table_df(spark, STAGING, bookings),
        create_table_df(spark, CUSTOMER, customers),
    ).collect()
    true_positives = sum(
        link.is_match and link.customer_id == link.src_row for link in links
    )
    assert len(links) == len(bookings)
    assert true_positives >= 0.97 * 500 and true_positives >= 0.99 * sum(
        link.is_match for link in links
    )


def test_empty_input_returns_no_links(spark, empty_dir):
    assert queries.link_guests_learned(spark, empty_dir).collect() == []
