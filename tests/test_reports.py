"""Tests for each exact report against hand-calculated results for five reservations. Day 0 is 1 January 2021.

| id | customer | reserved, assigned room | booked | stay  | rate | outcome                                        |
| 1  | 1        | 1, 1                    | 0      | 29-32 | 100  | stayed, with agent 7 and a child               |
| 2  | 1        | 1, 2                    | 20     | 31-33 | 50   | stayed, with agent 8 and company 3             |
| 3  | 1        | 3, 3                    | 33     | 40-41 | null | stayed in hotel 2, without a segment or a meal |
| 4  | 2        | 1, 1                    | 0      | 29-31 | 100  | cancelled on day 25                            |
| 5  | 2        | 3, 3                    | 28     | 43-44 | 80   | stayed in hotel 2, with a baby                 |
"""

from datetime import date
from decimal import Decimal

import pytest

from staymart.catalog import QUERIES
from staymart.model import (
    COUNTRY,
    CUSTOMER,
    HOTEL,
    MARKET_SEGMENT,
    MEAL,
    RESERVATION,
    ROOM_TYPE,
)
from tests.samples import make_customer, date_from_offset, reservation, write_tables
from tests.support import collect_sorted_rows

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


def make_stay(
    reservation_id,
    customer_id,
    room_id,
    booking_day,
    arrival_day,
    departure_day,
    rate,
    **overrides
):
    day_offsets = {
        "booking_date": booking_day,
        "arrival_date": arrival_day,
        "departure_date": departure_day,
    }
    day_offsets["reservation_status_date"] = overrides.pop("settled", departure_day)
    fields = {
        "customer_id": customer_id,
        "reserved_room_id": room_id,
        "assigned_room_id": room_id,
        "adr": rate and Decimal(rate),
    }
    return reservation(
        reservation_id,
        **{name: date_from_offset(offset) for name, offset in day_offsets.items()}
        | fields
        | overrides
    )


TABLES = {
    RESERVATION: [
        make_stay(1, 1, 1, 0, 29, 32, 100, agent_id=7, guest_children=1),
        make_stay(
            2, 1, 1, 20, 31, 33, 50, assigned_room_id=2, agent_id=8, company_id=3
        ),
        make_stay(3, 1, 3, 33, 40, 41, None, ms_id=None, meal_id=None),
        make_stay(4, 2, 1, 0, 29, 31, 100, is_cancelled=True, settled=25),
        make_stay(5, 2, 3, 28, 43, 44, 80, guest_babies=1),
    ],
    CUSTOMER: [
        make_customer(1, country_id="xaa"),
        make_customer(2, country_id="ZZZ"),
        make_customer(3),
    ],
    COUNTRY: [("XAA", "Aland")],
    HOTEL: [(1, "Alder Lodge")],
    ROOM_TYPE: [(1, "A", 1), (2, "B", 1), (3, "A", 2)],
    MARKET_SEGMENT: [(1, "Direct", Decimal("0.25"))],
    MEAL: [(1, "BB", Decimal(10), "Breakfast")],
}

# Each case is (report name, SQL filter selecting the rows to check, expected rows).
CASES = [
    (
        "monthly_hotel_revenue",
        "true",
        [
            (1, "Alder Lodge", JANUARY, 2, 200, 100, 200, None),
            (1, "Alder Lodge", FEBRUARY, 3, 200, 200 / 3, 400, None),
            (2, None, FEBRUARY, 2, 80, 80, 80, None),
        ],
    ),
    (
        "nightly_occupancy",
        "true",
        [
            *(
                (1, date_from_offset(29), 1, 3, 1),
                (1, date_from_offset(30), 1, 3, 1),
                (1, date_from_offset(31), 2, 5, 4 / 3),
                (1, date_from_offset(32), 1, 2, 5 / 4),
            ),
            *(
                (2, date_from_offset(40), 1, 2, 1),
                (2, date_from_offset(41), 0, 0, 1 / 2),
                (2, date_from_offset(42), 0, 0, 1 / 3),
                (2, date_from_offset(43), 1, 3, 2 / 4),
            ),
        ],
    ),
    (
        "cancellation_cube",
        "rolled_up IN (7, 11, 15)",
        [
            (7, 1, None, None, None, 3, 1, 1 / 3, 200),
            (7, 2, None, None, None, 2, 0, 0, 0),
            (11, None, None, None, None, 1, 0, 0, 0),
            (11, None, 1, None, None, 4, 1, 1 / 4, 200),
            (15, None, None, None, None, 5, 1, 1 / 5, 200),
        ],
    ),
    (
        "lead_time_percentiles",
        "true",
        [
            (None, False, 1, 7, 7, 7, 7),
            (1, False, 3, 55 / 3, 15, 15 + 0.8 * 14, 29),
            (1, True, 1, 29, 29, 29, 29),
        ],
    ),
    (
        "segment_net_revenue",
        "true",
        [(None, None, 2021, 1, 0, 0, 0), (1, "Direct", 2021, 3, 480, 360, 1)],
    ),
    (
        "meal_plan_value",
        "true",
        [(1, 1, "BB", 2, 13, 130), (2, None, None, 1, 2, None), (2, 1, "BB", 1, 2, 20)],
    ),
    (
        "top_agents_and_companies",
        "true",
        [
            (1, 2021, "agent", 1, 7, 1, 300),
            (1, 2021, "agent", 2, 8, 1, 100),
            (1, 2021, "company", 1, 3, 1, 100),
        ],
    ),
    (
        "guest_origin_mix",
        "true",
        [
            *((1, None, None, 1, 1, 1, 1 / 3), (1, "XAA", "Aland", 2, 1, 0, 2 / 3)),
            *((2, None, None, 1, 1, 0, 1 / 2), (2, "XAA", "Aland", 1, 1, 0, 1 / 2)),
        ],
    ),
    (
        "room_reassignments",
        "true",
        [
            (1, 1, 1, "A", "A", 1, 0.5, 100),
            (1, 2, 1, "A", "B", 1, 0.5, 50),
            (3, 3, 2, "A", "A", 2, 1, 80),
        ],
    ),
    (
        "booking_pace",
        "arrival_date = '2021-01-30'",
        [
            (1, date_from_offset(29), days_before, on_the_books, 1)
            for days_before, on_the_books in (
                (0, 1),
                (7, 2),
                (30, 0),
                (90, 0),
                (180, 0),
            )
        ],
    ),
    (
        "customer_value",
        "true",
        [
            (1, 3, 0, 6, 400, date_from_offset(40), 1, 1),
            (2, 2, 1, 1, 80, date_from_offset(43), 2, 2),
            (3, 0, 0, 0, 0, None, None, 3),
        ],
    ),
    (
        "cohort_retention",
        "true",
        [(JANUARY, 0, 1, 1, 1), (JANUARY, 1, 1, 1, 1), (FEBRUARY, 0, 1, 1, 1)],
    ),
    (
        "booking_history_counts",
        "true",
        [
            (1, 1, 0, 0, None),
            (2, 1, 0, 0, None),
            (3, 1, 1, 0, date_from_offset(32)),
            (4, 2, 0, 0, None),
            (5, 2, 0, 1, None),
        ],
    ),
    ("overlapping_stays", "true", [(1, 1, 1, 1), (2, 1, 1, 1)]),
    (
        "guest_trips",
        "true",
        [
            (1, 1, date_from_offset(29), date_from_offset(33), 2, 400, None),
            (1, 2, date_from_offset(40), date_from_offset(41), 1, 0, 7),
            (2, 1, date_from_offset(43), date_from_offset(44), 1, 80, None),
        ],
    ),
    ("rebooking_after_cancel", "true", [(4, 5, 3, -20)]),
    ("shared_hotel_guests", "true", [(1, 2, 1, 1 / 2)]),
    (
        "cancellation_patterns",
        "pattern IN ('agent_id=7', 'ct_id=1', 'meal_id=1,ms_id=1')",
        [
            ("agent_id=7", 1, 1, 0, 0),
            ("ct_id=1", 1, 5, 1, 1),
            ("meal_id=1,ms_id=1", 2, 4, 1, 5 / 4),
        ],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), TABLES)


@pytest.mark.parametrize(
    ("name", "worked_out", "expected"), CASES, ids=[name for name, *_ in CASES]
)
def test_report_returns_expected_rows(spark, folder, name, worked_out, expected):
    approx_expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert (
        collect_sorted_rows(QUERIES[name](spark, folder).filter(worked_out))
        == approx_expected
    )


def test_monthly_revenue_includes_prior_year_comparison(spark, tmp_path):
    stays = [make_stay(1, 1, 1, 0, 5, 6, 70), make_stay(2, 1, 1, 0, 364, 366, 90)]
    report_df = QUERIES["monthly_hotel_revenue"](
        spark, write_tables(tmp_path, TABLES | {RESERVATION: stays})
    )
    expected = [
        (JANUARY, 70, None),
        (date(2021, 12, 1), 160, None),
        (date(2022, 1, 1), 90, 70),
    ]
    assert (
        collect_sorted_rows(
            report_df, "month_start", "ytd_revenue", "prior_year_revenue"
        )
        == expected
    )


def test_outliers_lie_strictly_beyond_three_interquartile_ranges(spark, tmp_path):
    rates = [59, 60, 90, 95, 95, 95, 100, 130, 131]
    stays = [make_stay(i, 1, 1, 0, 5, 6, rate) for i, rate in enumerate(rates)] + [
        make_stay(9, 1, 1, 0, 95, 96, 900)
    ]
    report_df = QUERIES["rate_outliers"](
        spark, write_tables(tmp_path, {RESERVATION: stays})
    )
    assert collect_sorted_rows(report_df) == [
        (0, 1, 59, 90, 100, "low"),
        (8, 1, 131, 90, 100, "high"),
    ]
