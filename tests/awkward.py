"""A small edge-case dataset covering nulls, ties, overflow, spelling variants and malformed lines.

All data, including the deliberately corrupted text, is synthetic.
"""

import random
from datetime import timedelta
from decimal import Decimal

from staymart import model
from staymart.sources.inputs import BOOKING_LINES, COUNTRY_LINES
from tests.samples import (
    BOOKING_HEADER,
    COUNTRY_HEADER,
    booking,
    make_booking_line,
    make_customer,
    date_from_offset,
    make_message,
    reservation,
)

INT_MAX = 2**31 - 1

_RATES = [
    Decimal(rate) for rate in ("0", "-7.50", "79.99", "80.01", "120", "99999999.99")
]
_COUNTS = [
    "1",
    "2.5",
    "-1.5",
    " 3 ",
    "",
    " ",
    "NA",
    "1e2",
    "2\t",
    "2147483647.4",
    "2147483647.5",
    "+0.49",
]
_IDS = [
    "9",
    "09",
    "9.4",
    "9.5",
    "-9.5",
    "1234",
    "123",
    "",
    " ",
    "n/a",
    "0",
    "9223372036854775807",
    "9" * 20,
]
_DATES = [
    "2023-7-4",
    "2023-02-30",
    "04/07/2023",
    "2023",
    "",
    " 2023-07-04",
    "0000-01-01",
    "0001-1-1",
]
_ROOMS = ["A", "a", "Á", "B", "b", "", "SUITE", "A "]
_NAMES = [
    *(
        "Ana Silva",
        "ANA SILVA",
        "Ána Silva",
        "Ána Silva",
        "Ana Silv",
        "Anna Silvia",
        "Ana Sliva",
    ),
    *(
        "Dr. Ana Silva",
        "dr Ana Silva md",
        "Dŕ. Ana Silva",
        "Mrs\tAna Silva",
        "Ana Silva\tJr.",
        "Ana Silva Esq",
    ),
    *(
        "Prof. Dr. Eli Lee",
        "Eli Lee Jr. MD",
        "Drew Okafor III",
        "Missy de la Cruz",
        "Dr. Lee",
        "Sir ",
        " MD",
    ),
    *(
        " Ana Silva",
        "Ana Silva ",
        "Ana  Silva",
        "Ana Silva MD\r",
        "",
        "Вера Лес",
        "檀 澈",
        "a_b",
        "a",
        "N" * 255,
    ),
]
_EMAILS = [
    "ana@mail.example",
    "ANA@mail.example",
    " ana@mail.example",
    "eli@mail.example",
    "",
    "c",
    "b_c",
    "e" * 255,
]
_PHONES = ["+999-000-0001", "(999) 000 0001", "+999-000-0002", "", "none", "9" * 21]
_COUNTRIES = ["XAA", "xaa", "XÁB", "CN", "cn", "TMP", "", " ", "ZZZ", "XAAA"]

_BOOKING_VARIANTS = {
    "hotel": [
        "ALDER LODGE",
        "Hôtel Birch",
        "Hotel Birch",
        "Hôtel birch",
        "Cedar, Quay",
        "",
        "Undefined",
        "H" * 101,
    ],
    "is_canceled": [1, 2, -1],
    "lead_time": [0, -3, 400, 800_000, INT_MAX, -INT_MAX - 1],
    "arrival_date_year": [2024, 2024, 2022, 0, 1, 1582, 9999, 10_000, -5],
    "arrival_date_month": [
        "february",
        "FEBRUARY",
        "October",
        "December",
        "Jul",
        "July ",
        "",
        "13",
    ],
    "arrival_date_day_of_month": [0, 10, 29, 30, 31, 32],
    "stays_in_weekend_nights": [0, -9, INT_MAX],
    "stays_in_week_nights": [0, 330, INT_MAX],
    "adults": [0, 55],
    "children": _COUNTS,
    "babies": _COUNTS,
    "meal": ["bb", "HB", "FB", "sc", "RO", "Undefined", "UNDEFINED", "", "ALL"],
    "country": _COUNTRIES,
    "market_segment": [
        "direct",
        "Direct ",
        "Online TA",
        "Complementary",
        "Aviatión",
        "undefined",
        "",
        "S" * 51,
    ],
    "distribution_channel": ["TA/TO", "ta/to", "Undefined", "", "C" * 51],
    "previous_cancellations": [1, 2, -1, INT_MAX],
    "previous_bookings_not_canceled": [1, 2, INT_MAX],
    "reserved_room_type": _ROOMS,
    "assigned_room_type": _ROOMS,
    "booking_changes": [3],
    "deposit_type": ["Non Refund", "D" * 20, "D" * 21, ""],
    "agent": _IDS,
    "company": _IDS,
    "customer_type": ["TRANSIENT", "Undefined", "", "T" * 51],
    "adr": _RATES,
    "total_of_special_requests": [1],
    "reservation_status": ["Canceled", "No-Show", "S" * 21],
    "reservation_status_date": _DATES,
    "name": _NAMES,
    "email": _EMAILS,
    "phone_number": _PHONES,
    "credit_card": ["****4322\r", " 12 ", "x7", "****", "", "1-2-3-4-5 "],
}

_RESERVATION_VARIANTS = {
    "customer_id": [*range(2, 30), 999],
    "ms_id": [2, 3, 77],
    "dc_id": [2],
    "meal_id": [2, 3, 77],
    "ct_id": [2],
    "agent_id": list(range(1, 40)),
    "company_id": [1, 2],
    "reserved_room_id": [*range(2, 11), 77],
    "assigned_room_id": [*range(2, 11), 77],
    "deposit_type": ["no deposit", "Non Refund", "D" * 21, ""],
    "reservation_status": ["CANCELED", "No-Show", "Check-Out ", "chéck-out"],
    "is_cancelled": [True] * 5,
    "guest_adults": [0, 0, INT_MAX],
    "guest_children": [0, 0, 1, INT_MAX],
    "guest_babies": [0, 0, 1],
    "req_car_parking": [0, 1],
    "special_req": [0, 1, 2],
    "adr": _RATES,
}

_CUSTOMER_VARIANTS = {
    "c_first_name": ["ÁNA", "Eli", "Dr.", "", "F" * 51],
    "c_last_name": ["silva", "Lee", ""],
    "c_email": _EMAILS,
    "c_phone_no": _PHONES,
    "c_credit_last": ["", "12345"],
    "c_completed_book": [1, INT_MAX],
    "c_cancelled_book": [1, INT_MAX],
    "country_id": _COUNTRIES,
}

_LINE_VARIANTS = {
    "hotel": [
        '"Cedar, Quay"',
        '"The ""Oak"""',
        '""',
        "",
        " Pad ",
        "#1",
        "Hôtel Birch",
        "HOTEL BIRCH",
        "a\rb",
        '""""',
    ],
    "lead_time": [
        "+7",
        "-0",
        "007",
        '"12"',
        "NULL",
        "2147483648",
        "",
        "1.0",
        " 1",
        "ten",
    ],
    "is_repeated_guest": ["1", "127", "-128", "128"],
    "adr": ["1.005", "-1.005", "7", "99999999.994", "99999999.995", "1e2", r"\N"],
    "meal": ["Undefined", "ALL", r'"\N"', "null", '"NULL"', r"a\b"],
    "agent": _IDS,
    "assigned_room_type": _ROOMS,
    "name": [
        "Eli Lee",
        "ÉLI LEE",
        r"\N",
        "N" * 255,
        "N" * 256,
        'Eli "E" Lee',
        '"Eli" Lee',
        '"open',
        '"a"",b"',
    ],
    "credit_card": ['"**12"', "**12\r", ""],
}

_COUNTRY_LINES = [
    COUNTRY_HEADER + "\r",
    "Aland,XA,XAA,1\r",
    '"Bland, Upper ""B""",XB,xab,2',
    "Again,XA,xáa,3",
    r"\N,XC,XAC,not a number",
    "Namland,NA,NAM,",
    "Short,XD",
    "",
    "Long code,XE,XAEE,5",
    "No code,XF,,6",
    "Null code,XG,NULL,7",
    "L" * 91 + ",XH,XAH,8",
    "L" * 90 + ",XH,XAH,9",
    'Bad "quote,XI,XAI,10',
    "Chinland,CN,CHN,11",
]

_SMALL_TABLES = {
    model.COUNTRY: [
        ("XAA", "Aland"),
        ("XAB", "Bland"),
        ("xab", "Lower Bland"),
        ("XAC", "Cland"),
        ("CHN", None),
    ],
    model.HOTEL: [
        (1, "Alder Lodge"),
        (2, "HÔTEL BIRCH"),
        (3, "hotel birch"),
        (4, None),
        (9, "Closed Inn"),
    ],
    model.ROOM_TYPE: [
        *((1, "A", 1), (2, "a", 1), (3, "B", 1), (4, "A", 2), (5, "B", 3)),
        *((6, "A", 3), (7, None, 1), (8, "ANNEX", 4), (9, "A", None), (10, "A", 40)),
    ],
    model.MARKET_SEGMENT: [
        (1, "Direct", Decimal("0.10")),
        (2, "DIRECT", Decimal("0.25")),
        (3, None, None),
        (5, "Undefined", Decimal("0.00")),
    ],
    model.MEAL: [
        (1, "BB", Decimal("8.75"), "Buffet"),
        (2, "bb", None, ""),
        (3, None, Decimal("1.00"), None),
    ],
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def sample_overrides(variants, probability, nulls=(None,)):
        return {
            name: rng.choice([*values, *nulls])
            for name, values in variants.items()
            if rng.random() < probability
        }

    def generate_reservation(reservation_id):
        arrival = rng.choice([20, 50, 360, 385]) + rng.randrange(15)
        offsets = {
            "arrival_date": 0,
            "departure_date": rng.choice([-1, 0, 1, 1, 2, 3, 70]),
            "booking_date": -rng.choice([-2, 0, 1, 7, 30, 200]),
            "reservation_status_date": rng.choice([-210, -31, -7, 0, 2]),
        }
        dates = {
            name: date_from_offset(arrival + offset) if rng.random() > 0.04 else None
            for name, offset in offsets.items()
        }
        return reservation(
            reservation_id, **dates | sample_overrides(_RESERVATION_VARIANTS, 0.45)
        )

    def generate_message(message_id):
        kind = rng.choice(
            ["new", "new", "amend", "cancel", "cancel", "delete", "Delete"]
        )
        minute = 1440 * rng.randrange(3) + rng.choice(
            [0, 15, 30, 60, 91, 120, 151, 300, 1380]
        )
        overrides = (
            {} if kind == "delete" else sample_overrides(_BOOKING_VARIANTS, 0.25)
        )
        message = make_message(
            message_id, rng.randrange(-20, 40), kind, minute, **overrides
        )
        return message | {
            "sent_at": message["sent_at"]
            + timedelta(hours=rng.choice([0, 0, 24, 25, 100]))
        }

    def generate_csv_line():
        line = make_booking_line(**sample_overrides(_LINE_VARIANTS, 0.2, nulls=()))
        malformed_lines = [line[:40], line + ",extra", "", BOOKING_HEADER]
        return (
            rng.choice(malformed_lines) if rng.random() < 0.1 else line
        ) + rng.choice(["", "\r"])

    src_rows = [*rng.sample(range(-50, 2000), 500), 2**62]
    bookings = [
        booking(src_row, **sample_overrides(_BOOKING_VARIANTS, rng.choice([0.05, 0.5])))
        for src_row in src_rows
    ]
    duplicates = [rng.choice(bookings[:20]) | {"src_row": 3000 + i} for i in range(30)]
    messages = [
        generate_message(message_id) for message_id in rng.sample(range(1000), 250)
    ]
    files = {
        "b.csv": [BOOKING_HEADER, *(generate_csv_line() for _ in range(250))],
        "a 100%+é.csv": [
            make_booking_line(),
            *(generate_csv_line() for _ in range(30)),
        ],
        "header-only.csv": [BOOKING_HEADER],
    }
    lines = [
        (name, line_number, line)
        for name, content in files.items()
        for line_number, line in enumerate(content, 1)
    ]
    lines += [
        ("headless.csv", 5, generate_csv_line()),
        ("headless.csv", 5, generate_csv_line()),
        ("b.csv", 1, make_booking_line()),
    ]
    rng.shuffle(lines)
    return _SMALL_TABLES | {
        model.STAGING: bookings + duplicates,
        model.BOOKING_FEED: messages + rng.choices(messages, k=40),
        model.RESERVATION: [
            generate_reservation(reservation_id)
            for reservation_id in rng.sample(range(1, 5000), 500)
        ],
        model.CUSTOMER: [
            make_customer(customer_id, **sample_overrides(_CUSTOMER_VARIANTS, 0.35))
            for customer_id in range(1, 45)
        ],
        BOOKING_LINES: [(line_id, *line) for line_id, line in enumerate(lines)],
        COUNTRY_LINES: list(enumerate(_COUNTRY_LINES, 1)),
    }
