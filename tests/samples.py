"""Factories for valid input rows with per-test overrides. All names, contact details and cards are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from staymart.model import BOOKING_COLUMNS, BOOKING_FEED, STAGING
from staymart.sources.inputs import (
    BOOKING_LINES,
    COUNTRY_LINES,
    STORED_NAMES,
    get_input_name,
)

FEED_START = datetime(2025, 3, 8, 22, tzinfo=UTC)
BOOKING_HEADER = ",".join(BOOKING_COLUMNS)
COUNTRY_HEADER = "country,alpha2,alpha3,numeric"

_ARROW_TYPES = {
    "string": pa.string(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}

_DEFAULT_BOOKING = {
    "hotel": "Alder Lodge",
    "is_canceled": 0,
    "lead_time": 10,
    "arrival_date_year": 2023,
    "arrival_date_month": "July",
    "arrival_date_week_number": 26,
    "arrival_date_day_of_month": 1,
    "stays_in_weekend_nights": 1,
    "stays_in_week_nights": 2,
    "adults": 2,
    "children": "0.0",
    "babies": "0",
    "meal": "BB",
    "country": "XAA",
    "market_segment": "Direct",
    "distribution_channel": "Direct",
    "is_repeated_guest": 0,
    "previous_cancellations": 0,
    "previous_bookings_not_canceled": 0,
    "reserved_room_type": "A",
    "assigned_room_type": "A",
    "booking_changes": 0,
    "deposit_type": "No Deposit",
    "agent": "9.0",
    "company": "",
    "days_in_waiting_list": 0,
    "customer_type": "Transient",
    "adr": Decimal("80.00"),
    "required_car_parking_spaces": 0,
    "total_of_special_requests": 0,
    "reservation_status": "Check-Out",
    "reservation_status_date": "2023-07-04",
    "name": "Ana Silva",
    "email": "ana@mail.example",
    "phone_number": "+999-000-0001",
    "credit_card": "************0042",
}


def booking(src_row, **changes):
    return {"src_row": src_row} | _DEFAULT_BOOKING | changes


def make_booking_line(**changes):
    """Return a valid booking as a CSV line. Overridden fields are written verbatim."""
    return ",".join(
        str((_DEFAULT_BOOKING | changes)[column]) for column in BOOKING_COLUMNS
    )


def make_message(message_id, booking_ref, change_kind, offset_minutes, **changes):
    event_time = FEED_START + timedelta(minutes=offset_minutes)
    envelope = {
        "message_id": message_id,
        "booking_ref": booking_ref,
        "change_kind": change_kind,
    }
    payload = {} if change_kind == "delete" else _DEFAULT_BOOKING
    return (
        envelope | {"changed_at": event_time, "sent_at": event_time} | payload | changes
    )


def date_from_offset(offset_days):
    return (
        None if offset_days is None else date(2021, 1, 1) + timedelta(days=offset_days)
    )


def reservation(reservation_id, **changes):
    foreign_keys = {"customer_id": 1, "ms_id": 1, "dc_id": 1, "meal_id": 1, "ct_id": 1}
    rooms = {"reserved_room_id": 1, "assigned_room_id": 1}
    dates = {
        "booking_date": date_from_offset(0),
        "arrival_date": date_from_offset(10),
        "departure_date": date_from_offset(12),
    }
    status = {
        "is_cancelled": False,
        "reservation_status": "Check-Out",
        "reservation_status_date": date_from_offset(12),
    }
    terms = {"deposit_type": "No Deposit", "guest_adults": 2, "adr": Decimal("80.00")}
    return (
        {"reservation_id": reservation_id}
        | foreign_keys
        | rooms
        | dates
        | status
        | terms
        | changes
    )


def make_customer(customer_id, **changes):
    person = {
        "c_first_name": "Ana",
        "c_last_name": "Silva",
        "c_email": "ana@mail.example",
        "country_id": "XAA",
    }
    details = {
        "c_phone_no": "+999-000-0001",
        "c_credit_last": "0042",
        "c_completed_book": 0,
        "c_cancelled_book": 0,
    }
    return {"customer_id": customer_id} | person | details | changes


def create_arrow_table(table, rows):
    """Create an Arrow table from dictionaries, or from tuples in the table's column order."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_table_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(data_dir, rows_by_table):
    """Write each input table as two Parquet files and return the data directory. Omitted tables are written empty."""
    for table in (STAGING, BOOKING_FEED, BOOKING_LINES, COUNTRY_LINES, *STORED_NAMES):
        rows = rows_by_table.get(table, [])
        path = data_dir / f"{get_input_name(table)}.parquet"
        path.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                create_arrow_table(table, rows[part::2]), path / f"part-{part}.parquet"
            )
    return str(data_dir)


def write_exports(export_dir, lines_by_file):
    """Write booking CSV files, prepending the header to each file's lines, and return the directory."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (export_dir / name).write_text(
            "\r\n".join([BOOKING_HEADER, *lines]), encoding="utf-8", newline=""
        )
    return str(export_dir)


def write_country_list(path):
    path.write_text(
        f"{COUNTRY_HEADER}\nAland,XA,XAA,1\nChinland,CN,CHN,2\n", encoding="utf-8"
    )
    return str(path)
