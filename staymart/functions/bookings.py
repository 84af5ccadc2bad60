"""Column expressions for parsing booking exports, shared by staging rows and change messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from staymart.functions.codes import is_code, repair_code
from staymart.functions.dates import date_from_parts, month_number, parse_date
from staymart.functions.folding import match_key
from staymart.functions.names import first_name, last_name
from staymart.functions.numbers import add_counts, integer_or_default, rounded_integer
from staymart.rules import COUNTRY_REPAIRS, UNDEFINED

# Parsers for the export columns that store a number or date as a string.
_COLUMN_PARSERS = {
    "children": lambda column: integer_or_default(column, 0),
    "babies": rounded_integer,
    "agent": lambda column: rounded_integer(column, "bigint"),
    "company": lambda column: rounded_integer(column, "bigint"),
    "arrival_date_month": month_number,
    "reservation_status_date": parse_date,
}
CONVERTED_COLUMNS = tuple(_COLUMN_PARSERS)


def parse_column(column: str) -> Column:
    """Parse a string column of the export into a number or date."""
    return _COLUMN_PARSERS[column](column)


def is_unparseable(column: str) -> Column:
    """Return whether the value is non-null but fails to parse."""
    return col(column).isNotNull() & parse_column(column).isNull()


def is_undefined(column: Column | str) -> Column:
    return is_code(column, UNDEFINED)


def arrival_date() -> Column:
    return date_from_parts(
        "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month"
    )


def booked_nights(null_as_zero: bool = False) -> Column:
    return add_counts(
        "stays_in_weekend_nights", "stays_in_week_nights", null_as_zero=null_as_zero
    )


def previous_booking_count() -> Column:
    """Return the guest's previous booking count as reported by the source, including cancellations."""
    return add_counts("previous_bookings_not_canceled", "previous_cancellations")


def repaired_country() -> Column:
    return repair_code("country", COUNTRY_REPAIRS)


def guest_key(name_col: str = "name", email_col: str = "email") -> dict[str, Column]:
    """Build a guest's natural key from the normalised full name and email."""
    return {"name_key": match_key(name_col), "email_key": match_key(email_col)}


def name_parts_key(
    first: Column | str, last: Column | str, email: Column | str
) -> dict[str, Column]:
    """Build a guest key from first name, last name and email, the only key fields available on a customer row."""
    return {
        "first_key": match_key(first),
        "last_key": match_key(last),
        "email_key": match_key(email),
    }


def parsed_guest_key() -> dict[str, Column]:
    """Build a booking's :func:`name_parts_key` after stripping the title and suffix from the guest name."""
    return name_parts_key(first_name("name"), last_name("name"), "email")


def parsed_names() -> dict[str, Column]:
    return {"first_name": first_name("name"), "last_name": last_name("name")}
