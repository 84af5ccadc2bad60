"""Customer records: guest deduplication, survivorship and column cleansing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from staymart.functions.bookings import (
    previous_booking_count,
    guest_key,
    repaired_country,
)
from staymart.functions.names import first_name, last_name
from staymart.functions.text import last_digits
from staymart.operators.grouping import pick_survivors

# The export columns that describe the guest rather than the stay.
GUEST_COLUMNS = [
    "name",
    "email",
    "phone_number",
    "credit_card",
    "country",
    "previous_bookings_not_canceled",
    "previous_cancellations",
]


def customer_columns() -> dict[str, Column]:
    """Return the expressions that derive the customer dimension's columns from a booking's export columns."""
    return {
        "c_first_name": first_name("name"),
        "c_last_name": last_name("name"),
        "c_email": col("email"),
        "c_phone_no": col("phone_number"),
        "c_credit_last": last_digits("credit_card"),
        "c_completed_book": col("previous_bookings_not_canceled"),
        "c_cancelled_book": col("previous_cancellations"),
        "country_id": repaired_country(),
    }


def deduplicate_guests(staging: DataFrame, first_seen: bool = False) -> DataFrame:
    """Return one guest per name and email, taken from the booking that reports the most previous bookings.

    History counts are copied rather than summed, since they are already cumulative on each booking.
    With ``first_seen``, add a struct column of that name holding the guest's details from their first booking.
    """
    bookings = staging.select("src_row", *GUEST_COLUMNS)
    key = guest_key()
    extra_aggs = (
        [min_by(struct("src_row", "name", "email"), "src_row").alias("first_seen")]
        if first_seen
        else []
    )
    return pick_survivors(
        bookings, key, previous_booking_count(), "src_row", *extra_aggs
    ).drop(*key)
