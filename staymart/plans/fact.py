"""The reservation fact table and its room bridge table, each with exactly one row per staged booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from staymart.functions.bookings import (
    arrival_date,
    booked_nights,
    guest_key,
    parse_column,
)
from staymart.functions.dates import parse_date, shift_date
from staymart.model import CUSTOMER, RESERVATION, RESERVATION_ROOM, ROOM_TYPE
from staymart.operators.codegen import codegen_break
from staymart.operators.constraints import orphan_violation_name, with_violation_reasons
from staymart.operators.grouping import alias_columns
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import assign_keys_in_file_order
from staymart.operators.sizes import repartition_if_small
from staymart.plans.dimensions import DESCRIPTIVE_DIMENSIONS
from staymart.plans.keys import (
    as_foreign_key,
    published_flag_name,
    resolve_dimension_keys,
)
from staymart.schema import REASONS
from staymart.sources.warehouse import PUBLISHED, Draft

# Fact columns that are renamed staging columns.
RENAMED_COLUMNS = {
    "guest_adults": "adults",
    "days_waiting_list": "days_in_waiting_list",
    "req_car_parking": "required_car_parking_spaces",
    "special_req": "total_of_special_requests",
}

# Nullable fact columns parsed from strings. A value that fails to parse is a violation, not just a null.
CONVERTED_COLUMNS = {
    "guest_babies": "babies",
    "guest_children": "children",
    "reservation_status_date": "reservation_status_date",
}


def with_measures(
    bookings: DataFrame, status_date_format: str | None = None
) -> DataFrame:
    """Add the fact's non-key columns, plus a ``<column>_given`` flag for each converted column."""
    converted = bookings.withColumns(
        {column: col(source) for column, source in RENAMED_COLUMNS.items()}
        | {column: parse_column(source) for column, source in CONVERTED_COLUMNS.items()}
        | {
            "reservation_status_date": parse_date(
                "reservation_status_date", status_date_format
            )
        }
        | {
            f"{column}_given": isnotnull(source)
            for column, source in CONVERTED_COLUMNS.items()
        }
        | {"is_cancelled": col("is_canceled") != 0, "arrival_date": arrival_date()}
    )
    arrival = col("arrival_date")
    return converted.withColumns(
        {
            "booking_date": shift_date(arrival, -col("lead_time").cast("bigint")),
            "departure_date": shift_date(arrival, booked_nights()),
        }
    )


def assign_reservation_ids(staging: DataFrame, offset: int = 0) -> DataFrame:
    """Assign each booking a ``reservation_id`` in file order from ``offset + 1``, without shuffling a large table."""
    return assign_keys_in_file_order(
        repartition_if_small(staging, "src_row"),
        RESERVATION.id,
        "src_row",
        offset,
        staging,
    )


def build_reservation_rows(
    draft: Draft,
    bookings: DataFrame,
    customer_keys: DataFrame,
    status_date_format: str | None = None,
) -> DataFrame:
    """Build fact rows from bookings that already have a ``reservation_id``, listing any violations in ``reasons``.

    ``customer_keys`` maps full name and email to the customer key. Descriptive dimension keys are resolved first,
    so rows are narrow before the customer join, which may shuffle them.
    """
    dimensions = {table: draft.read_built(table) for table in DESCRIPTIVE_DIMENSIONS}
    enriched = resolve_dimension_keys(
        codegen_break(with_measures(bookings, status_date_format)), dimensions
    )
    rows = lookup_join(
        enriched,
        as_foreign_key(customer_keys, CUSTOMER, CUSTOMER.id),
        guest_key(),
        key_source=bookings,
    )

    foreign_keys = [
        field.name for field in RESERVATION.fields if field.parent is not None
    ]
    violations = {
        orphan_violation_name(column): ~col(published_flag_name(column))
        for column in foreign_keys
    }
    violations |= {
        f"{column}:type": col(f"{column}_given") & isnull(column)
        for column in CONVERTED_COLUMNS
    }
    return RESERVATION.conform(
        with_violation_reasons(
            codegen_break(rows), RESERVATION, more_faults=violations
        ),
        REASONS,
    )


def build_fact(
    draft: Draft,
    staging: DataFrame,
    quarantine: bool = False,
    status_date_format: str | None = None,
) -> None:
    """Write the fact table using dimensions built from the same staging rows.

    Bookings join to customers on full name and email, the same key used to deduplicate customers.
    Joining on parsed names would also match a booking by 'Ana Silva' to 'Dr. Ana Silva', duplicating the row.
    """
    customer_keys = draft.read_built(CUSTOMER).select(
        *alias_columns(guest_key("name", "c_email")), CUSTOMER.id, PUBLISHED
    )
    rows = build_reservation_rows(
        draft, assign_reservation_ids(staging), customer_keys, status_date_format
    )
    draft.write_checked(RESERVATION, rows, quarantine)


def build_bridge(draft: Draft, new_facts: DataFrame | None = None) -> None:
    """Write the reservation-room bridge table, or append only the rows for ``new_facts`` if given.

    Rows with an incomplete key or without a published parent are quarantined.
    """
    bridge_rows = (
        draft.read_built(RESERVATION) if new_facts is None else new_facts
    ).selectExpr(
        "src_row",
        "reservation_id",
        "reserved_room_id AS reserved_room",
        "assigned_room_id AS assigned_room",
        PUBLISHED,
    )
    violations = {orphan_violation_name(RESERVATION.id): ~col(PUBLISHED)}
    validated = with_violation_reasons(
        bridge_rows, RESERVATION_ROOM, {ROOM_TYPE: draft.read(ROOM_TYPE)}, violations
    )
    draft.write_checked(
        RESERVATION_ROOM, validated, quarantine=True, append=new_facts is not None
    )
