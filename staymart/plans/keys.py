"""Dimension key lookups for bookings.

A key map has one row per match key, so joining to it never causes fan-out. If a stored dimension
has duplicate members, the lowest key is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from staymart.functions.bookings import name_parts_key, parse_column
from staymart.functions.folding import match_key
from staymart.model import ROOM_ROLES, ROOM_TYPE
from staymart.operators.codegen import codegen_break
from staymart.operators.grouping import alias_columns
from staymart.operators.joins import lookup_join
from staymart.operators.sizes import coalesce_if_tiny
from staymart.plans.members import ID_DIMENSIONS, TEXT_DIMENSIONS
from staymart.schema import Table
from staymart.sources.warehouse import PUBLISHED

# Number of text dimension lookups that fit in one code-generated method.
_TEXTS_PER_STEP = 3


def build_key_map(
    members: DataFrame, table: Table, match_on: Mapping[str, Column]
) -> DataFrame:
    """Map each match key to the table's key. Any ``published`` flag is carried through to avoid a later key check."""
    grouped = coalesce_if_tiny(members).groupBy(*alias_columns(match_on))
    if PUBLISHED not in members.columns:
        return grouped.agg(F.min(table.id).alias(table.id))
    preferred_key = expr(
        f"coalesce(min({table.id}) FILTER (WHERE {PUBLISHED}), min({table.id}))"
    )
    return grouped.agg(
        preferred_key.alias(table.id), bool_or(PUBLISHED).alias(PUBLISHED)
    )


def build_text_key_map(members: DataFrame, table: Table) -> DataFrame:
    """Map each ``member_key`` to its key in a text dimension."""
    _, label_col = TEXT_DIMENSIONS[table]
    return build_key_map(members, table, {"member_key": match_key(label_col)})


def build_room_key_map(rooms: DataFrame) -> DataFrame:
    """Map each ``room_hotel_id`` and ``member_key`` pair to its ``room_id``."""
    return build_key_map(
        rooms,
        ROOM_TYPE,
        {"room_hotel_id": col("hotel_id"), "member_key": match_key("room_code")},
    )


def rooms_by_hotel_name(rooms: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each ``room_id`` of a known hotel with its ``hotel_key`` and ``member_key``. Key pairs may repeat."""
    return lookup_join(rooms, hotels, ["hotel_id"], "inner").select(
        "room_id",
        match_key("hotel_name").alias("hotel_key"),
        match_key("room_code").alias("member_key"),
    )


def stored_customer_match_key() -> dict[str, Column]:
    """Return the match key for a customer row, using only the columns declared in its schema."""
    return name_parts_key("c_first_name", "c_last_name", "c_email")


def published_flag_name(column: str) -> str:
    return f"{column}_{PUBLISHED}"


def as_foreign_key(key_map: DataFrame, table: Table, column: str) -> DataFrame:
    """Rename a key map's key, and its ``published`` flag if present, to match the foreign key ``column``."""
    return key_map.withColumnsRenamed(
        {table.id: column, PUBLISHED: published_flag_name(column)}
    )


def resolve_dimension_keys(
    bookings: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a foreign key for each given descriptive dimension, or null where a booking has no matching member.

    Reserved and assigned rooms are each looked up within the hotel, so room types also require the hotel dimension.
    """
    for position, (table, (source, _)) in enumerate(TEXT_DIMENSIONS.items(), 1):
        if table in dimensions:
            key_map = as_foreign_key(
                build_text_key_map(dimensions[table], table), table, table.id
            )
            bookings = lookup_join(bookings, key_map, {"member_key": match_key(source)})
        if position == _TEXTS_PER_STEP:
            bookings = codegen_break(bookings)
    for table, source in ID_DIMENSIONS.items():
        if table in dimensions:
            key_map = as_foreign_key(
                build_key_map(dimensions[table], table, {"member_id": col(table.id)}),
                table,
                table.id,
            )
            bookings = lookup_join(
                bookings, key_map, {"member_id": parse_column(source)}
            )
    if ROOM_TYPE in dimensions:
        bookings = codegen_break(bookings)
        room_key_map = build_room_key_map(dimensions[ROOM_TYPE])
        for role in ROOM_ROLES:
            join_keys = {
                "room_hotel_id": col("hotel_id"),
                "member_key": match_key(f"{role}_room_type"),
            }
            bookings = lookup_join(
                bookings,
                as_foreign_key(room_key_map, ROOM_TYPE, f"{role}_room_id"),
                join_keys,
            )
    return bookings
