"""Merge a staged batch into stored dimensions. Merges are idempotent and preserve existing keys.

Each merge returns the full table with an ``action`` per row: inserted, updated or kept. New members are
assigned surrogate keys from ``max_key + 1`` in booking order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from staymart.functions.folding import match_key
from staymart.model import COUNTRY, CUSTOMER, HOTEL, MARKET_SEGMENT, ROOM_TYPE
from staymart.operators.constraints import with_violation_reasons
from staymart.operators.grouping import alias_columns
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import assign_surrogate_keys, get_max_key
from staymart.plans.dimensions import DIMENSIONS, for_each_dimension
from staymart.plans.keys import build_room_key_map, build_text_key_map
from staymart.plans.members import (
    ID_DIMENSIONS,
    derive_attributes,
    build_id_members,
    build_room_members,
    build_text_members,
)
from staymart.schema import Field, Table
from staymart.sources.warehouse import Draft, Snapshot

ACTION = Field("action", "string")
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# The warehouse version that wrote a row. The row's action is stale if a later merge did not rewrite it.
_MERGED_IN = Field("merged_in", "bigint")


def merge_dimensions(
    draft: Draft,
    staging: DataFrame,
    stored: Mapping[Table, DataFrame],
    merge_customers: Callable[[int], None] | None = None,
) -> None:
    """Merge the staged batch's members into each dimension in ``stored`` and write the result.

    Room types also require the hotel dimension. Customers require ``merge_customers``, which receives their highest
    used key. Other stored tables, such as the fact, and the draft's quarantine tables are read only to find used keys.
    """
    quarantine_tables = [
        table.quarantine for table in stored if draft.folders.get(table.quarantine.name)
    ]
    stored = {
        **stored,
        **{quarantine: draft.read(quarantine) for quarantine in quarantine_tables},
    }

    def merge(table: Table, values: DataFrame) -> None:
        write_merged(
            draft, table, _merge_dimension_members(draft, table, values, stored)
        )

    tables = [table for table in DIMENSIONS if table in stored]
    for_each_dimension(
        staging,
        tables,
        merge,
        lambda: merge_customers(get_max_used_key(CUSTOMER, stored)),
    )


def _merge_dimension_members(
    draft: Draft, table: Table, values: DataFrame, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    if table in ID_DIMENSIONS:
        return merge_id_members(stored[table], values, table)
    max_key = get_max_used_key(table, stored)
    if table == ROOM_TYPE:
        return merge_rooms(stored[table], values, draft.read(HOTEL), max_key)
    if table == MARKET_SEGMENT:
        return merge_segments(stored[table], values, max_key)
    return merge_text_members(stored[table], values, table, max_key)


def get_max_used_key(table: Table, stored: Mapping[Table, DataFrame]) -> int:
    """Return the highest stored or referenced key of ``table``, so new members never match orphaned foreign keys."""
    primary_keys = (
        stored[source_table].select(table.id)
        for source_table in (table, table.quarantine)
        if source_table in stored
    )
    foreign_keys = (
        rows.select(field.name)
        for child, rows in stored.items()
        for field in child.fields
        if field.parent == table
    )
    return get_max_key(*primary_keys, *foreign_keys)


def write_merged(
    draft: Draft, table: Table, rows: DataFrame, append: bool = False
) -> None:
    """Write a table's merged rows, or append only the changed ones, storing actions and flagging invalid rows."""
    draft.marks[f"merged:{table.name}"] = version = draft.version + 1
    validated = with_violation_reasons(
        rows.withColumn(_MERGED_IN.name, lit(version)), table, draft.parents_of(table)
    )
    draft.write_checked(
        table.with_lineage(ACTION, _MERGED_IN),
        validated,
        quarantine=False,
        append=append,
    )


def read_merged(tables: Snapshot, table: Table) -> DataFrame:
    """Read a table with the ``action`` from its last merge and ``stored_id``, the pre-merge key (null for inserts)."""
    is_from_last_merge = col(_MERGED_IN.name) == tables.marks[f"merged:{table.name}"]
    rows = tables.read(table.with_lineage(ACTION, _MERGED_IN), lineage=True)
    rows = rows.withColumn(
        "action", when(is_from_last_merge, col("action")).otherwise(KEPT)
    )
    return rows.withColumn("stored_id", when(col("action") != INSERTED, col(table.id)))


def merge_text_members(
    stored: DataFrame, values: DataFrame, table: Table, max_key: int
) -> DataFrame:
    """Insert the staged members of a text dimension that match no stored row."""
    new_members = lookup_join(
        build_text_members(values, table),
        build_text_key_map(stored, table),
        {"member_key": col("value_key")},
        "anti",
    )
    return _union_stored_and_new(
        table,
        stored,
        assign_surrogate_keys(new_members, table.id, ["src_row"], max_key),
    )


def merge_id_members(stored: DataFrame, values: DataFrame, table: Table) -> DataFrame:
    """Insert the staged IDs that are not yet in the dimension."""
    return _union_stored_and_new(
        table, stored, build_id_members(values, table).join(stored, table.id, "anti")
    )


def merge_segments(stored: DataFrame, values: DataFrame, max_key: int) -> DataFrame:
    """Insert new market segments, then update every segment's discount to its current value."""
    discount = derive_attributes(MARKET_SEGMENT)["ms_discount"]
    return merge_text_members(stored, values, MARKET_SEGMENT, max_key).withColumns(
        {
            "ms_discount": discount,
            "action": when(
                discount.eqNullSafe(col("ms_discount")), col("action")
            ).otherwise(UPDATED),
        }
    )


def merge_rooms(
    stored: DataFrame, values: DataFrame, hotels: DataFrame, max_key: int
) -> DataFrame:
    """Insert the staged room codes that are new for their hotel. ``hotels`` must already be merged."""
    staged = build_room_members(values, build_text_key_map(hotels, HOTEL))
    join_keys = {"room_hotel_id": col("hotel_id"), "member_key": col("value_key")}
    new_rooms = lookup_join(staged, build_room_key_map(stored), join_keys, "anti")
    return _union_stored_and_new(
        ROOM_TYPE,
        stored,
        assign_surrogate_keys(new_rooms, ROOM_TYPE.id, ["src_row", "role"], max_key),
    )


def merge_country_list(stored: DataFrame, country_list: DataFrame) -> DataFrame:
    """Upsert countries by code, retaining stored codes that are missing from ``country_list``."""
    join_keys = {"code_key": match_key("country_id")}
    names = country_list.select(
        *alias_columns(join_keys), struct("country_name").alias("listed")
    )
    is_renamed = isnotnull("listed") & ~col("listed.country_name").eqNullSafe(
        col("country_name")
    )
    updated = lookup_join(stored, names, join_keys).withColumns(
        {
            "country_name": when(is_renamed, col("listed.country_name")).otherwise(
                col("country_name")
            ),
            "action": when(is_renamed, UPDATED).otherwise(KEPT),
        }
    )
    return _union_stored_and_new(
        COUNTRY,
        updated,
        lookup_join(
            country_list, stored.select(*alias_columns(join_keys)), join_keys, "anti"
        ),
    )


def _union_stored_and_new(
    table: Table, stored: DataFrame, new_members: DataFrame
) -> DataFrame:
    if ACTION.name not in stored.columns:
        stored = stored.withColumn(ACTION.name, lit(KEPT))
    inserted = new_members.withColumn(ACTION.name, lit(INSERTED))
    return table.conform(stored, ACTION.name).unionByName(
        table.conform(inserted, ACTION.name)
    )
