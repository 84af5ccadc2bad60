"""Extract the members of the eight descriptive dimensions in a single scan of staging."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from staymart.functions.bookings import is_undefined
from staymart.functions.codes import decode, format_code
from staymart.functions.numbers import rounded_integer
from staymart.functions.text import is_blank
from staymart.model import (
    AGENT,
    COMPANY,
    CUSTOMER_TYPE,
    DISTRIBUTION_CHANNEL,
    HOTEL,
    MARKET_SEGMENT,
    MEAL,
    ROOM_ROLES,
    ROOM_TYPE,
    SRC_ROW,
)
from staymart.operators.grouping import distinct_first_spellings
from staymart.operators.joins import lookup_join
from staymart.operators.sizes import coalesce_if_tiny
from staymart.rules import (
    AGENT_CODE_PREFIX,
    AGENT_CODE_WIDTH,
    MEAL_PLANS,
    SEGMENT_DISCOUNTS,
)
from staymart.schema import Field, Table
from staymart.sources.scratch import materialise

# Dimensions with text members, mapped to (staging source column, dimension label column).
TEXT_DIMENSIONS = {
    MARKET_SEGMENT: ("market_segment", "ms_name"),
    DISTRIBUTION_CHANNEL: ("distribution_channel", "dc_name"),
    MEAL: ("meal", "meal_code"),
    CUSTOMER_TYPE: ("customer_type", "ct_code"),
    HOTEL: ("hotel", "hotel_name"),
}

# Dimensions keyed by a source id that is stored as a string in staging.
ID_DIMENSIONS = {AGENT: "agent", COMPANY: "company"}

SOURCE_COLUMNS = {
    table: source for table, (source, _) in TEXT_DIMENSIONS.items()
} | ID_DIMENSIONS

# Optional for a booking, where 'Undefined' marks a missing value. The other text dimensions are required.
OPTIONAL_DIMENSIONS = (MARKET_SEGMENT, DISTRIBUTION_CHANNEL, MEAL)

# Dimensions whose staged values can be rejected: a missing required string or a non-numeric id.
VALIDATED_DIMENSIONS = (CUSTOMER_TYPE, HOTEL, *ID_DIMENSIONS)


def extract_staged_values(
    staging: DataFrame, dimensions: Collection[Table]
) -> DataFrame:
    """Return each distinct staged ``value`` per ``dimension`` with its first ``src_row``, materialised for reuse.

    Room codes include their ``hotel``. If one row has two spellings of a code, the reserved room's takes precedence.
    """

    def struct_expr(
        table: Table, column: str, hotel: str = "CAST(NULL AS string)", role: int = 0
    ) -> str:
        return f"struct('{table.name}' AS dimension, {column} AS value, {hotel} AS hotel, {role} AS role)"

    structs = [
        struct_expr(table, source)
        for table, source in SOURCE_COLUMNS.items()
        if table in dimensions
    ]
    if ROOM_TYPE in dimensions:
        structs += [
            struct_expr(ROOM_TYPE, f"{role}_room_type", "hotel", index)
            for index, role in enumerate(ROOM_ROLES)
        ]
    values = staging.selectExpr("src_row", f"inline(array({', '.join(structs)}))")
    deduplicated = distinct_first_spellings(
        values, ["value", "hotel"], ["dimension"], ["src_row", "role"]
    )
    return coalesce_if_tiny(materialise(deduplicated, "values"))


def build_text_members(values: DataFrame, table: Table) -> DataFrame:
    """Build a text dimension's members with their attributes and ``value_key``, but no surrogate keys yet."""
    _, label_column = TEXT_DIMENSIONS[table]
    members = _filter_by_dimension(values, table).filter(isnotnull("value"))
    if table in OPTIONAL_DIMENSIONS:
        members = members.filter(~is_undefined("value"))
    return members.select(
        "src_row", "value_key", col("value").alias(label_column)
    ).withColumns(derive_attributes(table))


def build_id_members(values: DataFrame, table: Table) -> DataFrame:
    """Build the members of a dimension keyed by source id. Ids are parsed first, so '9' and '9.0' are one member."""
    return (
        _filter_by_dimension(values, table)
        .groupBy(rounded_integer("value", "bigint").alias(table.id))
        .agg(F.min("src_row").alias("src_row"))
        .filter(isnotnull(table.id))
        .withColumns(derive_attributes(table))
    )


def build_room_members(values: DataFrame, hotel_keys: DataFrame) -> DataFrame:
    """Build one member per hotel and room code, with ``hotel_id`` and ``value_key`` but no surrogate key yet."""
    rooms = _filter_by_dimension(values, ROOM_TYPE).filter(isnotnull("value"))
    return lookup_join(
        rooms, hotel_keys, {"member_key": col("hotel_key")}, "inner"
    ).selectExpr(
        "src_row",
        "role",
        "value_key",
        "value AS room_code",
        "hotel_id",
        "hotel AS staged_hotel",
    )


def derive_attributes(table: Table) -> dict[str, Column]:
    """Return expressions for the dimension attributes that are derived from business rules."""
    if table == MARKET_SEGMENT:
        return {"ms_discount": decode("ms_name", SEGMENT_DISCOUNTS, Decimal("0.00"))}
    if table == MEAL:
        costs = {code: cost for code, (cost, _) in MEAL_PLANS.items()}
        descriptions = {
            code: description for code, (_, description) in MEAL_PLANS.items()
        }
        return {
            "meal_cost": decode("meal_code", costs, Decimal("0.00")),
            "meal_descr": decode("meal_code", descriptions, ""),
        }
    if table == AGENT:
        return {
            "agent_code": format_code("agent_id", AGENT_CODE_PREFIX, AGENT_CODE_WIDTH)
        }
    return {}


def rejected_values_table(table: Table) -> Table:
    """Define the table that holds a dimension's rejected staged values, each with its first source row."""
    return Table(
        f"{table.name}_unusable_values",
        (Field("value", "string"), SRC_ROW, Field("row_count", "bigint")),
    )


def find_rejected_values(values: DataFrame, table: Table) -> DataFrame:
    """Return the invalid staged values of a validated dimension: unparseable ids or missing required strings."""
    if table in ID_DIMENSIONS:
        return _filter_by_dimension(values, table).filter(
            ~is_blank("value") & rounded_integer("value", "bigint").isNull()
        )
    return _filter_by_dimension(values, table).filter(isnull("value"))


def _filter_by_dimension(values: DataFrame, table: Table) -> DataFrame:
    return values.filter(col("dimension") == table.name)
