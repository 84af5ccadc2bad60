"""Dry runs of the fact table's lookups, to detect unmatched bookings and join fan-out under each matching rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from staymart.functions.bookings import (
    guest_key,
    is_undefined,
    name_parts_key,
    parsed_guest_key,
)
from staymart.functions.codes import repair_code
from staymart.functions.folding import match_key
from staymart.functions.text import first_word, last_word
from staymart.model import COUNTRY, HOTEL, MARKET_SEGMENT, MEAL, ROOM_TYPE
from staymart.operators.grouping import (
    distinct_first_spellings,
    alias_columns,
    sum_columns,
    union_all,
    with_placeholders,
)
from staymart.operators.joins import lookup_join
from staymart.plans.keys import resolve_dimension_keys, rooms_by_hotel_name
from staymart.plans.members import SOURCE_COLUMNS
from staymart.rules import COUNTRY_REPAIRS
from staymart.schema import Table
from staymart.sources.warehouse import Snapshot

# Dimensions that the fact table references directly, each resolved by a single-column lookup.
PROBED_DIMENSIONS = tuple(table for table in SOURCE_COLUMNS if table != HOTEL)

# Single-column lookups: staging column -> (lookup table, lookup column).
_SIMPLE_LOOKUPS = {
    "hotel": (HOTEL, "hotel_name"),
    "market_segment": (MARKET_SEGMENT, "ms_name"),
    "meal": (MEAL, "meal_code"),
    "country": (COUNTRY, "country_id"),
}
_ROOM_LOOKUPS = {
    "reserved_room": "reserved_room_type",
    "assigned_room": "assigned_room_type",
}


def _parsed_customers(staging: DataFrame) -> DataFrame:
    """Return each distinct name and email with its first booking, keyed by the names parsed from that booking."""
    return distinct_first_spellings(
        staging.dropna(subset=["name", "email"]), ["name", "email"]
    ).select(
        *alias_columns(parsed_guest_key()),
        col("name_key").alias("customer_name_key"),
        col("src_row").alias("customer_src_row"),
    )


def match_on_first_and_last_words(staging: DataFrame) -> DataFrame:
    """Match bookings to customers on email and the name's first and last words. Titles and suffixes break this match."""
    join_keys = name_parts_key(first_word("name"), last_word("name"), "email")
    return lookup_join(staging, _parsed_customers(staging), join_keys).select(
        "src_row", "customer_src_row", "name"
    )


def match_on_parsed_names(staging: DataFrame) -> DataFrame:
    """Match bookings to customers on email and parsed names. ``own_customer`` is false for extra rows from join fan-out."""
    is_own_customer = coalesce(
        col("customer_name_key") == match_key("name"), lit(False)
    )
    matches = lookup_join(staging, _parsed_customers(staging), parsed_guest_key())
    return matches.select(
        "src_row", "customer_src_row", is_own_customer.alias("own_customer")
    )


def reconcile_match_rules(staging: DataFrame) -> DataFrame:
    """Count the fact rows that the ``natural`` and ``parsed`` customer match rules would produce, without a join.

    Bookings and customers are counted per match key, and each key contributes the product of the two counts.
    Bookings are pre-aggregated, so the window processes only one row per distinct name and email.
    """
    natural_key = guest_key()
    parsed_key = parsed_guest_key()
    guest_window = Window.partitionBy(*natural_key)
    is_customer = (
        isnotnull("name")
        & isnotnull("email")
        & (col("src_row") == F.min("src_row").over(guest_window))
    )
    fact_rows = col("bookings") * greatest("customers", lit(1))
    totals = (
        staging.groupBy("name", "email")
        .agg(count("*").alias("bookings"), F.min("src_row").alias("src_row"))
        .withColumns(natural_key)
        .withColumn("is_customer", is_customer)
        .withColumn("customers", count_if("is_customer").over(guest_window))
        .groupBy(*alias_columns(parsed_key))
        .agg(
            *sum_columns("bookings"),
            count_if("is_customer").alias("customers"),
            F.sum(fact_rows).alias("natural"),
        )
        .agg(
            F.sum("bookings").alias("staging_rows"),
            *sum_columns("natural"),
            F.sum(fact_rows).alias("parsed"),
        )
        .fillna(0)
    )
    return totals.unpivot(
        "staging_rows", ["natural", "parsed"], "match_rule", "fact_rows"
    ).selectExpr(
        "match_rule",
        "staging_rows",
        "fact_rows",
        "fact_rows - staging_rows AS extra_rows",
        "extra_rows = 0 AS passed",
    )


def probe_dimension_keys(staging: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each booking's staged values with their resolved dimension keys. Blank and 'Undefined' resolve to null."""
    resolved = resolve_dimension_keys(
        staging, {table: snapshot.read(table) for table in PROBED_DIMENSIONS}
    )
    return resolved.select(
        "src_row",
        *(
            name
            for table in PROBED_DIMENSIONS
            for name in (SOURCE_COLUMNS[table], table.id)
        ),
    )


def lookup_coverage(
    staging: DataFrame, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each lookup, count the bookings with no lookup value, no match, exactly one match or multiple matches."""
    stack_args = [f"'{name}', {name}, ''" for name in _SIMPLE_LOOKUPS]
    stack_args += [
        f"'{name}', {column}, hotel" for name, column in _ROOM_LOOKUPS.items()
    ]
    value_counts = (
        staging.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (lookup_name, value, hotel)"
        )
        .groupBy("lookup_name", "value", "hotel")
        .agg(count("*").alias("bookings"))
    )
    lookup_name = col("lookup_name")
    lookup_value = (
        when(lookup_name == "country", repair_code("value", COUNTRY_REPAIRS))
        .when(lookup_name.isin("market_segment", "meal") & is_undefined("value"), None)
        .when(isnotnull("hotel"), col("value"))
    )
    join_keys = {
        "offered_by": lookup_name,
        "hotel_key": match_key("hotel"),
        "member_key": match_key("wanted"),
    }
    joined = lookup_join(
        value_counts.withColumn("wanted", lookup_value),
        _count_stored_members(stored_tables),
        join_keys,
    )

    def sum_bookings(weight: Column) -> Column:
        return zeroifnull(F.sum(col("bookings") * weight.cast("bigint")))

    match_count = col("matches")
    return (
        with_placeholders(
            joined,
            [{"lookup_name": name} for name in (*_SIMPLE_LOOKUPS, *_ROOM_LOOKUPS)],
        )
        .groupBy("lookup_name")
        .agg(
            sum_bookings(isnull("wanted")).alias("absent"),
            sum_bookings(isnotnull("wanted") & match_count.isNull()).alias("missed"),
            sum_bookings(match_count == 1).alias("matched"),
            sum_bookings(match_count > 1).alias("ambiguous"),
            sum_bookings(coalesce(match_count, lit(1))).alias("joined_rows"),
        )
    )


def _count_stored_members(stored_tables: Mapping[Table, DataFrame]) -> DataFrame:
    key_columns = ("offered_by", "hotel_key", "member_key")
    simple_lookups = [
        stored_tables[table]
        .select(lit(name), lit(""), match_key(column))
        .toDF(*key_columns)
        for name, (table, column) in _SIMPLE_LOOKUPS.items()
    ]
    rooms = rooms_by_hotel_name(stored_tables[ROOM_TYPE], stored_tables[HOTEL])
    rooms = rooms.withColumn("offered_by", explode(lit(list(_ROOM_LOOKUPS)))).select(
        *key_columns
    )
    return (
        union_all([*simple_lookups, rooms])
        .groupBy(*key_columns)
        .agg(count("*").alias("matches"))
    )
