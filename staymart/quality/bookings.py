"""Data profiles of staged bookings that inform the design of the dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from staymart.functions.bookings import (
    previous_booking_count,
    guest_key,
    parsed_names,
    repaired_country,
)
from staymart.functions.folding import match_key
from staymart.functions.text import last_digits, trimmed_tail, word_count
from staymart.model import ROOM_ROLES
from staymart.operators.grouping import distinct_first_spellings, alias_columns
from staymart.operators.joins import lookup_join


def hotels_per_room_code(staging: DataFrame) -> DataFrame:
    """List the hotels that use each room code. A code appears twice if its reserved and assigned hotel lists differ."""
    codes = posexplode(array("reserved_room_type", "assigned_room_type")).alias(
        "role", "room_type"
    )
    pairs = distinct_first_spellings(
        staging.select("src_row", "hotel", codes),
        ["room_type", "hotel"],
        within=["role"],
    )
    canonical_pairs = pairs.select(
        "role",
        min_by("room_type", struct("src_row", "role"))
        .over(Window.partitionBy("room_type_key"))
        .alias("room_type"),
        min_by("hotel", "src_row").over(Window.partitionBy("hotel_key")).alias("hotel"),
    )
    sorted_hotels = expr(
        "listagg(hotel, ',') WITHIN GROUP (ORDER BY hotel COLLATE UNICODE_CI_AI, hotel)"
    )
    return (
        canonical_pairs.groupBy("role", "room_type")
        .agg(count("hotel").alias("hotel_count"), sorted_hotels.alias("hotels"))
        .drop("role")
        .distinct()
    )


def find_unknown_countries(staging: DataFrame, countries: DataFrame) -> DataFrame:
    """Find staged country codes missing from the country table, and flag those still unknown after repair."""
    known = countries.select(match_key("country_id").alias("known_key")).distinct()
    staged = distinct_first_spellings(staging.dropna(subset="country"), ["country"])
    unknown = lookup_join(staged, known, {"known_key": col("country_key")}, "anti")
    repaired = unknown.withColumn("repaired", repaired_country())
    return lookup_join(
        repaired,
        known.withColumn("found", lit(True)),
        {"known_key": match_key("repaired")},
    ).select(
        "country",
        "row_count",
        "repaired",
        (isnotnull("repaired") & isnull("found")).alias("still_unknown"),
    )


def long_names(staging: DataFrame, max_words: int = 2) -> DataFrame:
    """Find bookings whose guest name has more than ``max_words`` words."""
    word_counts = staging.select(
        "src_row", "name", "email", word_count("name").alias("word_count")
    )
    return word_counts.filter(col("word_count") > max_words)


def count_duplicate_names(staging: DataFrame) -> DataFrame:
    """Count duplicate first and last name pairs, ignoring titles and suffixes, most frequent first.

    Bookings are pre-aggregated by full name so that each distinct name is parsed only once.
    """
    name_parts = parsed_names()
    return (
        staging.groupBy("name")
        .agg(F.min("src_row").alias("src_row"), count("*").alias("bookings"))
        .withColumns(name_parts)
        .groupBy(*(match_key(part).alias(f"{part}_key") for part in name_parts))
        .agg(
            _first_occurrence(list(name_parts)), F.sum("bookings").alias("occurrences")
        )
        .filter(col("occurrences") > 1)
        .select("first.*", "occurrences")
        .orderBy(desc("occurrences"))
    )


def guest_key_cardinality(staging: DataFrame) -> DataFrame:
    """Count bookings and distinct guest keys, formed by concatenating name, '_' and email."""
    composite_key = match_key(concat("name", lit("_"), "email"))
    return staging.agg(
        count("*").alias("total_rows"),
        count_distinct(composite_key).alias("distinct_customers"),
    )


def find_repeat_guests(staging: DataFrame) -> DataFrame:
    """Find guests with multiple bookings and sum their reported previous bookings, highest total first."""
    return (
        staging.groupBy(*alias_columns(guest_key()))
        .agg(
            _first_occurrence(["name", "email"]),
            count("*").alias("occurrences"),
            F.sum(previous_booking_count()).alias("total_bookings"),
        )
        .filter(col("occurrences") > 1)
        .select("first.*", "occurrences", "total_bookings")
        .orderBy(desc_nulls_last("total_bookings"))
    )


def check_card_suffixes(staging: DataFrame) -> DataFrame:
    """Compare each card's last four characters with its last four digits to detect trailing invisible characters."""
    suffixes = staging.select(
        "src_row",
        trimmed_tail("credit_card").alias("trimmed_tail"),
        last_digits("credit_card").alias("digit_tail"),
    )
    return suffixes.withColumn("differs", col("trimmed_tail") != col("digit_tail"))


def find_multi_room_arrivals(staging: DataFrame) -> DataFrame:
    """Find guests with multiple room types on the same arrival date, grouping by the unparsed date parts.

    Each ``collect_set`` is bounded by the size of the room dimension, regardless of the number of bookings.
    Two distinct counts would instead shuffle every booking five times.
    """
    year = "arrival_date_year"
    month = "arrival_date_month"
    day = "arrival_date_day_of_month"
    room_keys = {f"{role}_key": match_key(f"{role}_room_type") for role in ROOM_ROLES}
    counts = {
        f"distinct_{role}_types": size(collect_set(f"{role}_key")).cast("bigint")
        for role in ROOM_ROLES
    }
    return (
        staging.withColumns(room_keys)
        .groupBy(
            *alias_columns(guest_key()), year, match_key(month).alias("month_key"), day
        )
        .agg(
            _first_occurrence(["name", "email", year, month, day]),
            *alias_columns(counts),
        )
        .filter(greatest(*counts) > 1)
        .select("first.*", *counts)
    )


def find_exact_duplicates(rows: DataFrame, position_col: str = "src_row") -> DataFrame:
    """Find duplicate rows that are identical in every column except ``position_col``.

    Rows are compared by the SHA-256 digest of their JSON form, so 32 bytes are shuffled in place of each row.
    """
    row_json = to_json(
        array(
            *(
                col(column).cast("string")
                for column in rows.columns
                if column != position_col
            )
        )
    )
    return (
        rows.groupBy(unhex(sha2(row_json, 256)).alias("digest"))
        .agg(
            F.min(position_col).alias(f"first_{position_col}"),
            F.max(position_col).alias(f"last_{position_col}"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("digest")
    )


def _first_occurrence(columns: Sequence[str]) -> Column:
    return min_by(struct(*columns), "src_row").alias("first")
