"""Entry points for data profiling, match diagnostics and quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staymart.model import (
    BOOKING_FEED,
    BOOKING_FIELDS,
    COUNTRY,
    CUSTOMER,
    RESERVATION,
    ROOM_TYPE,
    STAGING,
)
from staymart.operators.constraints import find_key_violations, find_orphans
from staymart.operators.grouping import union_all
from staymart.operators.sizes import repartition_if_small
from staymart.plans.build import DERIVED_TABLES, build_from_staging
from staymart.plans.dimensions import DimensionBuilder
from staymart.plans.extract import load_bookings
from staymart.quality import bookings, columns, loads, matching
from staymart.rules import UNDEFINED
from staymart.schema import REASONS
from staymart.sources.archive import restore_booking_files
from staymart.sources.csv import read_lines
from staymart.sources.inputs import Inputs, get_input_name
from staymart.sources.warehouse import Warehouse
from staymart.updates.increments import import_tables

DIMENSION_COLUMNS = (
    "market_segment",
    "distribution_channel",
    "meal",
    "customer_type",
    "hotel",
    "company",
)
DESCRIPTIVE_COLUMNS = (
    "hotel",
    "reserved_room_type",
    "market_segment",
    "distribution_channel",
    "agent",
    "country",
    "email",
)
CATEGORY_COLUMNS = (
    *DIMENSION_COLUMNS,
    "agent",
    "country",
    "deposit_type",
    "reservation_status",
    "reserved_room_type",
)

# Natural keys that are expected to be unique but are not enforced.
NATURAL_KEYS = {
    BOOKING_FEED: ("message_id",),
    ROOM_TYPE: ("hotel_id", "room_code"),
    CUSTOMER: ("c_first_name", "c_last_name", "c_email"),
    RESERVATION: ("reservation_id", "reserved_room_id"),
}


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per value of each dimension source column, including 'Undefined', blanks and nulls."""
    return columns.distinct_values(
        Inputs(spark, data_dir)[STAGING], DIMENSION_COLUMNS, "src_row"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column's missing values, cardinality and length or range to help choose its type."""
    staging = Inputs(spark, data_dir)[STAGING]
    text_columns = [field.name for field in BOOKING_FIELDS if field.type == "string"]
    numeric_columns = [field.name for field in BOOKING_FIELDS if field.type != "string"]
    return columns.profile_text(staging, text_columns, UNDEFINED).unionByName(
        columns.profile_numbers(staging, numeric_columns, "decimal(12,2)"),
        allowMissingColumns=True,
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count functional dependency violations per descriptive column pair. Low counts suggest a shared dimension."""
    return columns.profile_functional_dependencies(
        repartition_if_small(Inputs(spark, data_dir)[STAGING], "src_row"),
        DESCRIPTIVE_COLUMNS,
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in categorical columns between the staged data and the incoming booking files."""
    inputs = Inputs(spark, data_dir)
    temp_txn = Warehouse.temporary(spark).begin()
    load_bookings(temp_txn, read_lines(spark.read, restore_booking_files(inputs)))
    return columns.measure_drift(
        inputs[STAGING], temp_txn.read(STAGING), CATEGORY_COLUMNS
    )


def room_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hotels that use each room code. Hotels share codes, so the room type key includes the hotel."""
    return bookings.hotels_per_room_code(Inputs(spark, data_dir)[STAGING])


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged country codes missing from the country table, and whether they match after correction."""
    inputs = Inputs(spark, data_dir)
    return bookings.find_unknown_countries(inputs[STAGING], inputs[COUNTRY])


def long_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose guest name has more than two words, which the name parser must handle."""
    return bookings.long_names(Inputs(spark, data_dir)[STAGING])


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate first and last names, most frequent first, to show that name alone is not a unique key."""
    return bookings.count_duplicate_names(Inputs(spark, data_dir)[STAGING])


def customer_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the booking count with the number of distinct guests by name and email."""
    return bookings.guest_key_cardinality(Inputs(spark, data_dir)[STAGING])


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repeat guests by their reported booking history, alongside their actual booking counts."""
    return bookings.find_repeat_guests(Inputs(spark, data_dir)[STAGING])


def card_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for card number suffixes that are not four digits, e.g. because of a trailing carriage return."""
    return bookings.check_card_suffixes(Inputs(spark, data_dir)[STAGING])


def multi_room_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrivals where one guest has multiple room types, which a one-room-per-stay model would hide."""
    return bookings.find_multi_room_arrivals(Inputs(spark, data_dir)[STAGING])


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of exact duplicates in staging. Each duplicate row is loaded as a separate reservation."""
    return bookings.find_exact_duplicates(Inputs(spark, data_dir)[STAGING])


def probe_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bookings to customers on the first and last words of the name. Titles and suffixes fail to match."""
    return matching.match_on_first_and_last_words(Inputs(spark, data_dir)[STAGING])


def match_customer_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bookings to customers on parsed name and email, with one row per matching customer."""
    return matching.match_on_parsed_names(Inputs(spark, data_dir)[STAGING])


def probe_dimension_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the dimension key for each booking's segment, channel, agent, company, meal and customer type."""
    staging = Inputs(spark, data_dir)[STAGING]
    temp_txn = Warehouse.temporary(spark).begin()
    DimensionBuilder(temp_txn).build(staging, matching.PROBED_DIMENSIONS)
    return matching.probe_dimension_keys(staging, temp_txn)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether full-name and parsed-name matching each produce exactly one fact row per booking."""
    return matching.reconcile_match_rules(Inputs(spark, data_dir)[STAGING])


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup coverage and join fan-out for a staged batch against the stored dimensions."""
    inputs = Inputs(spark, data_dir)
    return matching.lookup_coverage(inputs[STAGING], inputs.stored())


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate or incomplete natural keys in the stored tables."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_key_violations(inputs[table], table, key).select(
            lit(get_input_name(table)).alias("table_name"), "*"
        )
        for table, key in NATURAL_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in the stored tables, with the rows that contain them."""
    stored_tables = Inputs(spark, data_dir).stored()
    return union_all(
        find_orphans(stored_tables[table], table, stored_tables).select(
            lit(get_input_name(table)).alias("table_name"), "*"
        )
        for table in (RESERVATION, ROOM_TYPE, CUSTOMER)
    )


def quarantine_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse from staging with validation, and count quarantined rows per table and rule."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, location)
    import_tables(warehouse, {COUNTRY: inputs[COUNTRY]})
    tables = build_from_staging(
        warehouse, inputs[STAGING], quarantine=True, bridge=True
    )
    return loads.count_quarantined_rows(tables, DERIVED_TABLES)


def reconcile_values(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse, reconstruct each booking from its keys and count mismatches with staging per column."""
    staging = Inputs(spark, data_dir)[STAGING]
    return loads.compare_with_staging(
        build_from_staging(Warehouse(spark, location), staging), staging
    )
