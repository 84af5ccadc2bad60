"""Entry points that run full loads from a data directory.

Each loads into the warehouse at ``location`` (by default a new one in the shared directory) and returns a
result read back from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart import model
from staymart.concurrency import run_concurrently
from staymart.model import COUNTRY, CUSTOMER, HOTEL, RESERVATION, ROOM_TYPE, STAGING
from staymart.operators.joins import lookup_join
from staymart.plans import build, extract, publish, views
from staymart.plans.dimensions import DIMENSIONS, DimensionBuilder, list_members
from staymart.schema import Table
from staymart.sources.archive import restore_booking_files, restore_country_file
from staymart.sources.batches import compute_fingerprint
from staymart.sources.csv import read_lines
from staymart.sources.inputs import STORED_NAMES, Inputs
from staymart.sources.warehouse import Snapshot, Warehouse

# The commercial terms of a booking, reusing the fact table's constraints and defaults.
_BOOKING_TERM_COLUMNS = "deposit_type guest_babies guest_adults is_cancelled days_waiting_list booking_changes special_req adr"
BOOKING_TERMS = Table(
    "booking_terms",
    (model.SRC_ROW, *(RESERVATION[name] for name in _BOOKING_TERM_COLUMNS.split())),
)


def build_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the full load from CSV exports to a validated warehouse, and count the rows built for each table."""
    snapshot = build.build_from_files(
        Warehouse(spark, location), *_restore_files(Inputs(spark, data_dir))
    )
    return snapshot.read(build.LOAD_AUDIT).select("table_name", "row_count")


def extract_staging(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all booking and country files, and count each file's lines by outcome."""
    with Warehouse(spark, location).begin() as draft:
        extract.extract(draft, *_restore_files(Inputs(spark, data_dir)))
    return extract.count_lines_by_outcome(draft)


def load_staging_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the booking files into the typed staging table, recording each malformed line with its rejection reason."""
    with Warehouse(spark, location).begin() as draft:
        extract.load_bookings(
            draft,
            read_lines(spark.read, restore_booking_files(Inputs(spark, data_dir))),
        )
    return draft.read(STAGING, lineage=True).select(
        "src_row", "file_name", *model.BOOKING_COLUMNS
    )


def load_country_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the country list into a table of names keyed by three-letter code."""
    with Warehouse(spark, location).begin() as draft:
        extract.load_countries(
            draft, read_lines(spark.read, restore_country_file(Inputs(spark, data_dir)))
        )
    return draft.read(COUNTRY)


def transform_dimensions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the nine dimensions in two scans of staging, and list every member with its key."""
    return list_members(
        _build_dimensions(spark, data_dir, location, *DIMENSIONS, first_seen=True)
    )


def dim_market_segment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the market segment dimension with discounts, excluding 'Undefined'."""
    return _build_and_read_dimension(spark, data_dir, location, model.MARKET_SEGMENT)


def dim_distribution_channel(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the distribution channel dimension, excluding 'Undefined'."""
    return _build_and_read_dimension(
        spark, data_dir, location, model.DISTRIBUTION_CHANNEL
    )


def dim_agent(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the travel agent dimension with display codes, keyed by the numeric id parsed from the export."""
    return _build_and_read_dimension(spark, data_dir, location, model.AGENT)


def dim_meal(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the meal plan dimension with costs and descriptions, excluding 'Undefined'."""
    return _build_and_read_dimension(spark, data_dir, location, model.MEAL)


def dim_customer_type(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the customer type dimension, keeping 'Undefined' as a valid member."""
    return _build_and_read_dimension(spark, data_dir, location, model.CUSTOMER_TYPE)


def dim_hotel(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the hotel dimension, using the spelling from each hotel's first booking."""
    return _build_and_read_dimension(spark, data_dir, location, HOTEL)


def dim_company(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the company dimension, keyed by source id. The export has no other company attributes."""
    return _build_and_read_dimension(spark, data_dir, location, model.COMPANY)


def dim_room_type(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the hotel dimension, then each hotel's room types from both reserved and assigned rooms."""
    snapshot = _build_dimensions(spark, data_dir, location, HOTEL, ROOM_TYPE)
    return lookup_join(
        snapshot.read(ROOM_TYPE), snapshot.read(HOTEL), [HOTEL.id]
    ).select(*ROOM_TYPE.columns, "hotel_name")


def dim_customer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build one customer per name and email, with parsed names, the card's last digits and a repaired country code."""
    customers = _build_dimensions(spark, data_dir, location, CUSTOMER).read(
        CUSTOMER, lineage=True
    )
    key, *attributes = CUSTOMER.columns
    return customers.select(key, "src_row", "name", *attributes)


def fact_reservation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the dimensions and the fact table, and return every booking's fact row, published or quarantined."""
    snapshot = build.build_from_staging(
        Warehouse(spark, location), Inputs(spark, data_dir)[STAGING], quarantine=True
    )
    return snapshot.read_built(RESERVATION).select("src_row", *RESERVATION.columns)


def bridge_reservation_room(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse with its room bridge table, and flag reservations that were assigned a different room type."""
    snapshot = build.build_from_staging(
        Warehouse(spark, location), Inputs(spark, data_dir)[STAGING], bridge=True
    )
    return views.read_room_bridge(snapshot)


def read_back_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the warehouse, then return each reservation with its foreign keys resolved to names and codes."""
    warehouse = Warehouse(spark, location)
    build.build_from_staging(warehouse, Inputs(spark, data_dir)[STAGING])
    room_cols = ("hotel_name", "reserved_room_code", "assigned_room_code")
    label_cols = ("ms_name", "dc_name", "meal_code", "ct_code")
    return views.denormalise_reservations(warehouse.snapshot()).select(
        "src_row", *room_cols, *label_cols, "c_email", "c_phone_no"
    )


def resume_warehouse_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the dimensions, resume in a second run to build the fact table, and return reservation totals per hotel."""
    staging = Inputs(spark, data_dir)[STAGING]
    warehouse = Warehouse(spark, location)
    fingerprint = compute_fingerprint(staging)
    build.resume_build(warehouse, staging, fingerprint, dimensions_only=True)
    build.resume_build(warehouse, staging, fingerprint)
    return views.compute_hotel_totals(warehouse.snapshot())


def publish_checked_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate the stored tables against their declared constraints, and publish only those that pass in full."""
    candidates = Inputs(spark, data_dir).stored()
    trusted_parents = {COUNTRY: candidates.pop(COUNTRY)}
    snapshot = publish.publish_valid_tables(
        Warehouse(spark, location), candidates, trusted_parents
    )
    input_names = {table.name: name for table, name in STORED_NAMES.items()}
    return snapshot.read(publish.PUBLICATION_REPORT).replace(
        input_names, subset="table_name"
    )


def write_with_defaults(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert each booking's terms into a table, applying defaults to omitted columns and quarantining invalid rows."""
    terms = Inputs(spark, data_dir)[STAGING].selectExpr(
        "src_row",
        "deposit_type",
        "adults AS guest_adults",
        "booking_changes",
        "total_of_special_requests AS special_req",
        "adr",
    )
    with Warehouse(spark, location).begin() as draft:
        draft.drop(BOOKING_TERMS)
        publish.insert(draft, BOOKING_TERMS, terms)
    return draft.read(BOOKING_TERMS)


def _restore_files(inputs: Inputs) -> list[str]:
    return run_concurrently(
        inputs.spark,
        lambda: restore_booking_files(inputs),
        lambda: restore_country_file(inputs),
    )


def _build_dimensions(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    *tables: Table,
    first_seen: bool = False,
) -> Snapshot:
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).begin() as draft:
        publish.check_no_dependent_tables(draft, tables)
        draft.drop(*tables)
        if CUSTOMER in tables:
            draft.write(COUNTRY, inputs[COUNTRY])
        DimensionBuilder(draft, first_seen=first_seen).build(inputs[STAGING], tables)
    return draft


def _build_and_read_dimension(
    spark: SparkSession, data_dir: str, location: str | None, table: Table
) -> DataFrame:
    return _build_dimensions(spark, data_dir, location, table).read(table)
