"""Entry points that run merges, incremental loads and corrections on a data directory.

Each updates the warehouse at ``location``, by default a new one in the shared directory. Tables missing from the
warehouse are initialised from the data directory, so a second run builds on the result of the first.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from staymart import model
from staymart.model import (
    COUNTRY,
    CUSTOMER,
    HOTEL,
    MARKET_SEGMENT,
    RESERVATION,
    ROOM_TYPE,
    STAGING,
)
from staymart.operators.joins import lookup_join
from staymart.plans.extract import load_countries
from staymart.schema import Table
from staymart.sources.archive import restore_country_file
from staymart.sources.batches import Batch, compute_fingerprint
from staymart.sources.csv import read_lines
from staymart.sources.inputs import Inputs
from staymart.sources.warehouse import Draft, Snapshot, Warehouse
from staymart.updates import changes, compaction, guests, increments, merges

# Staging table for an updated country list before it is merged.
COUNTRY_LIST = replace(COUNTRY, name="country_list")

_FACT_APPEND_COUNT = 4


def load_increment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run a restartable incremental load from staging and return row counts per table and action."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, location)
    increments.import_tables(warehouse, inputs.stored() | inputs.stored_if_present())
    return increments.load_batch(warehouse, inputs[STAGING])


def append_reservations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append staged bookings to a copy of the fact table with the next available keys, leaving dimensions unchanged."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, location)
    increments.import_tables(warehouse, {RESERVATION: inputs[RESERVATION]})
    tables = increments.append_bookings(
        warehouse,
        inputs[STAGING],
        inputs[HOTEL],
        inputs[ROOM_TYPE],
        inputs[MARKET_SEGMENT],
    )
    return tables.read(RESERVATION, lineage=True).select(
        "reservation_id", "src_row", "ms_id", "reserved_room_id", "arrival_date", "adr"
    )


def merge_market_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new market segments with new surrogate keys and update every segment's discount."""
    segments = merges.read_merged(
        _merge_dimensions(spark, data_dir, location, MARKET_SEGMENT), MARKET_SEGMENT
    )
    return segments.select("ms_id", "stored_id", "ms_name", "ms_discount", "action")


def merge_room_types(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new hotels, then new room types, with new surrogate keys. Existing keys are preserved."""
    tables = _merge_dimensions(spark, data_dir, location, HOTEL, ROOM_TYPE)
    return lookup_join(
        merges.read_merged(tables, ROOM_TYPE), tables.read(HOTEL), [HOTEL.id]
    ).selectExpr(
        "room_id", "stored_id AS stored_room_id", "room_code", "hotel_id", "hotel_name"
    )


def merge_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert customers: update the phone and booking history of returning guests and insert new ones."""
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).begin() as draft:
        if not draft.has(CUSTOMER):
            draft.write(CUSTOMER, inputs[CUSTOMER])
        upsert = partial(guests.upsert_by_parsed_names, draft, inputs[STAGING])
        merges.merge_dimensions(
            draft, inputs[STAGING], {CUSTOMER: draft.read(CUSTOMER)}, upsert
        )
    return merges.read_merged(draft, CUSTOMER).select(
        "customer_id",
        "stored_id",
        "src_row",
        "c_phone_no",
        "c_completed_book",
        "c_cancelled_book",
    )


def merge_countries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert names and codes from an updated country list. Obsolete codes are kept because customers reference them."""
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).begin() as draft:
        load_countries(
            draft,
            read_lines(spark.read, restore_country_file(inputs)),
            into=COUNTRY_LIST,
        )
        merged = merges.merge_country_list(
            _read_current_table(draft, inputs, COUNTRY), draft.read(COUNTRY_LIST)
        )
        merges.write_merged(draft, COUNTRY, merged)
    return merges.read_merged(draft, COUNTRY).select(*COUNTRY.columns, "action")


def apply_booking_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply each booking's latest change message to staging as an insert, update or delete."""
    inputs = Inputs(spark, data_dir)
    merged_table = STAGING.with_lineage(merges.ACTION)
    with Warehouse(spark, location).begin() as draft:
        draft.write(
            merged_table,
            changes.apply_changes(
                _read_current_table(draft, inputs, STAGING), inputs[model.BOOKING_FEED]
            ),
        )
    return draft.read(merged_table, lineage=True).selectExpr(
        "src_row AS booking_ref", "action", *model.BOOKING_COLUMNS
    )


def customer_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each guest's phone and country, which a single customer row cannot capture."""
    with Warehouse(spark, location).begin() as draft:
        draft.write(
            changes.CUSTOMER_HISTORY,
            changes.build_contact_history(Inputs(spark, data_dir)[model.BOOKING_FEED]),
        )
    return draft.read(changes.CUSTOMER_HISTORY)


def collapse_duplicate_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate customers and reassign the duplicates' reservations to the surviving record."""
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).begin() as draft:
        changes.deduplicate_customers(
            draft,
            _read_current_table(draft, inputs, CUSTOMER),
            _read_current_table(draft, inputs, RESERVATION),
        )
    rekeyed = draft.read(changes.REKEYED_RESERVATION, lineage=True)
    return rekeyed.select("reservation_id", "old_customer_id", "customer_id")


def compact_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None, keep: int = 1
) -> DataFrame:
    """Import the fact table in several appends, compact it by arrival year and retain the last ``keep`` versions."""
    warehouse = Warehouse(spark, location)
    stored = Inputs(spark, data_dir)[RESERVATION]
    batch = Batch(compute_fingerprint(stored))
    for bucket in range(_FACT_APPEND_COUNT):
        rows = stored.filter(
            pmod(F.hash(RESERVATION.id), lit(_FACT_APPEND_COUNT)) == bucket
        )
        batch.run_once(
            warehouse,
            f"append {bucket}",
            partial(Draft.write, table=RESERVATION, rows=rows, append=True),
        )
    compaction.compact_fact(warehouse)
    warehouse.expire(keep)
    return warehouse.read(RESERVATION).withColumn(
        compaction.YEAR_COLUMN, compaction.arrival_year()
    )


def _read_current_table(tables: Snapshot, inputs: Inputs, table: Table) -> DataFrame:
    return tables.read(table, lineage=True) if tables.has(table) else inputs[table]


def _merge_dimensions(
    spark: SparkSession, data_dir: str, location: str | None, *tables: Table
) -> Snapshot:
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).begin() as draft:
        merges.merge_dimensions(
            draft,
            inputs[STAGING],
            {table: _read_current_table(draft, inputs, table) for table in tables},
        )
    return draft
