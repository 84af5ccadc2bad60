"""Incrementally load a staged batch into an existing warehouse.

Batches are identified by a content fingerprint, so loads are idempotent and a restart skips completed steps.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, lit, when

from staymart.concurrency import run_concurrently
from staymart.functions.bookings import arrival_date, parse_column
from staymart.functions.folding import match_key
from staymart.model import (
    CUSTOMER,
    MARKET_SEGMENT,
    RESERVATION,
    RESERVATION_ROOM,
    ROOM_ROLES,
    ROOM_TYPE,
    STAGING,
)
from staymart.operators.constraints import with_violation_reasons
from staymart.operators.grouping import union_all
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import assign_surrogate_keys, get_max_key
from staymart.operators.sizes import repartition_if_small
from staymart.plans.build import audit
from staymart.plans.dimensions import DIMENSIONS
from staymart.plans.extract import ExportLayout, get_max_src_row, load_bookings
from staymart.plans.fact import (
    build_bridge,
    assign_reservation_ids,
    build_reservation_rows,
    with_measures,
)
from staymart.plans.keys import (
    as_foreign_key,
    build_key_map,
    resolve_dimension_keys,
    rooms_by_hotel_name,
)
from staymart.plans.members import (
    ID_DIMENSIONS,
    SOURCE_COLUMNS,
    TEXT_DIMENSIONS,
    derive_attributes,
)
from staymart.schema import REASONS, Field, Table
from staymart.sources.batches import Batch, compute_fingerprint
from staymart.sources.csv import read_lines
from staymart.sources.warehouse import PUBLISHED, Draft, Snapshot, Warehouse
from staymart.updates import guests, merges

QUARANTINED = "quarantined"

# High-water mark of assigned reservation keys, including those of reservations that have since been deleted.
LAST_KEY_MARKER = f"{RESERVATION.name}:last_key"

_ACTIONS = (merges.KEPT, merges.UPDATED, merges.INSERTED, QUARANTINED)

BATCH_SUMMARIES = Table(
    "batch_summaries",
    (
        Field("batch", "string"),
        Field("table_name", "string"),
        *(Field(action, "bigint") for action in _ACTIONS),
    ),
)


def guest_keys_table(batch: str) -> Table:
    """Define the intermediate table that passes a batch's customer keys from the dimension merge to the fact load."""
    match_keys = (Field("name_key", "string"), Field("email_key", "string"))
    return Table(
        f"guest_keys_{batch}",
        (*match_keys, CUSTOMER[CUSTOMER.id], Field(PUBLISHED, "boolean")),
    )


def get_max_reservation_key(tables: Snapshot) -> int:
    """Return the highest reservation key assigned so far. Includes deleted rows, since keys are never reused."""
    fact_tables = (RESERVATION, RESERVATION.quarantine)
    max_stored_key = get_max_key(
        *(tables.read_written(table).select(RESERVATION.id) for table in fact_tables)
    )
    return max(max_stored_key, tables.marks.get(LAST_KEY_MARKER, max_stored_key))


def import_tables(
    warehouse: Warehouse, source_tables: Mapping[Table, DataFrame]
) -> Snapshot:
    """Import external tables, including invalid rows. Skip tables that already exist in the warehouse."""
    draft = warehouse.begin()
    write_tasks = [
        partial(draft.write, table, rows)
        for table, rows in source_tables.items()
        if not draft.has(table)
    ]
    if write_tasks:
        run_concurrently(warehouse.spark, *write_tasks)
        draft.commit()
    return draft


def load_batch(
    warehouse: Warehouse,
    staging: DataFrame,
    batch: Batch | None = None,
    status_date_format: str | None = None,
) -> DataFrame:
    """Merge the batch's members into all nine dimensions, then append its bookings to the fact and any bridge table.

    Invalid members are flagged, and invalid bookings are quarantined. Between the two commits the new dimension
    members are simply unreferenced, so readers always see a consistent warehouse. Returns per-table counts of the
    rows kept, updated, inserted and quarantined when the batch was first loaded.
    """
    batch = batch or Batch(compute_fingerprint(staging))
    keys = guest_keys_table(batch.content)

    def load_dimensions(draft: Draft) -> None:
        extend_dimensions(draft, staging, keys, key_holders=(*DIMENSIONS, RESERVATION))
        _write_batch_summary(
            draft,
            batch,
            {table: merges.read_merged(draft, table) for table in DIMENSIONS},
        )

    def load_reservations(draft: Draft) -> None:
        existing_row_count = draft.read_built(RESERVATION).count()
        max_key = get_max_reservation_key(draft)
        rows = build_reservation_rows(
            draft,
            assign_reservation_ids(staging, max_key),
            draft.read(keys),
            status_date_format,
        )
        draft.write_checked(RESERVATION, rows, quarantine=True, append=True)
        draft.drop(keys)
        reservations = draft.read_built(RESERVATION)
        is_new = col(RESERVATION.id) > max_key
        if draft.has(RESERVATION_ROOM):
            build_bridge(draft, reservations.filter(is_new))
        audit(
            draft,
            list(filter(draft.has, (RESERVATION, RESERVATION_ROOM))),
            existing_row_count + staging.count(),
        )
        action = (
            when(~is_new, merges.KEPT)
            .when(col(PUBLISHED), merges.INSERTED)
            .otherwise(QUARANTINED)
        )
        _write_batch_summary(
            draft,
            batch,
            {
                RESERVATION: reservations.filter(is_new | col(PUBLISHED)).withColumn(
                    "action", action
                )
            },
        )

    batch.run_once(warehouse, "dimensions", load_dimensions)
    summaries = batch.run_once(
        warehouse, "reservations", load_reservations
    ).read_or_empty(BATCH_SUMMARIES)
    return summaries.filter(col("batch") == batch.content).drop("batch")


def load_files(
    warehouse: Warehouse,
    bookings_path: str,
    name: str | None = None,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Append a batch of CSV exports to staging, then load it with :func:`load_batch`.

    The batch is identified by its content, not its path. Reusing a ``name`` for different content raises an error.
    """
    lines = read_lines(warehouse.spark.read, bookings_path)
    batch = Batch(compute_fingerprint(lines.select("line")), name)

    def load_staging(draft: Draft) -> None:
        max_src_row = get_max_src_row(draft)
        load_bookings(draft, lines, max_src_row, layout.bookings)
        draft.marks[batch.mark("rows")] = [max_src_row + 1, get_max_src_row(draft)]

    tables = batch.run_once(warehouse, "staging", load_staging)
    staging = tables.read(STAGING).filter(
        col("src_row").between(*tables.marks[batch.mark("rows")])
    )
    return load_batch(warehouse, staging, batch, layout.status_date_format)


def extend_dimensions(
    draft: Draft, staging: DataFrame, keys: Table, key_holders: Collection[Table]
) -> None:
    """Merge the batch's members into the nine dimensions and write each guest's customer key to ``keys``.

    New surrogate keys start above all corresponding primary and foreign keys in the ``key_holders`` tables.
    """
    # Customers are read only to find used keys. Superseded records are harmless, as their replacements keep the key.
    stored = {
        table: (
            draft.read_written(table)
            if table == CUSTOMER
            else _read_or_infer_table(draft, table)
        )
        for table in key_holders
    }
    merges.merge_dimensions(
        draft,
        staging,
        stored,
        lambda max_key: draft.write(
            keys, guests.upsert_guests(draft, staging, max_key)
        ),
    )


def _read_or_infer_table(tables: Snapshot, table: Table) -> DataFrame:
    """Read a table. For a missing dimension, infer a placeholder member for every key the fact table references."""
    if (
        tables.has(table)
        or table not in SOURCE_COLUMNS
        or table.id not in RESERVATION.columns
    ):
        return tables.read_or_empty(table, lineage=True)
    members = tables.read_built(RESERVATION).select(table.id).dropna().distinct()
    if table in TEXT_DIMENSIONS:
        members = members.withColumn(
            TEXT_DIMENSIONS[table][1], format_string("Unknown %d", table.id)
        )
    return table.conform(members.withColumns(derive_attributes(table)))


def _write_batch_summary(
    draft: Draft, batch: Batch, rows: Mapping[Table, DataFrame]
) -> None:
    counts = (
        union_all(
            rows[table].select(lit(table.name).alias("table_name"), "action")
            for table in rows
        )
        .groupBy("table_name")
        .agg(*(count_if(col("action") == name).alias(name) for name in _ACTIONS))
    )
    draft.write(
        BATCH_SUMMARIES, counts.withColumn("batch", lit(batch.content)), append=True
    )


def append_bookings(
    warehouse: Warehouse,
    staging: DataFrame,
    hotels: DataFrame,
    rooms: DataFrame,
    segments: DataFrame,
) -> Snapshot:
    """Append a batch to the fact table with the next consecutive keys in load order, leaving dimensions unchanged.

    Segment and room keys are looked up in the given tables and are null if unmatched. Customers are not looked up,
    so every new row is flagged as missing its customer. Bookings without a valid arrival date go to the staging
    quarantine and do not consume a key.
    """

    def append(draft: Draft) -> None:
        valid_bookings = staging.filter(arrival_date().isNotNull())
        rows = resolve_dimension_keys(
            with_measures(repartition_if_small(valid_bookings, "src_row")),
            {MARKET_SEGMENT: segments},
        )
        rows = rows.withColumns(
            {table.id: parse_column(source) for table, source in ID_DIMENSIONS.items()}
        )
        natural_key = {name: col(name) for name in ("hotel_key", "member_key")}
        room_key_map = build_key_map(
            rooms_by_hotel_name(rooms, hotels), ROOM_TYPE, natural_key
        )
        for role in ROOM_ROLES:
            join_keys = {
                "hotel_key": match_key("hotel"),
                "member_key": match_key(f"{role}_room_type"),
            }
            rows = lookup_join(
                rows,
                as_foreign_key(room_key_map, ROOM_TYPE, f"{role}_room_id"),
                join_keys,
            )

        keyed = assign_surrogate_keys(
            rows,
            RESERVATION.id,
            ["src_row"],
            get_max_reservation_key(draft),
            order_source=valid_bookings,
        )
        validated = with_violation_reasons(RESERVATION.conform(keyed), RESERVATION)
        invalid_bookings = staging.filter(arrival_date().isNull()).withColumn(
            REASONS, lit("arrival")
        )
        run_concurrently(
            warehouse.spark,
            lambda: draft.write_checked(
                RESERVATION, validated, quarantine=False, append=True
            ),
            lambda: draft.write(STAGING.quarantine, invalid_bookings, append=True),
        )

    return Batch(compute_fingerprint(staging)).run_once(
        warehouse, "reservations", append
    )
