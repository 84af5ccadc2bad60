"""Full warehouse builds: from files in a single commit, or from staging in resumable steps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, shiftright, zeroifnull

from staymart.model import (
    BOOKING_VERSIONS,
    COUNTRY,
    RESERVATION,
    RESERVATION_ROOM,
    STAGING,
)
from staymart.operators.constraints import IntegrityError
from staymart.operators.grouping import union_all, with_placeholders
from staymart.plans.dimensions import DIMENSIONS, DimensionBuilder
from staymart.plans.extract import ExportLayout, extract
from staymart.plans.fact import build_bridge, build_fact
from staymart.schema import Field, Table
from staymart.sources.batches import clear_batch_markers
from staymart.sources.warehouse import PUBLISHED, Draft, Snapshot, Warehouse

LOAD_AUDIT = Table(
    "load_audit",
    (
        Field("table_name", "string"),
        Field("row_count", "bigint"),
        Field("quarantined", "bigint"),
        Field("repeated_keys", "bigint"),
    ),
)

DERIVED_TABLES = (*DIMENSIONS, RESERVATION, RESERVATION_ROOM)

_BOOKING_GRAIN_TABLES = (RESERVATION.name, RESERVATION_ROOM.name)
_BUILD_MARKER = "build"


def audit(draft: Draft, tables: Collection[Table], bookings: int) -> None:
    """Write row counts to ``load_audit`` and raise ``IntegrityError`` on duplicate keys or a row count mismatch.

    In both the fact and its bridge, published plus quarantined rows must equal ``bookings``. The first column of
    every table must be unique.
    """

    def select_keys(table: Table) -> DataFrame:
        key = table.fields[0]
        key_expr = f"xxhash64({key.name})" if key.type == "string" else key.name
        return draft.read_built(table).selectExpr(
            f"'{table.name}' AS table_name", PUBLISHED, f"{key_expr} AS key"
        )

    # Pack each block of 64 consecutive keys into one bitmask to reduce the shuffle for the distinct count.
    block_counts = (
        union_all(map(select_keys, tables))
        .groupBy("table_name", shiftright("key", 6))
        .agg(
            count("*").alias("row_count"),
            count_if(~col(PUBLISHED)).alias("quarantined"),
            expr(
                "count(key) - bit_count(bit_or(shiftleft(1L, int(key & 63)))) AS repeated_keys"
            ),
        )
    )
    totals = (
        zeroifnull(F.sum(column)).alias(column) for column in LOAD_AUDIT.columns[1:]
    )
    placeholders = [{"table_name": table.name} for table in tables]
    draft.write(
        LOAD_AUDIT,
        with_placeholders(block_counts, placeholders)
        .groupBy("table_name")
        .agg(*totals),
    )
    for row in draft.read(LOAD_AUDIT).collect():
        if row.repeated_keys:
            raise IntegrityError(f"{row.table_name} repeats {row.repeated_keys} keys.")
        if row.table_name in _BOOKING_GRAIN_TABLES and row.row_count != bookings:
            raise IntegrityError(
                f"{row.table_name} has {row.row_count} rows for {bookings} bookings."
            )


def build_from_files(
    warehouse: Warehouse,
    bookings_path: str,
    countries_path: str,
    layout: ExportLayout = ExportLayout(),
) -> Snapshot:
    """Build a validated warehouse from CSV exports, fully replacing the previous one.

    Invalid lines and rows, and any rows that depend on them, are quarantined with their reasons,
    so the published tables satisfy every declared constraint.
    """
    with warehouse.begin(replace=True) as draft:
        extract(draft, bookings_path, countries_path, layout)
        staging = draft.read(STAGING)
        DimensionBuilder(draft, quarantine=True).build(staging)
        build_fact(
            draft,
            staging,
            quarantine=True,
            status_date_format=layout.status_date_format,
        )
        build_bridge(draft)
        audit(draft, (STAGING, COUNTRY, *DERIVED_TABLES), staging.count())
    return draft


def build_from_staging(
    warehouse: Warehouse,
    staging: DataFrame,
    quarantine: bool = False,
    bridge: bool = False,
) -> Snapshot:
    """Rebuild the dimensions, the fact and optionally its bridge from staged bookings, in one commit."""
    with warehouse.begin() as draft:
        draft.drop(*DERIVED_TABLES, BOOKING_VERSIONS)
        clear_batch_markers(draft)
        DimensionBuilder(draft, quarantine).build(staging)
        build_fact(draft, staging, quarantine)
        if bridge:
            build_bridge(draft)
        audit(
            draft,
            (RESERVATION, RESERVATION_ROOM) if bridge else (RESERVATION,),
            staging.count(),
        )
    return draft


def resume_build(
    warehouse: Warehouse,
    staging: DataFrame,
    build_id: str,
    dimensions_only: bool = False,
) -> Snapshot:
    """Resume a build by writing any missing dimensions, then the fact if it is missing.

    Each table is committed on completion, so a retry continues from the point of failure and completed tables
    keep their keys. ``build_id`` identifies the input, which prevents mixing data from different inputs.
    """
    draft = warehouse.begin()
    has_other_tables = _BUILD_MARKER not in draft.marks and any(
        map(draft.has, DERIVED_TABLES)
    )
    if has_other_tables or draft.marks.setdefault(_BUILD_MARKER, build_id) != build_id:
        raise ValueError(
            f"{warehouse.location} holds tables of another build than {build_id!r}."
        )
    DimensionBuilder(draft, commit_each=True).build(
        staging, [table for table in DIMENSIONS if not draft.has(table)]
    )
    if not dimensions_only and not draft.has(RESERVATION):
        build_fact(draft, staging)
        audit(draft, [RESERVATION], staging.count())
        draft.commit()
    return draft
