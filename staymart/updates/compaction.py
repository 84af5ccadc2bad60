"""Compact the fact table's small files into partitions by arrival year, without changing its data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.model import RESERVATION
from staymart.schema import Table
from staymart.sources.warehouse import Draft, Snapshot, Warehouse, tombstone_table

YEAR_COLUMN = "arrival_year"

# Spark's partition directory name for null values.
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def arrival_year() -> Column:
    return F.year("arrival_date")


def compact_fact(warehouse: Warehouse) -> Snapshot:
    """Compact appends into one partition per arrival year and purge tombstoned rows, in a single commit.

    Unchanged partitions keep their files, so a second compaction is a no-op. Markers for loaded batches are
    preserved. Large partitions are split across tasks, and small ones are written as a single file.
    """
    draft = warehouse.begin()
    folders = draft.folders.get(RESERVATION.name, [])
    has_tombstones = draft.has(tombstone_table(RESERVATION.name))
    dirty_folders = [
        folder
        for folder in folders
        if has_tombstones or _parse_partition_year(folder) is None
    ]
    if not dirty_folders:
        return draft
    year_rows = (
        draft.read_folders(RESERVATION, dirty_folders)
        .select(arrival_year())
        .distinct()
        .collect()
    )
    affected_years = {_format_partition_year(year) for (year,) in year_rows}
    unchanged_folders = [
        folder
        for folder in folders
        if folder not in dirty_folders
        and _parse_partition_year(folder) not in affected_years
    ]
    reservations = draft.read_folders(
        RESERVATION,
        [folder for folder in folders if folder not in unchanged_folders],
        lineage=True,
    )
    with draft:
        draft.write_divided(
            RESERVATION,
            reservations.withColumn(YEAR_COLUMN, arrival_year()).hint(
                "rebalance", YEAR_COLUMN
            ),
            YEAR_COLUMN,
        )
        draft.folders[RESERVATION.name] += unchanged_folders
        # Flagged rows share files with the fact table, so rewrite them too or the old files would stay referenced.
        _rewrite_tables(draft, RESERVATION.flagged, RESERVATION.quarantine)
    return draft


def purge_deleted_rows(warehouse: Warehouse, *tables: Table) -> Snapshot:
    """Rewrite any of ``tables`` that have tombstones to remove the deleted rows, avoiding a join at read time."""
    draft = warehouse.begin()
    candidates = [
        candidate
        for table in tables
        for candidate in (table, table.flagged, table.quarantine)
    ]
    if tables_to_purge := [
        candidate
        for candidate in candidates
        if draft.has(tombstone_table(candidate.name))
    ]:
        with draft:
            _rewrite_tables(draft, *tables_to_purge)
    return draft


def read_year(snapshot: Snapshot, year: int | None) -> DataFrame:
    """Read reservations arriving in ``year`` (``None`` for a null arrival date), pruning other years' partitions."""
    partition_years = (None, _format_partition_year(year))
    folders = [
        folder
        for folder in snapshot.folders.get(RESERVATION.name, [])
        if _parse_partition_year(folder) in partition_years
    ]
    return snapshot.read_folders(RESERVATION, folders).filter(
        arrival_year().eqNullSafe(year)
    )


def _rewrite_tables(draft: Draft, *tables: Table) -> None:
    for table in tables:
        if draft.folders.get(table.name):
            draft.write(table, draft.read(table, lineage=True).hint("rebalance"))


def _format_partition_year(year: int | None) -> str:
    return _NULL_YEAR_PARTITION if year is None else str(year)


def _parse_partition_year(folder: str) -> str | None:
    """Return the year partition value from a folder path, or ``None`` for an uncompacted append."""
    return folder.partition(f"/{YEAR_COLUMN}=")[2] or None
