"""Merge-on-read upserts for warehouse tables.

An upsert appends only the changed rows, so its cost scales with the batch rather than the table. Readers select the
latest record per key. Once enough changes accumulate, the recent folders are compacted. An older folder is included
only when the newer ones reach half its size, which keeps write amplification logarithmic. Files are sorted so that
readers can use Parquet statistics for data skipping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct

from staymart.schema import Field, Table
from staymart.sources.files import Folder
from staymart.sources.warehouse import Draft, Snapshot

MOST_PENDING_UPSERTS = 16


def _changelog_table(table: Table) -> Table:
    return table.with_lineage(
        Field("version", "bigint"), Field("deleted", "boolean", default=False)
    )


def upsert(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    deleted: Column | None = None,
    order: str | None = None,
) -> None:
    """Upsert ``rows`` by key, deleting the keys where ``deleted`` is true. Call at most once per table per commit.

    ``order`` is the sort column, which should be the one readers filter on. It defaults to the first key column.
    """
    changelog = _changelog_table(table)
    order = order or table.key[0]
    deleted = lit(False) if deleted is None else deleted
    changes_df = rows.withColumns(
        {"version": lit(draft.version + 1), "deleted": deleted}
    )
    draft.write(changelog, changes_df.sortWithinPartitions(order), append=True)
    folders = draft.folders[table.name]
    if len(folders) > MOST_PENDING_UPSERTS:
        skipped = folders[: _count_folders_to_skip(draft, folders)]
        compacted_df = _get_latest_records(
            draft.read_folders(changelog, folders[len(skipped) :], lineage=True), table
        )
        # Tombstones must be retained while an older folder may still contain their keys.
        compacted_df = compacted_df if skipped else compacted_df.filter("NOT deleted")
        draft.folders[table.name] = skipped
        draft.write(
            changelog,
            compacted_df.repartitionByRange(order).sortWithinPartitions(order),
            append=True,
        )


def read_current(
    tables: Snapshot,
    table: Table,
    only: DataFrame | None = None,
    within: Column | None = None,
) -> DataFrame:
    """Return the table's current rows, optionally semi-joined to ``only`` on columns that are immutable per key.

    ``within`` is a pushdown predicate for file skipping. If it matches a row, it must match all later versions too.
    """
    changelog_df = tables.read_or_empty(_changelog_table(table), lineage=True)
    if within is not None:
        changelog_df = changelog_df.filter(within)
    if only is not None:
        changelog_df = changelog_df.join(only, only.columns, "semi")
    return (
        _get_latest_records(changelog_df, table)
        .filter("NOT deleted")
        .select(*table.columns)
    )


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    values = struct(*(column for column in df.columns if column not in table.key))
    return (
        df.groupBy(*table.key)
        .agg(max_by(values, "version").alias("newest"))
        .select(*table.key, "newest.*")
    )


def _count_folders_to_skip(draft: Draft, folders: list[str]) -> int:
    """Count the oldest folders that are too large to be worth compacting with the newer ones."""
    root = Folder(draft.warehouse.spark, draft.warehouse.location)
    sizes = list(map(root.bytes_in, folders))
    skip_count = len(folders) // 2
    while skip_count and sizes[skip_count - 1] <= 2 * sum(sizes[skip_count:]):
        skip_count -= 1
    return skip_count
