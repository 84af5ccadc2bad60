"""Enforce declared table constraints on write, at row level or table level."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    split,
)

from staymart.concurrency import run_concurrently
from staymart.model import CHILD_TABLES
from staymart.operators.constraints import IntegrityError, with_violation_reasons
from staymart.operators.grouping import union_all
from staymart.schema import REASONS, Field, Table
from staymart.sources.scratch import materialise
from staymart.sources.warehouse import Draft, Snapshot, Warehouse

VIOLATIONS = Table(
    "violations",
    (
        Field("table_name", "string"),
        Field("row_key", "string"),
        Field("rule", "string"),
    ),
)

PUBLICATION_REPORT = Table(
    "publication_report",
    (
        Field("table_name", "string"),
        Field("row_count", "bigint"),
        Field("bad_rows", "bigint"),
        Field("published", "boolean"),
    ),
)


def check_no_dependent_tables(
    snapshot: Snapshot, tables_to_rebuild: Collection[Table]
) -> None:
    """Raise if another stored table references one being rebuilt, as its foreign keys would point to the wrong members."""
    for child in CHILD_TABLES:
        parents = sorted(
            {
                field.parent.name
                for field in child.fields
                if field.parent in tables_to_rebuild
            }
        )
        if parents and child not in tables_to_rebuild and snapshot.has(child):
            raise IntegrityError(
                f"{child.name} refers to {', '.join(parents)}. Merge instead, or rebuild it too."
            )


def insert(draft: Draft, table: Table, rows: DataFrame) -> None:
    """Append rows to a table, creating it if needed. Omitted columns take their defaults; invalid rows are quarantined."""
    validated = with_violation_reasons(
        table.conform(rows), table, draft.parents_of(table)
    )
    draft.write_checked(table, validated, quarantine=True, append=True)


def publish_valid_tables(
    warehouse: Warehouse,
    candidates: Mapping[Table, DataFrame],
    trusted_parents: Mapping[Table, DataFrame],
) -> Snapshot:
    """Publish each candidate table in full if it has no constraint violations and its parents are published.

    A table that fails keeps its previous version. ``candidates`` must be ordered parents first; ``trusted_parents``
    are treated as already published. The same commit writes the ``violations`` and ``publication_report`` tables.
    """
    draft = warehouse.begin()
    parents = {**trusted_parents, **candidates}
    draft.write(
        VIOLATIONS,
        union_all(
            _find_violations(rows, table, parents) for table, rows in candidates.items()
        ),
    )
    counts = materialise(_count_rows(candidates, draft.read(VIOLATIONS)), "row-counts")

    invalid_table_names = {row.table_name for row in counts.collect() if row.bad_rows}
    valid_tables: list[Table] = []
    for table in candidates:
        dependencies = [
            field.parent for field in table.fields if field.parent in candidates
        ]
        if table.name not in invalid_table_names and all(
            parent in valid_tables for parent in dependencies
        ):
            valid_tables.append(table)

    report = counts.withColumn(
        "published", col("table_name").isin([table.name for table in valid_tables])
    )
    run_concurrently(
        warehouse.spark,
        partial(draft.write, PUBLICATION_REPORT, report),
        *(partial(draft.write, table, candidates[table]) for table in valid_tables),
    )
    draft.commit()
    return draft


def _find_violations(
    rows: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    return (
        with_violation_reasons(rows, table, parents)
        .filter(col(REASONS) != "")
        .select(
            lit(table.name).alias("table_name"),
            concat_ws(",", *table.key).alias("row_key"),
            explode(split(REASONS, ",")).alias("rule"),
        )
    )


def _count_rows(
    candidates: Mapping[Table, DataFrame], violations: DataFrame
) -> DataFrame:
    row_counts = union_all(
        rows.agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, rows in candidates.items()
    )
    invalid_counts = violations.groupBy("table_name").agg(
        count_distinct("row_key").alias("bad_rows")
    )
    return row_counts.join(invalid_counts, "table_name", "left").fillna(0, "bad_rows")
