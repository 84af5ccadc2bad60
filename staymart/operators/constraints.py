"""Validate declared table constraints. Parquet does not enforce them, so the checks run as queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from staymart.functions.folding import match_key
from staymart.operators.joins import lookup_join
from staymart.schema import REASONS, Field, Table


class IntegrityError(Exception):
    """Raised when a load is not published because it would lose, duplicate or orphan rows."""


def join_violation_reasons(violations: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of a row's violations, or '' if it is valid. Null conditions count as valid."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )


def column_violations(table: Table) -> dict[str, Column]:
    """Return a named violation condition for each of the table's not-null and length constraints."""
    violations = {}
    for field in table.fields:
        if field.required:
            violations[f"{field.name}:required"] = isnull(field.name)
        if field.length is not None:
            violations[f"{field.name}:length"] = length(field.name) > field.length
    return violations


def orphan_violation_name(column: str) -> str:
    return f"{column}:no_parent"


def mark_orphans(
    rows: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Look up foreign keys in the given ``parents``. Return the joined rows and an orphan condition per column."""
    joined, orphan_checks = rows, {}
    for field in table.fields:
        if field.parent not in parents:
            continue
        found_col = f"_{field.name}_found"
        parent_keys = parents[field.parent].select(
            _comparison_key(field, field.parent.id).alias("_parent")
        )
        if field.type == "string":
            parent_keys = parent_keys.distinct()
        join_keys = {"_parent": _comparison_key(field, field.name)}
        joined = lookup_join(
            joined,
            parent_keys.withColumn(found_col, lit(True)),
            join_keys,
            key_source=rows,
        )
        orphan_checks[field.name] = isnotnull(field.name) & isnull(found_col)
    return joined, orphan_checks


def with_violation_reasons(
    rows: DataFrame,
    table: Table,
    parents: Mapping[Table, DataFrame] | None = None,
    more_faults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a ``reasons`` column listing each row's not-null, length, foreign key and ``more_faults`` violations."""
    joined, orphan_checks = mark_orphans(rows, table, parents or {})
    violations = column_violations(table) | {
        orphan_violation_name(column): is_orphan
        for column, is_orphan in orphan_checks.items()
    }
    return joined.select(
        *rows.columns,
        join_violation_reasons(violations | dict(more_faults or {})).alias(REASONS),
    )


def find_orphans(
    rows: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return ``column_name, row_id, missing_value`` for each non-null foreign key that has no parent row."""
    joined, orphan_checks = mark_orphans(rows, table, parents)
    missing_values = [
        when(is_orphan, col(column).cast("string")).alias(column)
        for column, is_orphan in orphan_checks.items()
    ]
    return (
        joined.filter(reduce(or_, orphan_checks.values()))
        .select(col(table.id).alias("row_id"), *missing_values)
        .unpivot("row_id", list(orphan_checks), "column_name", "missing_value")
        .filter(isnotnull("missing_value"))
        .select("column_name", "row_id", "missing_value")
    )


def find_key_violations(
    rows: DataFrame, table: Table, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``first_id, row_count, has_null`` for each key value that is duplicated or contains a null.

    ``first_id`` is the minimum of the table's first column among the rows with that key.
    """
    comparison_keys = {
        f"_{column}": _comparison_key(table[column], column) for column in key_cols
    }
    return (
        rows.withColumns(comparison_keys)
        .groupBy(*comparison_keys)
        .agg(F.min(table.columns[0]).alias("first_id"), count("*").alias("row_count"))
        .select(
            "first_id",
            "row_count",
            reduce(or_, map(isnull, comparison_keys)).alias("has_null"),
        )
        .filter((col("row_count") > 1) | col("has_null"))
    )


def _comparison_key(field: Field, column: str) -> Column:
    return match_key(column) if field.type == "string" else col(column)
