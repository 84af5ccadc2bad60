"""Aggregation and deduplication helpers. All pre-aggregate before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, inline, lit, min_by, struct
from pyspark.sql.types import ArrayType, StructType

from staymart.functions.folding import match_key


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_placeholders(
    rows: DataFrame, groups: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Append a placeholder row per group, null in all other columns, so that empty groups appear in aggregates."""
    placeholders = from_json(
        lit(json.dumps(groups)),
        ArrayType(StructType([rows.schema[name] for name in groups[0]])),
    )
    return rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).select(inline(placeholders)),
        allowMissingColumns=True,
    )


def survivor(columns: Sequence[str], score: Column, tiebreaker: str) -> Column:
    """Aggregate to the ``columns`` of the top-scoring row. Null scores rank last; the lowest tiebreaker wins ties."""
    return min_by(struct(*columns), struct(score.isNull(), -score, tiebreaker))


def pick_survivors(
    rows: DataFrame,
    keys: Mapping[str, Column],
    score: Column,
    tiebreaker: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Deduplicate to one row per key, chosen by :func:`survivor`, and include the keys and ``extra_aggs``."""
    best_row = survivor(rows.columns, score, tiebreaker).alias("_survivor")
    return (
        rows.groupBy(*alias_columns(keys))
        .agg(best_row, *extra_aggs)
        .select("*", "_survivor.*")
        .drop("_survivor")
    )


def distinct_first_spellings(
    rows: DataFrame,
    text_cols: Sequence[str],
    within: Sequence[str] = (),
    order_cols: Sequence[str] = ("src_row",),
) -> DataFrame:
    """Deduplicate ``text_cols`` ignoring case and accents, keeping the spelling of the first occurrence.

    Returns the ``within`` columns, a ``<column>_key`` per text column, the first row's ``order_cols`` and
    ``text_cols``, and ``row_count``. Exact spellings are aggregated first, so only distinct ones are normalised.
    """
    position_col, *tiebreakers = order_cols
    spellings = rows.groupBy(*within, *text_cols, *tiebreakers).agg(
        F.min(position_col).alias(position_col), count("*").alias("rows")
    )
    keys = {f"{column}_key": match_key(column) for column in text_cols}
    return (
        spellings.groupBy(*within, *alias_columns(keys))
        .agg(
            F.min(struct(*order_cols, *text_cols)).alias("first"),
            F.sum("rows").alias("row_count"),
        )
        .select(*within, *keys, "first.*", "row_count")
    )
