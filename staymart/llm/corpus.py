"""Definitions of documents, words and whitespace shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from staymart.operators.joins import lookup_join
from staymart.operators.sizes import repartition_if_small
from staymart.sources.scratch import materialise

# Words are separated by spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns, and nothing else.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, repartitioning small inputs to use all cores."""
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return repartition_if_small(texts, "doc_id")


def temp_column_names(rows: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``rows``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in rows.columns):
        prefix += "_"
    return [prefix + name for name in base_names]


def exclude_ids(rows: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``excluded_ids``, which must have only the id column. Rows with a null id are kept."""
    (id_col,), (join_key,) = excluded_ids.columns, temp_column_names(rows, "id")
    return lookup_join(
        rows,
        materialise(excluded_ids.toDF(join_key), "unwanted"),
        {join_key: col(id_col)},
        "anti",
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return transform(array(value), lambda x: func(x))[0]
