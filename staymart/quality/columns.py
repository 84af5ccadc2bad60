"""Single-scan column profiles for any table. String comparisons are case- and accent-insensitive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from staymart.functions.folding import match_key
from staymart.functions.text import is_blank
from staymart.operators.grouping import (
    distinct_first_spellings,
    sum_columns,
    with_placeholders,
)

# Approximate maximum number of value pairs per task, and the minimum that justifies a task's overhead.
TASK_PAIRS = 3_000_000
_MIN_PAIRS_PER_TASK = 200_000


def distinct_values(
    rows: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Count each distinct ``value`` per text column, including nulls and sentinels, using its first-seen spelling."""
    values = rows.unpivot(position_col, list(columns), "column_name", "value")
    return distinct_first_spellings(
        values, ["value"], ["column_name"], [position_col]
    ).select("column_name", "value", "row_count")


def profile_text(rows: DataFrame, columns: Sequence[str], sentinel: str) -> DataFrame:
    """Return the null, distinct, blank and ``sentinel`` counts and the maximum length of each text column."""
    value_counts = _count_values(rows, columns).withColumn("key", match_key("value"))
    return value_counts.groupBy("column_name").agg(
        _sum_counts_where(isnull("value")).alias("null_count"),
        count_distinct("key").alias("distinct_count"),
        _sum_counts_where(is_blank("value")).alias("blank_count"),
        _sum_counts_where(col("key") == sentinel.lower()).alias("undefined_count"),
        F.max(length("value")).alias("max_length"),
    )


def profile_numbers(
    rows: DataFrame, columns: Sequence[str], common_type: str
) -> DataFrame:
    """Return the null count, distinct count and range of each numeric column. All values must fit in ``common_type``."""
    numeric_values = rows.selectExpr(
        *(f"CAST(`{column}` AS {common_type}) AS `{column}`" for column in columns)
    )
    return (
        _count_values(numeric_values, columns)
        .groupBy("column_name")
        .agg(
            _sum_counts_where(isnull("value")).alias("null_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def profile_functional_dependencies(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the functional dependency for each ordered pair of text columns, over rows where both are non-null.

    ``violating_values`` counts determinant values with multiple dependent values. ``violating_rows`` is the minimum
    number of rows to remove for the dependency to hold. Both directions of a pair share one count of value combinations.

    Nearly every combination may be distinct, so the partition count scales with the input to bound partition size.
    Each partition is pre-aggregated before the next shuffle, so frequent values do not cause skew.
    """
    pairs = list(combinations(columns, 2))
    total_pairs = rows.count() * len(pairs)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, total_pairs // _MIN_PAIRS_PER_TASK),
        math.ceil(total_pairs / TASK_PAIRS),
    )

    def hash_partition(df: DataFrame, *cols: Column | str) -> DataFrame:
        return df.withColumn(
            "_part", pmod(F.hash(*cols), lit(num_partitions))
        ).repartitionById(num_partitions, "_part")

    partitioned = hash_partition(rows.select(*columns), *columns, spark_partition_id())
    keys = partitioned.select(
        "_part", *(match_key(column).alias(column) for column in columns)
    )
    structs = ", ".join(
        f"struct({index} AS pair, `{a}` AS a, `{b}` AS b)"
        for index, (a, b) in enumerate(pairs)
    )
    partial_counts = (
        keys.selectExpr("_part", f"inline(array({structs}))")
        .dropna()
        .groupBy("_part", "pair", "a", "b")
        .count()
    )
    partition_counts = (
        hash_partition(partial_counts, "pair", "a", "b")
        .groupBy("_part", "pair", "a", "b")
        .agg(*sum_columns("count"))
        .selectExpr(
            "_part",
            "stack(2, 2 * pair, a, 2 * pair + 1, b) AS (direction, value)",
            "count",
        )
        .groupBy("_part", "direction", "value")
        .agg(*sum_columns("count"), F.max("count").alias("commonest"))
    )
    violations_per_value = (
        partition_counts.repartition(num_partitions, "direction", "value")
        .groupBy("direction", "value")
        .agg((F.sum("count") - F.max("commonest")).alias("strays"))
    )
    determinants = lit([name for pair in pairs for name in pair])[col("direction")]
    dependents = lit([name for pair in pairs for name in reversed(pair)])[
        col("direction")
    ]
    labelled = violations_per_value.select(
        determinants.alias("determinant"), dependents.alias("dependent"), "strays"
    )
    return (
        with_placeholders(
            labelled,
            [{"determinant": a, "dependent": b} for a, b in permutations(columns, 2)],
        )
        .groupBy("determinant", "dependent")
        .agg(
            count("strays").alias("value_count"),
            count_if(col("strays") > 0).alias("violating_values"),
            zeroifnull(F.sum("strays")).alias("violating_rows"),
        )
    )


def measure_drift(
    baseline: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each text column's distribution drift from ``baseline`` to ``batch``. Null counts as a value.

    ``distance`` is the total variation distance between the two distributions, from 0 to 1, or null if either
    input is empty. ``new_values`` counts the values that do not occur in the baseline.
    """
    combined = baseline.select(*columns, lit(False).alias("is_new")).union(
        batch.select(*columns, lit(True))
    )
    baseline_rows = col("baseline_rows")
    batch_rows = col("batch_rows")
    abs_diff = F.abs(
        try_divide(baseline_rows, lit(baseline.count()))
        - try_divide(batch_rows, lit(batch.count()))
    )
    return (
        combined.unpivot("is_new", list(columns), "column_name", "value")
        .groupBy("column_name", match_key("value"))
        .agg(
            count_if(~col("is_new")).alias("baseline_rows"),
            count_if("is_new").alias("batch_rows"),
        )
        .groupBy("column_name")
        .agg(
            count_if(baseline_rows == 0).alias("new_values"),
            F.sum(when(baseline_rows == 0, batch_rows).otherwise(0)).alias(
                "new_value_rows"
            ),
            (F.sum(abs_diff) / 2).alias("distance"),
        )
    )


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = (
        rows.select(posexplode(array(*columns)).alias("at", "value"))
        .groupBy("at", "value")
        .count()
        .select(get(lit(list(columns)), "at").alias("column_name"), "value", "count")
    )
    return with_placeholders(counts, [{"column_name": column} for column in columns])


def _sum_counts_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))
