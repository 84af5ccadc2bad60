"""Table size estimation for choosing an execution plan. The choice never affects results."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.staymart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Spark's memory overhead per row of a broadcast table, and per value excluding variable-length data.
_ROW_BYTES, _VALUE_BYTES = 24, 8

_TINY_TABLE_BYTES = 128 * 1024

# Spark's default minimum input per scan task, and the minimum input that justifies a task when repartitioning.
_MIN_SCAN_BYTES = 4 * 1024 * 1024
_MIN_REPARTITION_BYTES = 1024 * 1024


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the total size of the table's source files or Spark's result size estimate, whichever is larger.

    Spark's estimate assumes a fixed string length, so on its own it badly underestimates wide columns.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    source_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return max(source_bytes, int(plan.stats().sizeInBytes()))


def measure_memory_bytes(table: DataFrame) -> int:
    """Scan the table to measure its uncompressed in-memory size."""
    size_exprs = (
        _value_size_sql(_quote_identifier(field.name), field.dataType)
        for field in table.schema
    )
    row_size_sql = " + ".join([f"{_ROW_BYTES}L", *size_exprs])
    return (
        coalesce_if_tiny(table)
        .selectExpr(f"zeroifnull(sum({row_size_sql}))")
        .collect()[0][0]
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the in-memory size is within the broadcast limit, scanning only if metadata is inconclusive."""
    limit = get_broadcast_limit(table)
    estimate = estimate_size_bytes(table)
    if estimate > limit:
        return False
    return (
        estimate <= _TINY_TABLE_BYTES and _max_bytes_from_footers(table) <= limit
    ) or measure_memory_bytes(table) <= limit


def is_estimated_small(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= get_broadcast_limit(table)


def is_costly_to_measure(table: DataFrame) -> bool:
    """Return whether :func:`fits_broadcast` would have to run a non-trivial aggregate, join or window."""
    if not _TINY_TABLE_BYTES < estimate_size_bytes(table) <= get_broadcast_limit(table):
        return False
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    return (
        re.search(r"^[ :+-]*(Aggregate|Join|Window) ", plan, re.MULTILINE) is not None
    )


def is_tiny(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= _TINY_TABLE_BYTES


def coalesce_if_tiny(table: DataFrame) -> DataFrame:
    """Coalesce a tiny table to one partition so its aggregations avoid a shuffle. Larger tables are unchanged."""
    return table.coalesce(1) if is_tiny(table) else table


def repartition_if_small(table: DataFrame, unique_col: str) -> DataFrame:
    """Repartition by ``unique_col`` if the table's scan would use fewer than half the cores.

    Use this before a step that costs far more per row than the shuffle, such as loading a daily batch.
    """
    size = estimate_size_bytes(table)
    cores = table.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size // _MIN_REPARTITION_BYTES)
    return (
        table.repartition(tasks, unique_col)
        if tasks > 1 and size / _MIN_SCAN_BYTES < cores / 2
        else table
    )


def get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _max_bytes_from_footers(table: DataFrame) -> float:
    """Return a size upper bound from Parquet footers, assuming each row is as large as its uncompressed row group."""
    spark = table.sparkSession
    files = table.inputFiles()
    if not files or not all(file.endswith(".parquet") for file in files):
        return math.inf
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    conf = spark._jsc.hadoopConfiguration()
    file_blocks = (
        reader_cls.readFooter(conf, path_cls(spark._jvm.java.net.URI(file))).getBlocks()
        for file in files
    )
    row_groups = (blocks.get(i) for blocks in file_blocks for i in range(blocks.size()))
    return sum(
        group.getRowCount() * (_ROW_BYTES + group.getTotalByteSize())
        for group in row_groups
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _value_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression for the in-memory size of one value, in bytes."""

    def array_size_sql(array_expr: str, element_type: DataType) -> str:
        return f"aggregate({array_expr}, 0L, (total, element) -> total + {_value_size_sql('element', element_type)})"

    if isinstance(dtype, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(dtype, StructType):
        size_sql = " + ".join(
            _value_size_sql(f"{expr}.{_quote_identifier(field.name)}", field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        size_sql = array_size_sql(expr, dtype.elementType)
    elif isinstance(dtype, MapType):
        size_sql = f"{array_size_sql(f'map_keys({expr})', dtype.keyType)} + {array_size_sql(f'map_values({expr})', dtype.valueType)}"
    else:
        return str(_VALUE_BYTES)
    return f"{_VALUE_BYTES} + zeroifnull({size_sql})"
