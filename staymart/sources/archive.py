"""Restore CSV files from archive tables that store one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from staymart.sources.inputs import BOOKING_LINES, COUNTRY_LINES, Inputs
from staymart.sources.scratch import new_scratch_path

COUNTRY_FILE_NAME = "countries.csv"


def restore_files(lines: DataFrame, path: str) -> None:
    """Write rows of ``file_name, line_no, line_id, line`` as text files that start with exactly one header.

    Each file becomes a folder of ordered part files, so large files can be written in parallel.
    """
    is_header = col("line_no") == 1
    header = coalesce(F.min(when(is_header, col("line"))), lit(""))
    headers_df = lines.groupBy("file_name").agg(header.alias("line"))
    sort_columns = ["file_name", "line_no", "line_id"]
    (
        lines.filter(~is_header)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(path)
    )


def restore_booking_files(inputs: Inputs) -> str:
    """Restore the archived booking exports and return the output folder."""
    path = new_scratch_path(inputs.spark, "booking-files")
    restore_files(inputs[BOOKING_LINES], path)
    return path


def restore_country_file(inputs: Inputs) -> str:
    """Restore the archived country list and return the output folder."""
    path = new_scratch_path(inputs.spark, "country-file")
    lines = inputs[COUNTRY_LINES].withColumns(
        {"file_name": lit(COUNTRY_FILE_NAME), "line_id": col("line_no")}
    )
    restore_files(lines, path)
    return path
