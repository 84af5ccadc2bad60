"""A strict CSV reader that accounts for every line.

Spark's built-in CSV source skips blank lines, repairs bad quoting, reads empty strings as null, and lets a stray
U+FFFF merge one row into the next. To report the outcome of every line, this module parses raw text with regexes.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    element_at,
    expr,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from staymart.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from staymart.operators.codegen import codegen_break
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import add_running_total
from staymart.operators.sizes import coalesce_if_tiny
from staymart.schema import Field
from staymart.session import settings_unless_set
from staymart.sources.scratch import materialise

HEADER = "header"
MALFORMED = "malformed"
UNFIT = "unfit"

_NULL_MARKERS = (r"\N", "NULL")

# Number of fields whose casts fit in a single codegen method.
_FIELDS_PER_STEP = 12


@dataclass(frozen=True)
class CsvLayout:
    """CSV format options. The ``quote`` character may enclose a field and is escaped inside it by doubling."""

    separator: str = ","
    quote: str = '"'
    skipped_rows: int = 1

    def __post_init__(self) -> None:
        special_chars = {self.separator, self.quote} - {"\r", "\n"}
        if [len(char) for char in special_chars] != [1, 1] or self.skipped_rows < 0:
            raise ValueError(
                "Separator and quote must be two different characters, and skipped_rows not negative."
            )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from the file at ``path``, or all files under it, with each line's file path and split offset.

    A large file may be stored as a ``file_name=<name>`` folder of numbered part files, with the header in the first.
    """
    return (
        reader.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .selectExpr(
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split_start",
            "value AS line",
        )
    )


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps file splits stable even if executors are added or removed."""
    return settings_unless_set(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``file_name``, its ``line_no`` within that file and its ``src_row`` across the whole load.

    To avoid shuffling or copying lines, a first scan counts them per file split and the resulting offsets are joined
    to a second scan that loads them. Run both within :func:`pin_file_splits`. The load fails if the scans disagree.
    """
    indexed_df = lines.withColumn("ordinal", monotonically_increasing_id())
    splits_df = materialise(
        indexed_df.groupBy("part", "split_start")
        .agg(F.min("ordinal").alias("first_ordinal"), count("*").alias("line_count"))
        .withColumn("file", regexp_replace("part", r"(/file_name=[^/]*)/[^/]*\z", "$1"))
        .withColumn("file_name", _file_name("file"))
        .orderBy("file_name", "file", length("part"), "part", "split_start")
        .withColumn("place", monotonically_increasing_id()),
        "splits",
    )
    row_offset = col("through") - col("line_count")
    offsets_df = add_running_total(
        coalesce_if_tiny(splits_df), "through", "place", "line_count"
    ).select(
        "part",
        "split_start",
        "file_name",
        "first_ordinal",
        "line_count",
        row_offset.alias("before"),
        F.min(row_offset).over(Window.partitionBy("file")).alias("before_file"),
    )
    split_row = col("ordinal") - col("first_ordinal") + 1
    scan_error = raise_error(
        concat("part", lit(" changed, or was split anew, while it was being loaded."))
    )
    src_row = when(
        split_row.between(1, col("line_count")), col("before") + split_row
    ).otherwise(scan_error)
    numbered_df = lookup_join(
        indexed_df, offsets_df, ["part", "split_start"]
    ).withColumn("src_row", src_row)
    return numbered_df.selectExpr(
        "src_row", "file_name", "src_row - before_file AS line_no", "line"
    )


def parse_lines(
    lines: DataFrame, fields: Sequence[Field], layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Parse lines into one typed column per field, by position, and add a ``reason`` for each rejected line.

    The reason is ``header`` for a skipped line, ``malformed`` for invalid quoting or a wrong field count, and
    ``unfit`` for a value that fails its type or length check; ``unfit_field`` then names the first invalid field.
    Values are not trimmed, and empty strings are not treated as null.
    """
    tokens = col("texts")
    is_well_formed = (size(tokens) == len(fields) + 1) & (element_at(tokens, -1) == "")
    tokens_df = lines.withColumn("texts", _split("line", layout))
    df = codegen_break(
        tokens_df.withColumns(
            {"texts": when(is_well_formed, tokens), "unfit_field": lit(None)}
        )
    )
    for chunk in batched(enumerate(fields), _FIELDS_PER_STEP):
        invalid_cases = " ".join(
            _invalid_field_case_sql(field, i) for i, field in chunk
        )
        raw_df = df.selectExpr(
            "*", *(f"{_field_text_sql(i)} AS _text_{i}" for i, _ in chunk)
        )
        typed_df = raw_df.selectExpr(
            "*",
            *(f"{_field_value_sql(field, i)} AS `{field.name}`" for i, field in chunk),
        )
        validated_df = typed_df.withColumn(
            "unfit_field", expr(f"coalesce(unfit_field, CASE {invalid_cases} END)")
        )
        df = codegen_break(validated_df.drop(*(f"_text_{i}" for i, _ in chunk)))

    is_header = col("line_no") <= layout.skipped_rows
    has_invalid_field = isnotnull("unfit_field")
    reason = (
        when(is_header, HEADER)
        .when(tokens.isNull(), MALFORMED)
        .when(has_invalid_field, UNFIT)
    )
    return df.withColumn("reason", reason).drop("texts")


def _split(column: str, layout: CsvLayout) -> Column:
    """Split a line into unquoted fields followed by the unparsed remainder, which is '' unless quoting is invalid."""
    line = col(column)
    content = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    record = concat(content, lit(layout.separator))
    sep, quote = (
        char if char.isalnum() else f"\\{char}"
        for char in (layout.separator, layout.quote)
    )
    field_regex = rf"\G(?:{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}|([^{quote}{sep}]*+)){sep}"
    # Lines never contain a line feed, so it is safe to use as a temporary field delimiter.
    unquoted = replace(
        regexp_replace(record, field_regex, "$1$2\n"),
        lit(layout.quote * 2),
        lit(layout.quote),
    )
    # Fast path: if no quoted field contains a separator or a quote, just strip the quotes.
    simple_record_regex = (
        rf"\A(?:{quote}[^{quote}{sep}]*+{quote}{sep}|[^{quote}{sep}]*+{sep})*+\z"
    )
    is_simple = ~line.contains(layout.quote) | record.rlike(simple_record_regex)
    return when(is_simple, split(replace(record, lit(layout.quote)), sep)).otherwise(
        split(unquoted, "\n")
    )


def _file_name(uri_column: str) -> Column:
    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    name = unescape(substring_index(uri_column, "/", -1))
    partition_value = regexp_replace(
        name, r"\Afile_name=(__HIVE_DEFAULT_PARTITION__\z)?", ""
    )
    return when(name.startswith("file_name="), unescape(partition_value)).otherwise(
        name
    )


def _field_text_sql(index: int) -> str:
    """Build SQL that extracts the raw string at ``index``, converting null markers to null."""
    text = f"get(texts, {index})"
    markers = ", ".join(f"r'{marker}'" for marker in _NULL_MARKERS)
    return f"IF({text} IN ({markers}), NULL, {text})"


def _field_value_sql(field: Field, index: int) -> str:
    """Build SQL for the typed value of the field at ``index``, or null if it fails the type or length check."""
    text = f"_text_{index}"
    if field.type == "string":
        return (
            text
            if field.length is None
            else f"IF(length({text}) <= {field.length}, {text}, NULL)"
        )
    numeric_regex = (
        DECIMAL_PATTERN if field.type.startswith("decimal") else INTEGER_PATTERN
    )
    return (
        f"IF({text} RLIKE r'{numeric_regex}', try_cast({text} AS {field.type}), NULL)"
    )


def _invalid_field_case_sql(field: Field, index: int) -> str:
    return (
        f"WHEN `{field.name}` IS NULL AND _text_{index} IS NOT NULL THEN '{field.name}'"
    )
