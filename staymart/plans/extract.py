"""Extract stage: load booking and country CSV files into typed tables, recording the outcome of every line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from staymart.concurrency import run_concurrently
from staymart.functions.folding import match_key
from staymart.model import BOOKING_FIELDS, COUNTRY, STAGING
from staymart.operators.grouping import union_all
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import get_max_key
from staymart.operators.sizes import coalesce_if_tiny
from staymart.plans.publish import check_no_dependent_tables
from staymart.schema import Field, Table
from staymart.sources.csv import (
    HEADER,
    MALFORMED,
    UNFIT,
    CsvLayout,
    number_lines,
    parse_lines,
    read_lines,
    pin_file_splits,
)
from staymart.sources.scratch import materialise, scratch_scope
from staymart.sources.warehouse import Draft, Snapshot

DUPLICATE = "duplicate"
LOADED = "loaded"


@dataclass(frozen=True)
class LookupLayout:
    """Country file layout: ``fields`` in file order and their target ``columns``. Unmapped fields are discarded."""

    csv: CsvLayout = CsvLayout()
    fields: Sequence[str] = ("country", "alpha2", "alpha3", "numeric")
    columns: Mapping[str, str] = field(
        default_factory=lambda: {"alpha3": "country_id", "country": "country_name"}
    )

    def __post_init__(self) -> None:
        target_cols = sorted(
            self.columns[name] for name in self.fields if name in self.columns
        )
        if len(target_cols) != len(self.columns) or target_cols not in (
            [COUNTRY.id],
            sorted(COUNTRY.columns),
        ):
            raise ValueError(
                "One field must fill country_id, and one other may fill country_name."
            )


@dataclass(frozen=True)
class ExportLayout:
    """File layout of a booking system's exports. ``status_date_format`` is a Spark datetime pattern."""

    bookings: CsvLayout = CsvLayout()
    countries: LookupLayout = field(default_factory=LookupLayout)
    status_date_format: str | None = None


def rejected_lines_table(table: Table) -> Table:
    """Return the companion table for lines that could not be loaded into ``table``."""
    fields = (Field(name, "string") for name in ("line", "reason", "unfit_field"))
    return Table(
        f"{table.name}_rejected_lines",
        (Field("file_name", "string"), Field("line_no", "bigint"), *fields),
    )


def file_headers_table(table: Table) -> Table:
    """Return the companion table that holds the header of every file loaded into ``table``."""
    return Table(
        f"{table.name}_file_headers",
        (Field("file_name", "string"), Field("line", "string")),
    )


def extract(
    draft: Draft,
    bookings_path: str,
    countries_path: str,
    layout: ExportLayout = ExportLayout(),
) -> None:
    """Overwrite the staging and country tables with the contents of the files."""
    spark = draft.warehouse.spark
    with pin_file_splits(spark):
        run_concurrently(
            spark,
            lambda: load_bookings(
                draft, read_lines(spark.read, bookings_path), layout=layout.bookings
            ),
            lambda: load_countries(
                draft, read_lines(spark.read, countries_path), layout=layout.countries
            ),
        )


def load_bookings(
    draft: Draft,
    lines: DataFrame,
    offset: int | None = None,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Overwrite staging with the booking lines, or append if ``offset`` (the current maximum ``src_row``) is given."""
    with scratch_scope(lines.sparkSession), pin_file_splits(lines.sparkSession):
        numbered = number_lines(lines).withColumn(
            "src_row", col("src_row") + (offset or 0)
        )
        _write_lines(
            draft,
            STAGING,
            parse_lines(numbered, BOOKING_FIELDS, layout),
            append=offset is not None,
        )


def get_max_src_row(snapshot: Snapshot) -> int:
    return get_max_key(snapshot.read_or_empty(STAGING).select("src_row"))


def load_countries(
    draft: Draft,
    lines: DataFrame,
    into: Table = COUNTRY,
    layout: LookupLayout = LookupLayout(),
) -> None:
    """Load a country list keyed by three-letter code, keeping the first line for each code."""
    check_no_dependent_tables(draft, [into])
    mapped_fields = {name: COUNTRY[column] for name, column in layout.columns.items()}
    fields = [
        mapped_fields.get(name, Field(f"discarded_{i}", "string"))
        for i, name in enumerate(layout.fields)
    ]
    reason = col("reason")
    has_invalid_code = reason.isNull() & ~length(COUNTRY.id).eqNullSafe(
        COUNTRY[COUNTRY.id].length
    )
    with pin_file_splits(lines.sparkSession):
        parsed = materialise(
            parse_lines(number_lines(lines), fields, layout.csv)
            .withColumn(
                "unfit_field",
                coalesce("unfit_field", when(has_invalid_code, COUNTRY.id)),
            )
            .withColumn("reason", coalesce(reason, when(has_invalid_code, UNFIT)))
            .withColumn("code_key", when(reason.isNull(), match_key(COUNTRY.id))),
            "country-lines",
        )
    first_lines = (
        coalesce_if_tiny(parsed)
        .groupBy("code_key")
        .agg(F.min("src_row").alias("first_row"))
    )
    is_duplicate = col("src_row") > col("first_row")
    column_to_field = {column: name for name, column in layout.columns.items()}
    countries = lookup_join(parsed, first_lines, ["code_key"]).replace(
        column_to_field, subset="unfit_field"
    )
    _write_lines(
        draft,
        into,
        countries.withColumn("reason", coalesce(reason, when(is_duplicate, DUPLICATE))),
    )


def _write_lines(
    draft: Draft, table: Table, parsed: DataFrame, append: bool = False
) -> None:
    reason = col("reason")
    rows = table.conform(parsed, "line_no", "line", "reason", "unfit_field")
    draft.write_split(
        rows.withColumn("line", when(reason.isNotNull(), col("line"))),
        when(reason.isNull(), LOADED)
        .when(reason == HEADER, HEADER)
        .otherwise("rejected"),
        {
            LOADED: [table],
            HEADER: [file_headers_table(table)],
            "rejected": [rejected_lines_table(table)],
        },
        append,
    )


def count_lines_by_outcome(snapshot: Snapshot) -> DataFrame:
    """Count the ``malformed``, ``unfit``, ``duplicate`` and ``loaded`` data lines per source and file."""

    def read_outcomes(source: str, table: Table) -> DataFrame:
        outcome_dfs = (
            snapshot.read(table, lineage=True).select(
                "file_name", lit(LOADED).alias("reason")
            ),
            snapshot.read(file_headers_table(table)).select(
                "file_name", lit(HEADER).alias("reason")
            ),
            snapshot.read(rejected_lines_table(table)).select("file_name", "reason"),
        )
        return union_all(outcome_dfs).withColumn("source", lit(source))

    reason = col("reason")
    return (
        read_outcomes("bookings", STAGING)
        .unionByName(read_outcomes("countries", COUNTRY))
        .groupBy("source", "file_name")
        .agg(
            count_if(reason != HEADER).alias("data_lines"),
            *(
                count_if(reason == outcome).alias(outcome)
                for outcome in (MALFORMED, UNFIT, DUPLICATE, LOADED)
            ),
        )
    )
