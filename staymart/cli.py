"""Command-line interface. See ``python -m staymart --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staymart.catalog import FEED_JOBS, QUERIES
from staymart.model import COUNTRY, CUSTOMER, RESERVATION_ROOM
from staymart.plans import build, views
from staymart.plans.extract import ExportLayout, LookupLayout
from staymart.session import create_session
from staymart.sources.csv import CsvLayout
from staymart.sources.warehouse import Warehouse
from staymart.streaming.landing import ingest_csv_files
from staymart.streaming.replay import catch_up, read_feed
from staymart.updates import compaction, increments

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if (
        options.command == "run"
        and options.warehouse
        and not _writes_tables(options.query)
    ):
        parser.error(f"{options.query} writes no tables, so it takes no --warehouse")
    result = options.action(create_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a validated warehouse from CSV exports, replacing the previous one."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = build.build_from_files(
        warehouse, options.bookings, options.countries, _build_export_layout(options)
    )
    return tables.read(build.LOAD_AUDIT).orderBy("table_name")


def _add(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load a batch of CSV exports into a warehouse. Reruns are idempotent and resume a failed load."""
    warehouse = Warehouse(spark, options.warehouse)
    return increments.load_files(
        warehouse, options.bookings, options.batch, _build_export_layout(options)
    ).orderBy("table_name")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the fact table by arrival year and list the paths that no retained version references."""
    warehouse = Warehouse(spark, options.warehouse)
    compaction.compact_fact(warehouse)
    compaction.purge_deleted_rows(warehouse, CUSTOMER, RESERVATION_ROOM)
    for path in warehouse.expire(options.keep):
        print(path)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append booking files that have landed in a directory since the last run to the staging table."""
    catch_up(
        spark,
        ingest_csv_files(
            options.bookings,
            Warehouse(spark, options.warehouse),
            _build_export_layout(options).bookings,
        ),
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a streaming job's target table with the new change messages in a directory."""
    catch_up(
        spark,
        FEED_JOBS[options.job](
            read_feed(spark, options.feed), Warehouse(spark, options.warehouse)
        ),
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a registered query against a data directory or a warehouse."""
    query_kwargs = {"location": options.warehouse} if options.warehouse else {}
    return QUERIES[options.query](spark, options.data, **query_kwargs)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    views.register_views(Warehouse(spark, options.warehouse).snapshot())
    return spark.sql(options.statement)


def _build_export_layout(options: argparse.Namespace) -> ExportLayout:
    csv_layout = CsvLayout(options.separator, options.quote, options.skip_rows)
    country_layout = LookupLayout(csv_layout)
    if options.country_fields:
        fields = options.country_fields.split(",")
        country_layout = LookupLayout(
            csv_layout,
            fields,
            {name: name for name in fields if name in COUNTRY.columns},
        )
    return ExportLayout(csv_layout, country_layout, options.status_date_format)


def _writes_tables(query_name: str) -> bool:
    return "location" in inspect.signature(QUERIES[query_name]).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staymart", description="Build, update and query a hotel booking warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.set_defaults(output=None, country_fields=None, status_date_format=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each is for.")

    def add_command(
        name: str, action: Callable[..., DataFrame | None], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    build_cmd = add_command("build", _build, "bookings", "countries", "warehouse")
    build_cmd.add_argument(
        "--country-fields",
        metavar="A,B",
        help="the list's fields, among them country_id",
    )
    increment_cmd = add_command("add", _add, "bookings", "warehouse")
    increment_cmd.add_argument(
        "--batch", help="a name, which is refused from then on for any other content"
    )
    for load_cmd in (build_cmd, increment_cmd):
        load_cmd.add_argument(
            "--status-date-format", metavar="PATTERN", help="such as 'dd/MM/yyyy HH:mm'"
        )
    for csv_cmd in (
        build_cmd,
        increment_cmd,
        add_command("ingest", _ingest, "bookings", "warehouse"),
    ):
        csv_cmd.add_argument("--separator", default=CsvLayout.separator)
        csv_cmd.add_argument("--quote", default=CsvLayout.quote)
        csv_cmd.add_argument(
            "--skip-rows", type=int, default=CsvLayout.skipped_rows, metavar="N"
        )
    add_command("compact", _compact, "warehouse").add_argument(
        "--keep", type=int, default=2, help="versions to keep"
    )
    add_command("follow", _follow, "feed", "warehouse").add_argument(
        "job", choices=FEED_JOBS
    )
    run_cmd = add_command("run", _run, "data")
    run_cmd.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those that 'list' shows"
    )
    run_cmd.add_argument(
        "--warehouse",
        metavar="PATH",
        help="where a query that writes tables keeps them",
    )
    sql_cmd = add_command("sql", _sql, "warehouse")
    sql_cmd.add_argument("statement")
    for query_cmd in (run_cmd, sql_cmd):
        query_cmd.add_argument(
            "--output",
            metavar="PATH",
            help="store the whole result here, instead of showing it",
        )
    return parser
