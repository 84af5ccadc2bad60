"""Read input tables from a data folder using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart import model
from staymart.schema import Field, Table
from staymart.sources.files import Folder
from staymart.sources.warehouse import Warehouse

BOOKING_LINES = Table(
    "booking_csv_lines",
    (
        Field("line_id", "bigint"),
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("line", "string"),
    ),
)
COUNTRY_LINES = Table(
    "country_csv_lines", (Field("line_no", "bigint"), Field("line", "string"))
)

# Dataset names of previously loaded warehouse tables in a data folder, parent tables first.
STORED_NAMES = {
    model.COUNTRY: "countries",
    model.HOTEL: "stored_hotels",
    model.MARKET_SEGMENT: "stored_segments",
    model.MEAL: "stored_meals",
    model.ROOM_TYPE: "stored_room_types",
    model.CUSTOMER: "stored_customers",
    model.RESERVATION: "stored_reservations",
}

# Optional dimension tables that may be missing from a data folder.
OPTIONAL_STORED_NAMES = {
    model.DISTRIBUTION_CHANNEL: "stored_channels",
    model.CUSTOMER_TYPE: "stored_customer_types",
    model.AGENT: "stored_agents",
    model.COMPANY: "stored_companies",
}


def get_input_name(table: Table) -> str:
    return (STORED_NAMES | OPTIONAL_STORED_NAMES).get(table, table.name)


class Inputs:
    """Reader for the tables in a data folder: ``Inputs(spark, folder)[model.STAGING]``.

    The folder either contains one ``<name>.parquet`` per table or is a warehouse, read at its latest version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._published = Warehouse(spark, folder).snapshot()

    def __getitem__(self, table: Table) -> DataFrame:
        if self._published.version:
            return self._published.read(table)
        return self.spark.read.schema(table.ddl()).parquet(self.path(table))

    def path(self, table: Table) -> str:
        return f"{self.folder}/{get_input_name(table)}.parquet"

    def stored(self) -> dict[Table, DataFrame]:
        """Return the required warehouse tables from previous loads, parent tables first."""
        return {table: self[table] for table in STORED_NAMES}

    def stored_if_present(self) -> dict[Table, DataFrame]:
        """Return the optional dimension tables that exist in the folder."""
        file_names = Folder(self.spark, self.folder).names()
        return {
            table: self[table]
            for table, name in OPTIONAL_STORED_NAMES.items()
            if self._published.has(table) or f"{name}.parquet" in file_names
        }


def read_inputs(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    inputs = Inputs(spark, folder)
    return [inputs[table] for table in tables]
