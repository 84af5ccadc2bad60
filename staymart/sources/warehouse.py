"""A warehouse of Parquet tables with atomic multi-table commits.

Every write goes to a new data folder that is not yet visible to readers. A commit then adds a small manifest listing
each table's folders, and readers use the latest manifest. Nothing is overwritten, so a failed job leaves the
warehouse unchanged. Only one writer at a time is supported.

To update a few rows of a large table, a job appends the new versions and records the locations of the old ones in a
companion tombstone table. Readers filter out the tombstoned rows.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from staymart.operators.joins import lookup_join
from staymart.operators.pruning import RowFilter, keep_all
from staymart.schema import REASONS, Field, Table
from staymart.sources.files import Folder
from staymart.sources.scratch import new_output_path, new_scratch_path

PUBLISHED = "published"

# A row's physical location: a hash of its file's parent folder and name, and its row index within that file.
ROW_LOCATION = {
    "_file": "xxhash64(substring_index(_metadata.file_path, '/', -2))",
    "_row": "_metadata.row_index",
}


class Warehouse:
    """The warehouse at ``location``, or a new one in the shared folder. The first commit creates it."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_output_path(spark, "warehouse")
        self._manifests = Folder(spark, f"{self.location}/manifests")
        self.made: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create a scratch warehouse for a dry run. It is deleted by the time the application exits."""
        return cls(spark, new_scratch_path(spark, "trial"))

    def versions(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._manifests.names()
            if name.endswith(".json")
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables as of ``version``, defaulting to the latest."""
        if version is None:
            version = max(self.versions(), default=0)
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
        return Snapshot(
            self, version, manifest.get("tables", {}), manifest.get("marks", {})
        )

    def begin(self, replace: bool = False) -> Draft:
        """Begin a transaction on the latest snapshot or, with ``replace``, an empty one that replaces all tables."""
        latest = self.snapshot()
        return Draft(
            self,
            latest.version,
            {} if replace else latest.folders,
            {} if replace else latest.marks,
        )

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        return self.snapshot().read(table, lineage)

    def add_manifest(
        self, version: int, folders: dict[str, list[str]], marks: dict[str, object]
    ) -> None:
        """Publish a version. Fails if another writer has published it first."""
        self._manifests.create_text(
            _manifest_name(version),
            json.dumps({"tables": folders, "marks": marks}, indent=1),
        )
        self.made.add(f"manifests/{_manifest_name(version)}")

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions, along with the files that only expired versions reference.

        Only files written by this instance are deleted. Expired paths from earlier runs are left in place and
        returned, manifests first, for the storage owner to delete.
        """
        if keep < 1:
            raise ValueError("The current version must be kept.")

        def get_referenced_folders(versions: list[int]) -> set[str]:
            return {
                folder
                for v in versions
                for folders in self.snapshot(v).folders.values()
                for folder in folders
            }

        versions = self.versions()
        root = Folder(self.spark, self.location)
        expired = [
            f"manifests/{_manifest_name(version)}" for version in versions[:-keep]
        ]
        expired += sorted(
            get_referenced_folders(versions[:-keep])
            - get_referenced_folders(versions[-keep:])
        )
        for name in filter(self.made.__contains__, expired):
            root.remove(name)
        return [f"{self.location}/{name}" for name in expired if name not in self.made]


class Snapshot:
    """A consistent view of all tables. ``marks`` records which loads have been applied."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        folders: dict[str, list[str]],
        marks: dict[str, object],
    ):
        self.warehouse = warehouse
        self.version = version
        self.folders = folders
        self.marks = marks

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read the table with its declared schema."""
        if not self.has(table):
            raise LookupError(
                f"There is no table {table.name} in {self.warehouse.location}."
            )
        return self.read_or_empty(table, lineage)

    def read_or_empty(self, table: Table, lineage: bool = False) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return self.read_folders(table, self.folders.get(table.name, []), lineage)

    def read_folders(
        self,
        table: Table,
        folders: Sequence[str],
        lineage: bool = False,
        placed: bool = False,
        sieve: RowFilter = keep_all,
    ) -> DataFrame:
        """Read the given folders of a table. With ``placed``, include the ``ROW_LOCATION`` columns.

        ``sieve`` filters the rows before the anti join against the tombstone table.
        """
        tombstones = tombstone_table(table.name)
        if not folders:
            return self._scan(
                [],
                (
                    f"{table.ddl(lineage)}, {tombstones.ddl()}"
                    if placed
                    else table.ddl(lineage)
                ),
            )
        df = self._scan(folders, table.ddl(lineage))
        if not (placed or self.has(tombstones)):
            return sieve(df)
        active_df = sieve(
            df.withColumns({name: F.expr(expr) for name, expr in ROW_LOCATION.items()})
        )
        if self.has(tombstones):
            active_df = lookup_join(
                active_df, self.read(tombstones), list(ROW_LOCATION), "anti"
            )
        return active_df.select(*df.columns, *(ROW_LOCATION if placed else ()))

    def read_written(self, table: Table, skip_count: int = 0) -> DataFrame:
        """Read all rows after the table's first ``skip_count`` folders, including lineage and tombstoned rows."""
        return self._scan(
            self.folders.get(table.name, [])[skip_count:], table.ddl(lineage=True)
        )

    def read_built(
        self, table: Table, placed: bool = False, sieve: RowFilter = keep_all
    ) -> DataFrame:
        """Read the union of the table and its quarantine, with lineage. ``published`` is false for quarantined rows."""

        def read_with_status(source: Table) -> DataFrame:
            df = self.read_folders(
                source,
                self.folders.get(source.name, []),
                lineage=True,
                placed=placed,
                sieve=sieve,
            )
            return df.withColumn(PUBLISHED, lit(source == table))

        if not self.folders.get(table.quarantine.name):
            return read_with_status(table)
        return read_with_status(table).unionByName(
            read_with_status(table.quarantine).drop(REASONS)
        )

    def parents_of(self, table: Table) -> dict[Table, DataFrame]:
        """Read the parent tables referenced by the table's foreign keys, skipping any not in this snapshot."""
        parents = {field.parent for field in table.fields if field.parent is not None}
        return {parent: self.read(parent) for parent in parents if self.has(parent)}

    def _scan(self, folders: Sequence[str], schema_ddl: str) -> DataFrame:
        spark = self.warehouse.spark
        if not folders:
            return spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema_ddl}>>)) LIMIT 0"
            )
        return spark.read.schema(schema_ddl).parquet(
            *(f"{self.warehouse.location}/{name}" for name in folders)
        )


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which other readers see only after :meth:`commit`.

    As a context manager, it commits when the block exits without an exception.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        folders: dict[str, list[str]],
        marks: dict[str, object],
    ):
        super().__init__(warehouse, version, folders, marks)
        self._lock = threading.Lock()

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.commit()

    def write(self, table: Table, rows: DataFrame, append: bool = False) -> None:
        """Overwrite or append to the table."""
        folder = _new_folder(table.name)
        table.conform(rows).write.parquet(f"{self.warehouse.location}/{folder}")
        self._register({table.name: [folder]}, append)

    def write_split(
        self,
        rows: DataFrame,
        outcome: Column,
        routes: Mapping[str, Sequence[Table]],
        append: bool = False,
    ) -> None:
        """Route each row to the tables for its outcome in one pass. ``rows`` must have every target table's columns."""
        new_folders: dict[str, list[str]] = {
            table.name: [] for tables in routes.values() for table in tables
        }
        folder = _new_folder(next(iter(new_folders)))
        path = f"{self.warehouse.location}/{folder}"
        rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
        for partition in Folder(self.warehouse.spark, path).names():
            for table in routes.get(partition.removeprefix("outcome="), ()):
                new_folders[table.name].append(f"{folder}/{partition}")
        self._register(new_folders, append)

    def write_checked(
        self, table: Table, rows: DataFrame, quarantine: bool, append: bool = False
    ) -> None:
        """Write validated rows. Those with non-empty ``reasons`` are either quarantined or loaded and flagged."""
        outcome = when(col(REASONS) == "", "sound").otherwise("faulty")
        routes = {
            "sound": [table],
            "faulty": [table.quarantine] if quarantine else [table, table.flagged],
        }
        self.write_split(table.conform(rows, REASONS), outcome, routes, append)

    def write_divided(self, table: Table, rows: DataFrame, partition_by: str) -> None:
        """Overwrite the table, partitioned by ``partition_by``. That column is not stored in the data files."""
        folder = _new_folder(table.name)
        path = f"{self.warehouse.location}/{folder}"
        table.conform(rows, partition_by).write.partitionBy(partition_by).parquet(path)
        subdirs = (
            name
            for name in Folder(self.warehouse.spark, path).names()
            if name.startswith(f"{partition_by}=")
        )
        self._register(
            {table.name: [f"{folder}/{partition}" for partition in sorted(subdirs)]},
            append=False,
        )

    def retire(self, table: Table, placed: DataFrame) -> None:
        """Tombstone rows in the table and its quarantine and flagged tables. ``placed`` needs ``ROW_LOCATION``."""
        folder = _new_folder(tombstone_table(table.name).name)
        placed.select(*ROW_LOCATION).write.parquet(
            f"{self.warehouse.location}/{folder}"
        )
        names = (
            target.name
            for target in (table, table.quarantine, table.flagged)
            if self.folders.get(target.name)
        )
        self._register(
            {tombstone_table(name).name: [folder] for name in names}, append=True
        )

    def drop(self, *tables: Table) -> None:
        """Drop tables and their quarantine and flagged tables from the next version. Data files are not deleted."""
        with self._lock:
            for table in tables:
                for target in (table, table.quarantine, table.flagged):
                    self.folders.pop(target.name, None)
                    self.folders.pop(tombstone_table(target.name).name, None)

    def commit(self) -> None:
        """Atomically publish all pending writes."""
        with self._lock:
            self.warehouse.add_manifest(self.version + 1, self.folders, self.marks)
            self.version += 1

    def _register(self, new_folders: dict[str, list[str]], append: bool) -> None:
        with self._lock:
            for name, folders in new_folders.items():
                self.folders[name] = (
                    self.folders.get(name, []) if append else []
                ) + folders
                self.warehouse.made.update(folders)
                if not append:
                    self.folders.pop(tombstone_table(name).name, None)


def tombstone_table(table_name: str) -> Table:
    return Table(
        f"{table_name}_retired", tuple(Field(name, "bigint") for name in ROW_LOCATION)
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _new_folder(table_name: str) -> str:
    return f"tables/{table_name}/{uuid.uuid4().hex}"
