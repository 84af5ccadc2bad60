"""Table definitions. A single definition drives how a table is read, written and validated."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

REASONS = "reasons"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``length`` is the maximum length in characters, ``default`` is used when an insert omits the column,
    and ``parent`` is the table a foreign key references: every non-null value must exist in its primary key.
    """

    name: str
    type: str
    required: bool = False
    length: int | None = None
    default: object = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``lineage`` columns are stored with the declared ones to trace a row to its source."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    lineage: tuple[Field, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields + self.lineage}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column

    @property
    def quarantine(self) -> Table:
        """The companion table of rejected rows and their rejection reasons."""
        return self._companion("quarantine")

    @property
    def flagged(self) -> Table:
        """The companion table of rows that failed validation but were still loaded, with the failure reasons."""
        return self._companion("flagged")

    def with_lineage(self, *fields: Field) -> Table:
        """Return a copy of this table definition with additional lineage columns."""
        return replace(self, lineage=self.lineage + fields)

    def ddl(self, lineage: bool = False) -> str:
        fields = self.fields + self.lineage if lineage else self.fields
        return ", ".join(f"`{field.name}` {field.type}" for field in fields)

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast ``rows`` to the table schema. As in an INSERT, missing columns get defaults and nulls stay null."""
        input_types = dict(rows.dtypes)

        def conform_column(field: Field):
            if input_types.get(field.name) == field.type:
                return field.name
            source = (
                col(field.name) if field.name in input_types else lit(field.default)
            )
            return source.cast(field.type).alias(field.name)

        return rows.select(
            *map(conform_column, self.fields + self.lineage), *extra_columns
        )

    def _companion(self, suffix: str) -> Table:
        return Table(
            f"{self.name}_{suffix}",
            (*self.fields, Field(REASONS, "string")),
            lineage=self.lineage,
        )
