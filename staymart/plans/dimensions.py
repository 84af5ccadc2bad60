"""Transform stage: build the nine dimensions derived from staging.

Surrogate keys are assigned in source booking order, so they are deterministic for a given input.
Every table is validated on write, and members that violate a constraint are flagged or quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from staymart.concurrency import run_concurrently
from staymart.model import CUSTOMER, HOTEL, ROOM_TYPE
from staymart.operators.constraints import with_violation_reasons
from staymart.operators.grouping import union_all
from staymart.operators.numbering import assign_surrogate_keys
from staymart.plans.customers import customer_columns, deduplicate_guests
from staymart.plans.keys import build_text_key_map
from staymart.plans.members import (
    ID_DIMENSIONS,
    VALIDATED_DIMENSIONS,
    TEXT_DIMENSIONS,
    build_id_members,
    build_room_members,
    extract_staged_values,
    build_text_members,
    rejected_values_table,
    find_rejected_values,
)
from staymart.schema import Table
from staymart.sources.scratch import materialise, scratch_scope
from staymart.sources.warehouse import Draft, Snapshot

DESCRIPTIVE_DIMENSIONS = (*TEXT_DIMENSIONS, *ID_DIMENSIONS, ROOM_TYPE)
DIMENSIONS = (*DESCRIPTIVE_DIMENSIONS, CUSTOMER)


def for_each_dimension(
    staging: DataFrame,
    tables: Collection[Table],
    descriptive_job: Callable[[Table, DataFrame], None],
    customer_job: Callable[[], None],
) -> None:
    """Run one job per dimension concurrently, except that room types run after hotels.

    The descriptive dimension jobs share a single scan of staging and receive the values extracted by it.
    """
    spark = staging.sparkSession
    descriptive_tables = [table for table in tables if table != CUSTOMER]

    def run_descriptive() -> None:
        values = extract_staged_values(staging, descriptive_tables)

        def run_sequentially(*chain: Table) -> None:
            for table in chain:
                if table in descriptive_tables:
                    descriptive_job(table, values)

        chains = [
            (HOTEL, ROOM_TYPE),
            *(
                (table,)
                for table in descriptive_tables
                if table not in (HOTEL, ROOM_TYPE)
            ),
        ]
        run_concurrently(
            spark, *(partial(run_sequentially, *chain) for chain in chains)
        )

    should_run = {
        run_descriptive: bool(descriptive_tables),
        customer_job: CUSTOMER in tables,
    }
    with scratch_scope(spark):
        run_concurrently(spark, *(job for job in should_run if should_run[job]))


@dataclass(frozen=True)
class DimensionBuilder:
    """Writes dimensions into a draft.

    With ``quarantine``, invalid members are excluded from their table instead of only being flagged.
    With ``commit_each``, every table is published as soon as it is complete, so that a restart can skip it.
    With ``first_seen``, customers also record their first booking, which :func:`list_members` reports.
    """

    draft: Draft
    quarantine: bool = False
    commit_each: bool = False
    first_seen: bool = False

    def build(self, staging: DataFrame, tables: Collection[Table] = DIMENSIONS) -> None:
        """Write the tables, scanning staging once for customers and once for all other dimensions.

        Room types require the hotel table, from this call or an earlier one. Customer countries are validated
        if the draft has a country table.
        """
        for_each_dimension(
            staging,
            tables,
            self._build_descriptive,
            partial(self._build_customers, staging),
        )

    def _build_descriptive(self, table: Table, values: DataFrame) -> None:
        # Write the rejected values report first, so a dimension is never committed without it.
        if table in VALIDATED_DIMENSIONS:
            self.draft.write(
                rejected_values_table(table), find_rejected_values(values, table)
            )
        self._write(table, self._numbered_members(values, table))

    def _build_customers(self, staging: DataFrame) -> None:
        guests = materialise(deduplicate_guests(staging, self.first_seen), "guests")
        self._write(
            CUSTOMER,
            assign_surrogate_keys(guests, CUSTOMER.id, ["src_row"]).withColumns(
                customer_columns()
            ),
        )

    def _numbered_members(self, values: DataFrame, table: Table) -> DataFrame:
        if table in ID_DIMENSIONS:
            return build_id_members(values, table)
        if table == ROOM_TYPE:
            rooms = build_room_members(
                values, build_text_key_map(self.draft.read_built(HOTEL), HOTEL)
            )
            return assign_surrogate_keys(rooms, table.id, ["src_row", "role"])
        return assign_surrogate_keys(
            build_text_members(values, table), table.id, ["src_row"]
        )

    def _write(self, table: Table, members: DataFrame) -> None:
        self.draft.write_checked(
            table,
            with_violation_reasons(members, table, self.draft.parents_of(table)),
            self.quarantine,
        )
        if self.commit_each:
            self.draft.commit()


def list_members(snapshot: Snapshot) -> DataFrame:
    """List every member of the nine stored dimensions with its first-seen spelling, first source row and key.

    ``qualifier`` disambiguates a member where needed: the hotel for a room code, or the email for a customer.
    """

    def select_members(
        table: Table,
        member: str,
        qualifier: str | None = None,
        row_col: str = "src_row",
    ) -> DataFrame:
        return snapshot.read(table, lineage=True).select(
            lit(table.name).alias("dimension"),
            col(member).cast("string").alias("member"),
            (col(qualifier) if qualifier else lit(None).cast("string")).alias(
                "qualifier"
            ),
            col(row_col).alias("first_src_row"),
            col(table.id).alias("member_id"),
        )

    return union_all(
        [
            *(
                select_members(table, label_col)
                for table, (_, label_col) in TEXT_DIMENSIONS.items()
            ),
            *(select_members(table, table.id) for table in ID_DIMENSIONS),
            select_members(ROOM_TYPE, "room_code", "staged_hotel"),
            select_members(
                CUSTOMER, "first_seen.name", "first_seen.email", "first_seen.src_row"
            ),
        ]
    )
