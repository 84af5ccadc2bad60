"""Booking changes are applied atomically to the dimension, fact and bridge tables, preserving existing keys."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from staymart.model import (
    BOOKING_FEED,
    CUSTOMER,
    HOTEL,
    RESERVATION,
    RESERVATION_ROOM,
    STAGING,
)
from staymart.operators.constraints import find_orphans
from staymart.operators.pruning import build_key_prefilter
from staymart.operators.sizes import BROADCAST_LIMIT_SETTING
from staymart.plain_sql import statement
from staymart.plans.build import build_from_staging
from staymart.sources.warehouse import Warehouse
from staymart.streaming.queries import sync_warehouse
from staymart.updates import compaction
from staymart.updates.sync import apply_messages, read_synced
from tests.samples import booking, create_table_df, make_message
from tests.support import assert_same_table, collect_sorted_rows, run_sql

KEY_COLUMNS = (
    "booking_ref",
    "message_id",
    "reservation_id",
    "built_id",
    "customer_id",
    "reserved_room_id",
)


def test_reservation_keys_are_stable_across_updates_deletes_and_duplicates(
    spark, warehouse
):
    def apply_and_validate(*messages):
        with warehouse.begin() as draft:
            apply_messages(draft, create_table_df(spark, BOOKING_FEED, messages))
        for table in (RESERVATION, RESERVATION_ROOM):
            child_table = (
                table if table == RESERVATION else replace(table, key=table.key[:1])
            )
            assert (
                collect_sorted_rows(
                    find_orphans(
                        draft.read(table), child_table, draft.parents_of(table)
                    )
                )
                == []
            )
        expected_bridge_rows = collect_sorted_rows(
            draft.read(RESERVATION),
            "reservation_id",
            "reserved_room_id",
            "assigned_room_id",
        )
        assert collect_sorted_rows(draft.read(RESERVATION_ROOM)) == expected_bridge_rows
        return collect_sorted_rows(read_synced(draft), *KEY_COLUMNS)

    initial_snapshot = build_from_staging(
        warehouse,
        create_table_df(spark, STAGING, [booking(ref) for ref in (10, 20, 30)]),
        bridge=True,
    )
    amendment = make_message(
        5, 10, "amend", 10, hotel="Birch Inn", name="Eli Lee", adr=Decimal(95)
    )
    assert apply_and_validate(
        amendment, make_message(6, 30, "delete", 10), make_message(7, 50, "delete", 10)
    ) == [
        (10, 5, 1, 1, 2, 2),
        (20, None, 2, 2, 1, 1),
    ]
    second_batch = [
        amendment,
        make_message(8, 10, "cancel", 5),
        make_message(9, 30, "new", 20),
        make_message(4, 50, "new", 10),
    ]
    second_batch.append(make_message(10, 40, "new", 20, name="ÉLI LEE"))
    expected = [
        (10, 5, 1, 1, 2, 2),
        (20, None, 2, 2, 1, 1),
        (30, 9, 3, 3, 1, 1),
        (40, 10, 5, None, 2, 1),
    ]
    assert (
        apply_and_validate(*second_batch)
        == apply_and_validate(*second_batch)
        == expected
    )

    snapshot = warehouse.snapshot()
    assert (
        collect_sorted_rows(snapshot.read(HOTEL))
        == [(1, "Alder Lodge"), (2, "Birch Inn")]
        and snapshot.read(CUSTOMER).count() == 2
    )
    assert set(initial_snapshot.folders[RESERVATION.name]) < set(
        snapshot.folders[RESERVATION.name]
    )
    compaction.compact_fact(warehouse)
    compacted = compaction.purge_deleted_rows(warehouse, CUSTOMER, RESERVATION_ROOM)
    assert collect_sorted_rows(read_synced(compacted), *KEY_COLUMNS) == expected
    assert compacted.read(RESERVATION_ROOM).count() == 4 and not any(
        "retired" in name for name in compacted.folders
    )


def test_rebuild_resets_sync_state_and_sync_deduplicates_stored_booking(
    spark, warehouse
):
    for refs in ([20], [10, 20]):
        build_from_staging(
            warehouse,
            create_table_df(spark, STAGING, list(map(booking, refs))),
            bridge=True,
        )
        with warehouse.begin() as draft:
            draft.write(
                RESERVATION,
                spark.sql("SELECT 9 AS reservation_id, 20 AS src_row"),
                append=True,
            )
            apply_messages(
                draft,
                create_table_df(
                    spark, BOOKING_FEED, [make_message(1, 20, "amend", 0, adults=5)]
                ),
            )
    assert collect_sorted_rows(
        warehouse.read(RESERVATION), "reservation_id", "guest_adults"
    ) == [(1, 2), (2, 5)]


@pytest.mark.parametrize("folder", ["supplied_dir", "empty_dir"])
def test_synced_fact_has_latest_state_per_booking(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact = sync_warehouse(spark, data_dir).toArrow()
    expected = run_sql(data_dir, statement("_synced_bookings"))
    assert_same_table(fact.select(expected.column_names), expected)

    staged_refs = set(
        run_sql(data_dir, f"SELECT src_row FROM {STAGING.name}")["src_row"].to_pylist()
    )
    assert len(fact["reservation_id"].drop_null().unique()) == len(fact)
    for row in fact.to_pylist():
        assert row["built_id"] == (
            row["reservation_id"] if row["booking_ref"] in staged_refs else None
        )


def test_key_prefilter_returns_matching_live_rows_with_few_false_positives(
    shuffling_spark,
):
    shuffling_spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    draft = Warehouse(shuffling_spark).begin()
    existing_df = shuffling_spark.range(20_000).selectExpr(
        "id AS reservation_id", "nullif(id, 0) AS src_row"
    )
    draft.write(RESERVATION, existing_df)
    draft.retire(
        RESERVATION, draft.read_built(RESERVATION, placed=True).filter("src_row = 100")
    )
    batch_df = shuffling_spark.range(0, 20_000, 100).selectExpr(
        "nullif(id, 0) AS src_row"
    )
    prefilter = build_key_prefilter(
        draft.read_written(RESERVATION), batch_df, col("src_row")
    )
    candidate_ids = [
        key
        for (key,) in collect_sorted_rows(
            draft.read_built(RESERVATION, sieve=prefilter), "reservation_id"
        )
    ]
    assert [key for key in candidate_ids if key % 100 == 0] == [
        0,
        *range(200, 20_000, 100),
    ]
    assert len(candidate_ids) < 1000
