"""Warehouse commits are atomic across tables, and scratch files are written to the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import isnull, lit

from staymart.concurrency import run_concurrently
from staymart.operators.pruning import build_key_range_predicate
from staymart.plans.publish import insert
from staymart.schema import Field, Table
from staymart.sources import upserts
from staymart.sources.inputs import Inputs
from staymart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialise,
    new_scratch_path,
    scratch_scope,
)
from staymart.sources.warehouse import Warehouse
from tests.support import Interrupted, create_df, collect_sorted_rows

STOCK = Table(
    "stock",
    (
        Field("id", "bigint", required=True),
        Field("amount", "int", default=0),
        Field("note", "string", length=3),
    ),
    key=("id",),
)


def ids(tables):
    return [id_ for (id_,) in collect_sorted_rows(tables.read(STOCK), "id")]


def test_draft_is_visible_to_readers_only_after_commit(spark, warehouse):
    draft = warehouse.begin()
    draft.write(STOCK, spark.range(2))
    assert ids(draft) == [0, 1]
    with pytest.raises(LookupError):
        warehouse.read(STOCK)
    draft.commit()
    assert ids(warehouse) == [0, 1]


def test_failed_draft_leaves_warehouse_unchanged(spark, warehouse):
    with warehouse.begin() as draft:
        draft.write(STOCK, spark.range(2))
    with pytest.raises(Interrupted), warehouse.begin() as draft:
        draft.write(STOCK, spark.range(5, 9))
        raise Interrupted
    assert ids(warehouse) == [0, 1]


def test_earlier_versions_stay_readable(spark, warehouse):
    for start in (0, 1):
        with warehouse.begin() as draft:
            draft.write(STOCK, spark.range(start, start + 1), append=True)
    warehouse.begin(replace=True).commit()
    assert [ids(warehouse.snapshot(version)) for version in (1, 2)] == [[0], [0, 1]]
    assert not warehouse.snapshot().has(STOCK)


def test_snapshot_expiry_removes_only_unreferenced_files_from_current_run(
    spark, warehouse
):
    with Warehouse(spark, warehouse.location).begin() as earlier_run:
        earlier_run.write(STOCK, spark.range(1))
    for start, append in ((1, False), (2, False), (3, True), (4, False)):
        with warehouse.begin() as draft:
            draft.write(STOCK, spark.range(start, start + 1), append)
    skipped_paths = warehouse.expire(keep=2)
    assert {
        version: ids(warehouse.snapshot(version)) for version in warehouse.versions()
    } == {1: [0], 4: [2, 3], 5: [4]}
    assert len(list(Path(warehouse.location).glob("tables/stock/*"))) == 4
    assert len(skipped_paths) == 2 and skipped_paths[1].endswith(
        earlier_run.folders[STOCK.name][0]
    )


def test_deleted_rows_are_excluded_from_table_and_flagged_view(spark, warehouse):
    df = create_df(
        spark, "id bigint, reasons string", [(1, ""), (2, ""), (3, "odd"), (4, "odd")]
    )
    with warehouse.begin() as draft:
        draft.write_checked(STOCK, df.coalesce(1), quarantine=False)
    with warehouse.begin() as draft:
        draft.retire(STOCK, draft.read_built(STOCK, placed=True).filter("id IN (1, 4)"))
        draft.write(STOCK, spark.range(1, 2), append=True)
    assert (ids(warehouse.snapshot(1)), ids(warehouse)) == ([1, 2, 3, 4], [1, 2, 3])
    assert collect_sorted_rows(warehouse.read(STOCK.flagged), "id") == [(3,)]


def test_second_concurrent_writer_fails_on_commit(spark, warehouse):
    first_draft = warehouse.begin()
    second_draft = warehouse.begin()
    first_draft.write(STOCK, spark.range(1))
    second_draft.write(STOCK, spark.range(3))
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()
    assert ids(warehouse) == [0]


def test_warehouse_can_be_read_as_input_directory(spark, warehouse):
    with warehouse.begin() as draft:
        draft.write(STOCK, spark.range(1))
    assert collect_sorted_rows(Inputs(spark, warehouse.location)[STOCK]) == [
        (0, 0, None)
    ]


def test_insert_applies_defaults_to_omitted_columns_but_not_nulls(spark, warehouse):
    with warehouse.begin() as draft:
        insert(
            draft,
            STOCK,
            create_df(
                spark, "id int, note string", [(1, "abc"), (2, "abcd"), (None, None)]
            ),
        )
        insert(draft, STOCK, create_df(spark, "id int, amount int", [(3, None)]))
    assert collect_sorted_rows(warehouse.read(STOCK)) == [
        (1, 0, "abc"),
        (3, None, None),
    ]
    assert collect_sorted_rows(warehouse.read(STOCK.quarantine)) == [
        (None, 0, None, "id:required"),
        (2, 0, "abcd", "note:length"),
    ]


def test_upserts_match_reference_dict_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_PENDING_UPSERTS", 2)
    expected = {}
    for changes in (
        {1: 1, 2: 2, 3: 3},
        {1: None, 2: 20},
        {3: None, 4: 4},
        {1: 10, 9: None},
        {2: None},
        {3: 30},
    ):
        with warehouse.begin() as draft:
            changes_df = create_df(spark, "id bigint, amount int", changes.items())
            upserts.upsert(draft, STOCK, changes_df, deleted=isnull("amount"))
        expected = {
            id_: amount
            for id_, amount in (expected | changes).items()
            if amount is not None
        }
        assert collect_sorted_rows(
            upserts.read_current(draft, STOCK), "id", "amount"
        ) == sorted(expected.items())
        assert len(draft.folders[STOCK.name]) <= 2


def test_small_batches_avoid_full_scan_and_rewrite_of_large_table(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(upserts, "MOST_PENDING_UPSERTS", 3)
    warehouse = Warehouse(shuffling_spark)
    for start, stop in ((0, 2_000_000), *((i, i + 1) for i in range(7))):
        with warehouse.begin() as draft:
            upserts.upsert(
                draft,
                STOCK,
                shuffling_spark.range(start, stop),
                deleted=lit(stop in (1, 4)),
            )
    assert draft.folders[STOCK.name][0] in warehouse.snapshot(1).folders[STOCK.name]
    assert len(draft.folders[STOCK.name]) <= 3

    keys_df = create_df(shuffling_spark, "id bigint", [(0,), (1,), (3,), (1_500_000,)])
    range_predicate = build_key_range_predicate(draft.read(STOCK), keys_df)
    assert collect_sorted_rows(
        upserts.read_current(draft, STOCK, keys_df, range_predicate), "id"
    ) == [(1,), (1_500_000,)]
    pruned_df = draft.read(STOCK).filter(range_predicate)
    pruned_df.collect()
    scan_node = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan_node.metrics().apply("numOutputRows").value() < 100_000


def test_intermediate_results_are_written_to_shared_directory(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialise(spark.range(1), "numbers").inputFiles()[0]).path
        )

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_scratch_path_raises_on_cluster_without_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
