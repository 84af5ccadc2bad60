"""Merges and incremental loads preserve existing keys, retain every booking, and are idempotent."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staymart.model import (
    AGENT,
    COMPANY,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_TYPE,
    DISTRIBUTION_CHANNEL,
    HOTEL,
    MARKET_SEGMENT,
    MEAL,
    RESERVATION,
    RESERVATION_ROOM,
    ROOM_TYPE,
    STAGING,
)
from staymart.operators.constraints import find_orphans, with_violation_reasons
from staymart.plans.build import build_from_files
from staymart.plans.views import denormalise_reservations
from staymart.sources.inputs import Inputs
from staymart.sources.warehouse import Warehouse
from staymart.updates import compaction, guests, increments, queries
from staymart.updates.changes import CUSTOMER_REDIRECTS
from staymart.updates.merges import read_merged
from tests.samples import (
    booking,
    make_booking_line,
    make_customer,
    create_table_df,
    reservation,
    write_country_list,
    write_exports,
    write_tables,
)
from tests.support import Interrupted, fail_on_call, get_query_plan, collect_sorted_rows

CHANGED_TABLES = {
    queries.merge_market_segments: [MARKET_SEGMENT],
    queries.merge_room_types: [HOTEL, ROOM_TYPE],
    queries.merge_customers: [CUSTOMER],
    queries.merge_countries: [COUNTRY],
    queries.append_reservations: [RESERVATION, STAGING.quarantine],
    queries.apply_booking_changes: [STAGING],
    queries.collapse_duplicate_customers: [CUSTOMER, RESERVATION],
}


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def extended(spark, inputs):
    warehouse = Warehouse(spark)
    summary_df = queries.load_increment(spark, inputs.folder, warehouse.location)
    return warehouse.snapshot(), {row.table_name: row for row in summary_df.collect()}


@pytest.mark.parametrize("update", CHANGED_TABLES)
def test_update_is_idempotent(spark, awkward_dir, warehouse, update):
    def run_update():
        update(spark, awkward_dir, warehouse.location)
        return [
            collect_sorted_rows(warehouse.read(table))
            for table in CHANGED_TABLES[update]
        ]

    assert run_update() == run_update()


def test_deduplicated_customers_are_retained_or_redirected_to_surviving_record(
    spark, inputs, warehouse
):
    queries.collapse_duplicate_customers(spark, inputs.folder, warehouse.location)
    redirects = dict(collect_sorted_rows(warehouse.read(CUSTOMER_REDIRECTS)))
    surviving_rows = collect_sorted_rows(warehouse.read(CUSTOMER))
    assert redirects and surviving_rows == [
        row for row in collect_sorted_rows(inputs[CUSTOMER]) if row[0] not in redirects
    ]
    assert set(redirects.values()) <= {row[0] for row in surviving_rows}


def test_incremental_load_preserves_existing_rows_and_keys(inputs, extended):
    snapshot, _ = extended
    for table, existing_df in inputs.stored().items():
        identity_columns = {
            CUSTOMER: CUSTOMER.columns[:4],
            MARKET_SEGMENT: ["ms_id", "ms_name"],
        }.get(table, table.columns)
        assert set(collect_sorted_rows(existing_df, *identity_columns)) <= set(
            collect_sorted_rows(snapshot.read(table), *identity_columns)
        )
        assert (
            snapshot.read(table).count()
            == snapshot.read(table).select(table.id).distinct().count()
        )


def test_incremental_load_publishes_or_quarantines_each_booking_once(inputs, extended):
    snapshot, summary = extended
    appended_df = snapshot.read_built(RESERVATION).dropna(subset="src_row")
    assert collect_sorted_rows(appended_df, "src_row") == collect_sorted_rows(
        inputs[STAGING], "src_row"
    )

    published_df = with_violation_reasons(
        appended_df.filter("published"), RESERVATION, snapshot.parents_of(RESERVATION)
    )
    counts = summary[RESERVATION.name]
    assert (
        counts.inserted > 0
        and collect_sorted_rows(published_df, "reasons") == [("",)] * counts.inserted
    )
    assert (counts.kept, counts.inserted + counts.quarantined) == (
        inputs[RESERVATION].count(),
        appended_df.count(),
    )


def test_new_dimension_members_do_not_reuse_orphaned_keys(inputs, extended):
    snapshot, _ = extended
    for table in (DISTRIBUTION_CHANNEL, MEAL, CUSTOMER):
        inserted_df = read_merged(snapshot, table).filter("action = 'inserted'")
        assert (
            not inserted_df.isEmpty()
            and inserted_df.join(inputs[RESERVATION], table.id, "semi").isEmpty()
        )


def test_interrupted_file_batch_resumes_and_loads_exactly_once(
    warehouse, tmp_path, monkeypatch
):
    first_batch = write_exports(
        tmp_path / "first",
        {"a.csv": [make_booking_line(), make_booking_line(meal="ALL")]},
    )
    build_from_files(
        warehouse, first_batch, write_country_list(tmp_path / "countries.csv")
    )
    returning_guest_line = make_booking_line(
        name="ANA SILVA", phone_number="+999-000-0002", previous_cancellations=1
    )
    new_guest_line = make_booking_line(name="Eli Lee", hotel="Birch Inn", meal="HB")
    lines = [
        returning_guest_line.replace("Alder Lodge", "alder lodge"),
        new_guest_line,
        make_booking_line(adults="NULL"),
    ]
    second_batch = write_exports(tmp_path / "second", {"b.csv": lines})

    fail_on_call(monkeypatch, increments, "audit")
    with pytest.raises(Interrupted):
        increments.load_files(warehouse, second_batch, "january")
    assert warehouse.read(RESERVATION).count() == 1
    summary = collect_sorted_rows(
        increments.load_files(warehouse, second_batch, "january")
    )
    snapshot = warehouse.snapshot()
    assert (
        collect_sorted_rows(increments.load_files(warehouse, second_batch, "january"))
        == summary
    )
    assert warehouse.snapshot().version == snapshot.version
    assert {
        ("customer", 0, 1, 1, 0),
        ("hotel", 1, 0, 1, 0),
        ("reservation", 1, 0, 2, 1),
    } <= set(summary)

    denormalised_df = denormalise_reservations(snapshot)
    assert collect_sorted_rows(
        denormalised_df,
        "reservation_id",
        "customer_id",
        "c_phone_no",
        "hotel_name",
        "meal_id",
    ) == [
        (1, 1, "+999-000-0002", "Alder Lodge", 1),
        (3, 1, "+999-000-0002", "Alder Lodge", 1),
        (4, 2, "+999-000-0001", "Birch Inn", 3),
    ]
    assert collect_sorted_rows(
        snapshot.read(RESERVATION.quarantine), "reservation_id"
    ) == [(2,), (5,)]
    assert collect_sorted_rows(snapshot.read(RESERVATION_ROOM)) == [
        (1, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
    ]
    assert snapshot.read(STAGING).count() == 5


def test_missing_dimensions_get_inferred_member_for_every_existing_key(extended):
    snapshot, _ = extended
    inferred_dimensions = {
        table: snapshot.read(table)
        for table in (DISTRIBUTION_CHANNEL, CUSTOMER_TYPE, AGENT, COMPANY)
    }
    assert (
        collect_sorted_rows(
            find_orphans(snapshot.read(RESERVATION), RESERVATION, inferred_dimensions)
        )
        == []
    )


def test_supplied_channels_keep_their_keys_and_are_matched(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", {STAGING: [booking(1)]})
    create_table_df(spark, DISTRIBUTION_CHANNEL, [(7, "DIRECT")]).write.parquet(
        f"{data_dir}/stored_channels.parquet"
    )
    queries.load_increment(spark, data_dir, warehouse.location)
    assert collect_sorted_rows(warehouse.read(RESERVATION), "dc_id") == [(7,)]


def test_batch_is_identified_by_content_not_path(spark, warehouse, tmp_path):
    original_dir, copy_dir = (
        write_tables(tmp_path / name, {STAGING: [booking(1), booking(2)]})
        for name in ("first", "copy")
    )

    def append_and_count(data_dir):
        return queries.append_reservations(spark, data_dir, warehouse.location).count()

    assert (
        append_and_count(original_dir)
        == append_and_count(f"{original_dir}/")
        == append_and_count(copy_dir)
        == 2
    )
    create_table_df(spark, STAGING, [booking(1, adults=3)]).write.mode(
        "overwrite"
    ).parquet(f"{original_dir}/{STAGING.name}.parquet")
    assert append_and_count(original_dir) == 3
    assert (
        warehouse.read(RESERVATION.flagged)
        .filter("contains(reasons, 'customer_id:required')")
        .count()
        == 3
    )


def test_reusing_batch_name_with_different_content_raises(warehouse, tmp_path):
    increments.load_files(
        warehouse,
        write_exports(tmp_path / "in", {"a.csv": [make_booking_line()]}),
        "january",
    )
    increments.load_files(
        warehouse, write_exports(tmp_path / "moved", {"b.csv": [make_booking_line()]})
    )
    with pytest.raises(ValueError, match="other content"):
        increments.load_files(
            warehouse,
            write_exports(tmp_path / "in", {"a.csv": [make_booking_line(adults=1)]}),
            "january",
        )
    assert warehouse.read(RESERVATION).count() == 1


def test_full_and_incremental_loads_produce_same_customers(spark, tmp_path):
    def make_guest_line(name, cancellations, **overrides):
        return make_booking_line(
            name=name,
            previous_cancellations=cancellations,
            phone_number=f"{name} {cancellations}",
            **overrides,
        )

    earlier_lines = [
        make_guest_line("Ana Silva", 1),
        make_guest_line("Eli Lee", 1),
        make_guest_line("Omar Cruz", 0, country="ZZZ"),
        make_guest_line("NULL", 0),
    ]
    later_lines = [
        make_guest_line("Dr. Ana Silva", 5),
        make_guest_line("ANA SILVA", 1),
        make_guest_line("ÉLI LEE", 2),
        make_guest_line("Omar Cruz", 1),
    ]
    files = {
        "a.csv": earlier_lines,
        "b.csv": [
            *later_lines,
            make_guest_line("NULL", 0),
            make_guest_line("Mia Cho", 0, email="NULL"),
        ],
    }
    countries, (full_warehouse, incremental_warehouse) = write_country_list(
        tmp_path / "countries.csv"
    ), (Warehouse(spark), Warehouse(spark))
    build_from_files(full_warehouse, write_exports(tmp_path / "both", files), countries)
    build_from_files(
        incremental_warehouse,
        write_exports(tmp_path / "a", {"a.csv": files["a.csv"]}),
        countries,
    )
    increments.load_files(
        incremental_warehouse, write_exports(tmp_path / "b", {"b.csv": files["b.csv"]})
    )

    def collect_customers(snapshot):
        """Return all customers and each booking's customer. Omit keys: they differ because a batch cannot renumber existing customers."""
        records_by_id = {
            key: record
            for key, *record in collect_sorted_rows(snapshot.read_built(CUSTOMER))
        }
        bookings = collect_sorted_rows(
            snapshot.read_built(RESERVATION), "src_row", "customer_id"
        )
        return sorted(map(repr, records_by_id.values())), [
            (src_row, records_by_id.get(key)) for src_row, key in bookings
        ]

    assert collect_customers(incremental_warehouse.snapshot()) == collect_customers(
        full_warehouse.snapshot()
    )
    assert incremental_warehouse.read(CUSTOMER).count() == 5


def test_customer_merge_writes_only_changed_rows(spark, warehouse, tmp_path):
    existing_rows = [
        make_customer(customer_id, c_email=f"{customer_id}@mail.example")
        for customer_id in range(1, 101)
    ]
    staged_rows = [
        booking(1, email="7@mail.example", phone_number="new"),
        booking(2, email="other@mail.example"),
    ]
    data_dir = write_tables(
        tmp_path / "data", {CUSTOMER: existing_rows, STAGING: staged_rows}
    )
    original_dirs = increments.import_tables(
        warehouse, {CUSTOMER: create_table_df(spark, CUSTOMER, existing_rows)}
    ).folders[CUSTOMER.name]
    assert queries.merge_customers(spark, data_dir, warehouse.location).count() == 101

    snapshot = warehouse.snapshot()
    *retained_dirs, new_dir = snapshot.folders[CUSTOMER.name]
    written_rows = collect_sorted_rows(
        snapshot.read_folders(CUSTOMER, [new_dir]), "customer_id", "c_phone_no"
    )
    assert retained_dirs == original_dirs and written_rows == [
        (7, "new"),
        (101, "+999-000-0001"),
    ]


def test_guest_upsert_returns_persisted_keys_without_recomputing_merge(
    spark, warehouse
):
    draft = warehouse.begin()
    draft.write(CUSTOMER, create_table_df(spark, CUSTOMER, [make_customer(1)]))
    customer_with_lineage_df = create_table_df(
        spark, CUSTOMER, [make_customer(2)]
    ).selectExpr("*", "'Ms Ana Silva' AS name", "0L AS src_row")
    draft.write(CUSTOMER, customer_with_lineage_df, append=True)
    names = ["Ana Silva", "Dr. Ana Silva", "Ms Ana Silva", "Eli Lee"]
    staged_rows = [
        booking(i, name=name, phone_number=name, previous_cancellations=i)
        for i, name in enumerate(names, 1)
    ]
    keys_df = guests.upsert_guests(
        draft, create_table_df(spark, STAGING, staged_rows), 2
    )

    expected = [
        ("ana silva", 1),
        ("dr. ana silva", 1),
        ("eli lee", 3),
        ("ms ana silva", 2),
    ]
    assert collect_sorted_rows(keys_df, "name_key", "customer_id") == expected
    assert collect_sorted_rows(
        draft.read(CUSTOMER), "customer_id", "c_phone_no"
    ) == list(enumerate(names[1:], 1))
    assert "Window" not in get_query_plan(keys_df)


def list_fact_files(warehouse):
    return set(Path(warehouse.location).glob(f"tables/{RESERVATION.name}/**/*.parquet"))


def test_compaction_writes_one_file_per_year_with_each_reservation_once(
    spark, inputs, warehouse
):
    compacted_df = queries.compact_warehouse(spark, inputs.folder, warehouse.location)
    files = list_fact_files(warehouse)
    counts_by_year = dict(
        collect_sorted_rows(compacted_df.groupBy(compaction.YEAR_COLUMN).count())
    )
    assert sorted(pq.read_metadata(file).num_rows for file in files) == sorted(
        counts_by_year.values()
    )
    for year, count in counts_by_year.items():
        year_df = compaction.read_year(warehouse.snapshot(), year)
        assert (year_df.count(), len(year_df.inputFiles())) == (count, 1)

    recompacted_df = queries.compact_warehouse(spark, inputs.folder, warehouse.location)
    assert collect_sorted_rows(
        recompacted_df, *RESERVATION.columns
    ) == collect_sorted_rows(inputs[RESERVATION])
    assert (
        None in counts_by_year
        and list_fact_files(warehouse) == files
        and len(warehouse.versions()) == 1
    )


def test_compaction_is_atomic_and_skips_unchanged_partitions(
    spark, warehouse, monkeypatch
):
    def append_reservations(*years):
        rows = [reservation(year, arrival_date=date(year, 1, 1)) for year in years]
        with warehouse.begin() as draft:
            draft.write(
                RESERVATION, create_table_df(spark, RESERVATION, rows), append=True
            )

    append_reservations(2020, 2021)
    unchanged_partition, _ = compaction.compact_fact(warehouse).folders[
        RESERVATION.name
    ]
    append_reservations(2021)
    before = warehouse.snapshot()
    fail_on_call(monkeypatch, Warehouse, "add_manifest")
    with pytest.raises(Interrupted):
        compaction.compact_fact(warehouse)
    assert warehouse.snapshot().folders == before.folders

    after = compaction.compact_fact(warehouse)
    assert (
        unchanged_partition in after.folders[RESERVATION.name]
        and len(after.read(RESERVATION).inputFiles()) == 2
    )
    assert collect_sorted_rows(after.read(RESERVATION)) == collect_sorted_rows(
        before.read(RESERVATION)
    )
