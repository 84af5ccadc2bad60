"""End-to-end build tests covering publishing, quarantine and failure recovery."""

import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, desc

from staymart.catalog import QUERIES
from staymart.model import (
    AGENT,
    COUNTRY,
    CUSTOMER,
    HOTEL,
    MEAL,
    RESERVATION,
    RESERVATION_ROOM,
    ROOM_TYPE,
    STAGING,
)
from staymart.operators.constraints import (
    IntegrityError,
    find_key_violations,
    with_violation_reasons,
)
from staymart.plans import build, queries
from staymart.plans.dimensions import DIMENSIONS, DimensionBuilder
from staymart.plans.extract import (
    ExportLayout,
    LookupLayout,
    extract,
    rejected_lines_table,
)
from staymart.plans.members import rejected_values_table
from staymart.plans.publish import VIOLATIONS, publish_valid_tables
from staymart.schema import REASONS
from staymart.sources.csv import CsvLayout
from staymart.sources.inputs import Inputs
from staymart.sources.warehouse import Draft, Warehouse
from tests.samples import (
    booking,
    make_booking_line,
    create_table_df,
    reservation,
    write_country_list,
    write_exports,
    write_tables,
)
from tests.support import Interrupted, fail_on_call, collect_sorted_rows


@pytest.fixture(scope="module")
def staging(spark, awkward_dir):
    return Inputs(spark, awkward_dir)[STAGING]


@pytest.fixture(scope="module")
def uninterrupted(spark, staging):
    return collect_table_rows(build.build_from_staging(Warehouse(spark), staging))


def collect_table_rows(snapshot):
    return {
        table.name: collect_sorted_rows(snapshot.read(table))
        for table in (*DIMENSIONS, RESERVATION)
    }


def test_published_tables_satisfy_every_declared_constraint(
    spark, awkward_dir, warehouse
):
    queries.build_warehouse(spark, awkward_dir, warehouse.location)
    snapshot = warehouse.snapshot()
    assert (
        snapshot.read(RESERVATION).count() > 0
        and snapshot.read(RESERVATION.quarantine).count() > 0
    )
    for table in (COUNTRY, *build.DERIVED_TABLES):
        df = snapshot.read(table)
        assert (
            collect_sorted_rows(
                with_violation_reasons(df, table, snapshot.parents_of(table)).filter(
                    col(REASONS) != ""
                )
            )
            == []
        )
        assert collect_sorted_rows(find_key_violations(df, table, table.key)) == []


def test_invalid_rows_are_quarantined_and_rebuild_overwrites_atomically(
    warehouse, tmp_path, monkeypatch
):
    countries_path = write_country_list(tmp_path / "countries.csv")
    lines = [
        make_booking_line(),
        make_booking_line(meal="ALL"),
        make_booking_line(name="Eli Lee", country="ZZZ"),
        "cut,short",
    ]
    snapshot = build.build_from_files(
        warehouse, write_exports(tmp_path / "first", {"a.csv": lines}), countries_path
    )
    assert collect_sorted_rows(snapshot.read(RESERVATION), "reservation_id") == [(1,)]
    assert collect_sorted_rows(snapshot.read(rejected_lines_table(STAGING))) == [
        ("a.csv", 5, "cut,short", "malformed", None)
    ]
    assert collect_sorted_rows(
        snapshot.read(CUSTOMER.quarantine), "c_first_name", REASONS
    ) == [("Eli", "country_id:no_parent")]
    quarantined_rows = collect_sorted_rows(
        snapshot.read(RESERVATION.quarantine), "reservation_id", REASONS
    )
    assert quarantined_rows == [(2, "meal_id:no_parent"), (3, "customer_id:no_parent")]

    export_dir = write_exports(
        tmp_path / "second",
        {"b.csv": [make_booking_line(hotel="Birch Inn", country="CN")] * 2},
    )
    fail_on_call(monkeypatch, build, "build_bridge")
    with pytest.raises(Interrupted):
        build.build_from_files(warehouse, export_dir, countries_path)
    assert warehouse.snapshot().folders == snapshot.folders

    build.build_from_files(warehouse, export_dir, countries_path)
    assert collect_sorted_rows(warehouse.read(HOTEL)) == [(1, "Birch Inn")]
    assert collect_sorted_rows(warehouse.read(RESERVATION_ROOM)) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert warehouse.read(RESERVATION.quarantine).isEmpty()


def test_extract_is_idempotent(warehouse, tmp_path):
    paths = write_exports(
        tmp_path / "exports", {"a.csv": [make_booking_line()]}
    ), write_country_list(tmp_path / "c.csv")
    for _ in range(2):
        with warehouse.begin() as draft:
            extract(draft, *paths)
    assert (warehouse.read(STAGING).count(), warehouse.read(COUNTRY).count()) == (1, 2)


def test_surrogate_keys_are_independent_of_partitioning_and_previous_builds(
    staging, warehouse, uninterrupted
):
    build.build_from_staging(
        warehouse, staging.filter("src_row > 900"), quarantine=True, bridge=True
    )
    snapshot = build.build_from_staging(
        warehouse, staging.repartition(5, "adr").sortWithinPartitions(desc("src_row"))
    )
    assert collect_table_rows(snapshot) == uninterrupted
    assert not snapshot.has(RESERVATION_ROOM)


@pytest.mark.parametrize(
    "failing", [HOTEL, CUSTOMER, RESERVATION], ids=lambda table: table.name
)
def test_resumed_build_matches_uninterrupted_build(
    staging, warehouse, uninterrupted, monkeypatch, failing
):
    fail_on_call(
        monkeypatch,
        Draft,
        "write_checked",
        when=lambda draft, table, *_: table == failing,
    )
    with pytest.raises(Interrupted):
        build.resume_build(warehouse, staging, "nightly")
    interrupted = warehouse.snapshot()
    assert (
        interrupted.has(MEAL)
        and not interrupted.has(failing)
        and not interrupted.has(RESERVATION)
    )

    resumed = build.resume_build(warehouse, staging, "nightly")
    assert collect_table_rows(resumed) == uninterrupted
    assert all(
        resumed.folders[table.name] == interrupted.folders[table.name]
        for table in filter(interrupted.has, DIMENSIONS)
    )
    assert build.resume_build(warehouse, staging, "nightly").version == resumed.version
    with pytest.raises(ValueError, match="another build"):
        build.resume_build(warehouse, staging, "weekly")


@pytest.mark.parametrize(
    ("ids", "complaint"),
    [
        ([1, 2], "2 rows for 3"),
        ([1, 2, 3, 4], "4 rows for 3"),
        ([-1, 63, 63], "repeats 1 key"),
    ],
)
def test_audit_rejects_row_count_mismatches_and_duplicate_keys(
    spark, warehouse, ids, complaint
):
    draft = warehouse.begin()
    draft.write(
        RESERVATION, create_table_df(spark, RESERVATION, list(map(reservation, ids)))
    )
    with pytest.raises(IntegrityError, match=complaint):
        build.audit(draft, [RESERVATION], bookings=3)


def test_invalid_dimension_members_are_retained_and_reported(spark, warehouse):
    bookings = [
        booking(1, meal="ALL", agent="tbc"),
        booking(2, hotel=None, agent="tbc"),
        booking(3, agent=" "),
    ]
    draft = warehouse.begin()
    DimensionBuilder(draft).build(
        create_table_df(spark, STAGING, bookings), [MEAL, HOTEL, AGENT]
    )
    assert collect_sorted_rows(draft.read(MEAL), "meal_code") == [("ALL",), ("BB",)]
    assert collect_sorted_rows(draft.read(MEAL.flagged), "meal_code", REASONS) == [
        ("ALL", "meal_code:length")
    ]
    assert collect_sorted_rows(draft.read(rejected_values_table(HOTEL))) == [
        (None, 2, 1)
    ]
    assert collect_sorted_rows(draft.read(rejected_values_table(AGENT))) == [
        ("tbc", 1, 2)
    ]


def test_invalid_table_and_its_children_keep_last_published_version(spark, warehouse):
    def publish(hotel_name, code):
        rows_by_table = {
            HOTEL: [(1, hotel_name)],
            ROOM_TYPE: [(1, code, 1)],
            MEAL: [(1, code, 0, "")],
        }
        return publish_valid_tables(
            warehouse,
            {
                table: create_table_df(spark, table, rows_by_table[table])
                for table in rows_by_table
            },
            {},
        )

    publish("Alder Lodge", "A")
    snapshot = publish(None, "B")
    assert collect_sorted_rows(snapshot.read(HOTEL)) == [(1, "Alder Lodge")]
    assert collect_sorted_rows(snapshot.read(ROOM_TYPE)) == [(1, "A", 1)]
    assert collect_sorted_rows(snapshot.read(MEAL), "meal_code") == [("B",)]
    assert collect_sorted_rows(snapshot.read(VIOLATIONS)) == [
        ("hotel", "1", "hotel_name:required")
    ]


def test_nfc_and_nfd_names_resolve_to_same_customer_across_scripts(spark, tmp_path):
    names = [
        unicodedata.normalize(form, name)
        for name in ("김민준", "أحمد")
        for form in ("NFC", "NFD")
    ]
    data_dir = write_tables(
        tmp_path,
        {STAGING: [booking(src_row, name=name) for src_row, name in enumerate(names)]},
    )
    assert collect_sorted_rows(QUERIES["dim_customer"](spark, data_dir), "src_row") == [
        (0,),
        (2,),
    ]
    assert collect_sorted_rows(
        QUERIES["customer_key_cardinality"](spark, data_dir), "distinct_customers"
    ) == [(2,)]
    counts = [
        QUERIES[name](spark, data_dir).count()
        for name in ("repeat_customers", "duplicate_names")
    ]
    assert (
        counts == [2, 2] and QUERIES["similar_guest_names"](spark, data_dir).isEmpty()
    )


@pytest.mark.parametrize(
    "rebuild", [queries.dim_hotel, queries.dim_agent, queries.transform_dimensions]
)
def test_rebuilding_referenced_dimension_is_rejected(
    spark, awkward_dir, warehouse, rebuild
):
    with warehouse.begin() as draft:
        draft.write(ROOM_TYPE, create_table_df(spark, ROOM_TYPE, [(1, "A", 1)]))
        draft.write(RESERVATION, create_table_df(spark, RESERVATION, [reservation(1)]))
    with pytest.raises(IntegrityError, match="refers to"):
        rebuild(spark, awkward_dir, warehouse.location)
    assert warehouse.versions() == [1]


def test_build_supports_custom_export_layout(warehouse, tmp_path):
    def make_line(hotel, status_date):
        return (
            make_booking_line(hotel="{}", reservation_status_date=status_date)
            .replace(",", "|")
            .format(hotel)
        )

    lines = [
        "Export",
        "",
        make_line("'O''Hara|Inn'", "04/07/2023 14:30"),
        make_line('"A", B', "2023-07-04"),
        make_line("'open", ""),
    ]
    (tmp_path / "bookings.csv").write_text("\n".join(lines))
    (tmp_path / "countries.csv").write_text("XAA\tunused\tAland\n")
    country_layout = LookupLayout(
        CsvLayout("\t", skipped_rows=0), "abc", {"a": "country_id", "c": "country_name"}
    )
    layout = ExportLayout(CsvLayout("|", "'", 2), country_layout, "dd/MM/yyyy HH:mm")
    snapshot = build.build_from_files(
        warehouse, f"{tmp_path}/bookings.csv", f"{tmp_path}/countries.csv", layout
    )

    assert collect_sorted_rows(snapshot.read(COUNTRY)) == [("XAA", "Aland")]
    assert collect_sorted_rows(snapshot.read(HOTEL)) == [
        (1, "O'Hara|Inn"),
        (2, '"A", B'),
    ]
    assert collect_sorted_rows(
        snapshot.read(RESERVATION), "reservation_status_date"
    ) == [(date(2023, 7, 4),)]
    assert collect_sorted_rows(snapshot.read(RESERVATION.quarantine), REASONS) == [
        ("reservation_status_date:type",)
    ]
    assert collect_sorted_rows(
        snapshot.read(rejected_lines_table(STAGING)), "line_no", "reason"
    ) == [(5, "malformed")]


def test_invalid_layouts_are_rejected():
    for create_layout in (
        lambda: CsvLayout(";;"),
        lambda: CsvLayout("'", "'"),
        lambda: LookupLayout(fields=["country"]),
    ):
        with pytest.raises(ValueError):
            create_layout()
