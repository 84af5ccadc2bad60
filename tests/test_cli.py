"""End-to-end CLI tests, from loading exports to running a report."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from staymart.catalog import QUERIES
from staymart.cli import main
from staymart.model import BOOKING_FEED, RESERVATION, STAGING
from staymart.streaming.landing import RESOLVED_MESSAGES
from tests.samples import (
    create_arrow_table,
    make_booking_line,
    make_message,
    write_country_list,
    write_exports,
)
from tests.support import collect_sorted_rows


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_report_rejects_warehouse_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "guest_trips", "--data", "in", "--warehouse", "out"])
    assert "writes no tables" in capsys.readouterr().err


def test_warehouse_commands_end_to_end(spark, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.location]
    first_export, second_export, third_export = (
        write_exports(tmp_path / name, {f"{name}.csv": [make_booking_line()]})
        for name in "abc"
    )
    main(
        [
            "build",
            "--bookings",
            first_export,
            "--countries",
            write_country_list(tmp_path / "countries.csv"),
            *warehouse_args,
        ]
    )
    assert "reservation_room" in capsys.readouterr().out
    main(["add", "--bookings", second_export, *warehouse_args])
    main(
        [
            "sql",
            "SELECT c_last_name, count(*) FROM reservation JOIN customer USING (customer_id) GROUP BY 1",
            *warehouse_args,
        ]
    )
    assert "|Silva|2|" in capsys.readouterr().out.replace(" ", "")

    main(
        [
            "run",
            "monthly_hotel_revenue",
            "--data",
            warehouse.location,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df, "hotel_name", "room_nights", "revenue") == [
        ("Alder Lodge", 6, Decimal("480.00"))
    ]

    (tmp_path / "feed").mkdir()
    pq.write_table(
        create_arrow_table(BOOKING_FEED, [make_message(1, 1, "new", 0)]),
        tmp_path / "feed" / "0.parquet",
    )
    main(
        [
            "follow",
            "resolved_messages",
            "--feed",
            str(tmp_path / "feed"),
            *warehouse_args,
        ]
    )
    assert collect_sorted_rows(
        warehouse.read(RESOLVED_MESSAGES), "message_id", "reserved_room_id"
    ) == [(1, 1)]

    main(["ingest", "--bookings", third_export, *warehouse_args])
    assert warehouse.read(STAGING).count() == 3

    main(["compact", "--keep", "1", *warehouse_args])
    assert (
        len(warehouse.read(RESERVATION).inputFiles()) == 1
        and "manifests/" in capsys.readouterr().out
    )


def test_build_accepts_export_layout_options(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        make_booking_line(reservation_status_date="4.7.2023").replace(",", ";")
    )
    (tmp_path / "countries.csv").write_text("1;XAA")
    path_args = [
        "--bookings",
        f"{tmp_path}/a.csv",
        "--countries",
        f"{tmp_path}/countries.csv",
    ]
    layout_args = "--separator ; --skip-rows 0 --status-date-format d.M.yyyy --country-fields number,country_id".split()
    main(["build", *path_args, *layout_args, "--warehouse", warehouse.location])
    assert collect_sorted_rows(
        warehouse.read(RESERVATION), "reservation_status_date"
    ) == [(date(2023, 7, 4),)]
