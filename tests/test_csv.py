"""Test the strict CSV reader with files on disk. The malformed lines are synthetic."""

import gzip
import random
from decimal import Decimal

from staymart.schema import Field
from staymart.sources.archive import restore_files
from staymart.sources.csv import number_lines, parse_lines, read_lines
from tests.support import create_df, collect_sorted_rows

FIELDS = (
    Field("text", "string", length=5),
    Field("count", "tinyint"),
    Field("rate", "decimal(4,2)"),
)


def collect_parsed_lines(spark, lines, *columns):
    lines_df = create_df(spark, "line_no bigint, line string", enumerate(lines, 2))
    return {
        line: tuple(values)
        for line, *values in parse_lines(lines_df, FIELDS)
        .select("line", *columns)
        .collect()
    }


def collect_numbered_lines(spark, path):
    return collect_sorted_rows(number_lines(read_lines(spark.read, str(path))))


def test_valid_lines_are_parsed_without_trimming(spark):
    expected = {
        "a,1,2": ("a", 1, 2),
        '"a,""b",+007,"1.005"\r': ('a,"b', 7, Decimal("1.01")),
        " é ,-128,-1.005": (" é ", -128, Decimal("-1.01")),
        ",0,0": ("", 0, 0),
        '"",0,0': ("", 0, 0),
        r"NA,\N,NULL": ("NA", None, None),
        '"NULL",0,0': (None, 0, 0),
        r"#a\,0,0": ("#a\\", 0, 0),
    }
    assert collect_parsed_lines(spark, expected, "text", "count", "rate") == expected
    assert set(collect_parsed_lines(spark, expected, "reason").values()) == {(None,)}


def test_invalid_lines_have_rejection_reason(spark):
    malformed_lines = [
        "",
        "\r",
        "a,1",
        "a,1,2,",
        'a"b,1,2',
        '"a"b,1,2',
        '"a,1,2',
        ' "a",1,2',
        'a,1,"2"\r\r',
    ]
    invalid_field_by_line = {
        "sixsix,1,2": "text",
        "a,,2": "count",
        "a,128,2": "count",
        "a,1.0,2": "count",
        "a, 1,x": "count",
        "a,1,99.995": "rate",
        "a,1,1e1": "rate",
        "a,1,2\r\r": "rate",
    }
    expected = dict.fromkeys(malformed_lines, ("malformed", None)) | {
        line: ("unfit", name) for line, name in invalid_field_by_line.items()
    }
    assert collect_parsed_lines(spark, expected, "reason", "unfit_field") == expected


def compute_expected_fields(record):
    """Return a record's fields, or None if quoting is malformed. A comma ends a field if its quote count is even."""
    raw_fields = [""]
    for char in record:
        if char == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    fields = [
        field[1:-1].replace('""', '"') if '"' in field else field
        for field in raw_fields
    ]
    quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    return (
        fields
        if all(
            '"' not in raw or raw == quoted
            for raw, quoted in zip(raw_fields, quoted_fields)
        )
        else None
    )


def test_random_lines_match_reference_parser(spark):
    rng = random.Random(4)
    tokens = [
        "a",
        ",",
        '"',
        '""',
        " ",
        "\t",
        "\r",
        "\\",
        "N",
        "#",
        "é",
        "\0",
        "\N{LINE SEPARATOR}",
        "\ufeff",
        "\uffff",
    ]

    def generate_field():
        return rng.choice(["{}", '"{}"']).format(
            "".join(rng.choices(tokens, k=rng.randrange(4)))
        )

    lines = [
        ",".join(generate_field() for _ in range(3)) + rng.choice(["", "\r"])
        for _ in range(20_000)
    ]
    lines_df = create_df(spark, "line_no bigint, line string", enumerate(lines, 2))
    for row in parse_lines(
        lines_df, [Field(name, "string") for name in "abc"]
    ).collect():
        fields = compute_expected_fields(row.line.removesuffix("\r"))
        if fields is None or len(fields) != 3:
            assert row.reason == "malformed", row
        else:
            assert row.reason is None, row
            assert [row.a, row.b, row.c] == [
                None if text == r"\N" else text for text in fields
            ]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines_by_file = {
        "a.csv": [f"a{'é' * (number % 9)}{number}" for number in range(1500)],
        "b.csv": ["header", "", "last"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    ordered_lines = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert collect_numbered_lines(session, tmp_path) == [
        (src_row, *line) for src_row, line in enumerate(ordered_lines, 1)
    ]


def test_same_named_files_in_different_directories_are_numbered_separately(
    spark, tmp_path
):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "export 1.csv").write_text(f"header\n{day}\n")
    expected = [(1, "header"), (2, "monday"), (1, "header"), (2, "tuesday")]
    assert [row[1:] for row in collect_numbered_lines(spark, tmp_path)] == [
        ("export 1.csv", *line) for line in expected
    ]


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"header\r\nrow\r\n"))
    assert collect_numbered_lines(spark, tmp_path / "a.csv.gz") == [
        (1, "a.csv.gz", 1, "header\r"),
        (2, "a.csv.gz", 2, "row\r"),
    ]


def test_restored_part_files_are_read_as_one_file(shuffling_spark, tmp_path):
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    lines = [
        (number, "in/out 5%.csv", number, f"line {number}") for number in range(1, 301)
    ]
    archived_df = create_df(
        shuffling_spark,
        "line_id bigint, file_name string, line_no bigint, line string",
        lines[::-1],
    )
    restore_files(archived_df, str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/*/part-*"))) > 1
    assert collect_numbered_lines(shuffling_spark, tmp_path / "files") == lines
