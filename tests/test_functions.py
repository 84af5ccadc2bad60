"""Unit tests for column expressions. All names and card numbers are synthetic."""

import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import collate, collect_list, concat, lit, sort_array

from staymart.functions import folding
from staymart.functions.codes import decode, format_code, repair_code
from staymart.functions.dates import parse_date
from staymart.functions.folding import match_key, unaccented_lower
from staymart.functions.names import first_name, last_name
from staymart.functions.numbers import integer_or_default, rounded_integer
from staymart.functions.text import last_digits, trimmed_tail, word_count
from staymart.model import STAGING
from staymart.plans.fact import with_measures
from staymart.rules import COUNTRY_REPAIRS, SEGMENT_DISCOUNTS
from tests.samples import booking, create_table_df
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks column functions against a mapping of inputs to expected outputs."""

    def assert_outputs(expected, *functions, data_type="string"):
        input_df = create_df(
            spark, f"given {data_type}", [(value,) for value in expected]
        )
        rows = input_df.select(
            "given", *(function("given") for function in functions)
        ).collect()
        assert {
            row[0]: row[1] if len(functions) == 1 else tuple(row[1:]) for row in rows
        } == expected

    return assert_outputs


def test_name_parsing_strips_one_title_and_one_suffix(check):
    expected = {
        "Ana Silva": (2, "Ana", "Silva"),
        "Dr. Ana Silva": (3, "Ana", "Silva"),
        "Mrs Chloe Lee DDS": (4, "Chloe", "Lee"),
        "dr. Ana Silva md": (4, "Ana", "Silva"),
        "Prof. Dr. Eli Lee": (4, "Dr.", "Lee"),
        "Eli Lee Jr. MD": (4, "Eli", "Jr."),
        "Omar de la Cruz": (4, "Omar", "Cruz"),
        "Dr. Lee": (2, "Lee", "Lee"),
        "Ms\tAna Silva \t III": (4, "Ana", "Silva"),
        None: (None, None, None),
    }
    check(expected, word_count, first_name, last_name)


def test_name_parsing_keeps_words_resembling_titles_or_suffixes(check):
    expected = {
        "Drew Okafor": ("Drew", "Okafor"),
        "Missy Rajiv": ("Missy", "Rajiv"),
        "Miss. Ana Lee": ("Miss.", "Lee"),
        "Ben Lee Esq": ("Ben", "Esq"),
        " Dr. Ana Silva ": ("", ""),
        "Ana Silva MD\n": ("Ana", "MD\n"),
        "": ("", ""),
    }
    check(expected, first_name, last_name)


def test_last_digits_drops_non_digits_that_trimmed_tail_keeps(check):
    expected = {
        "****4322\r": ("322\r", "4322"),
        "**0042  ": ("0042", "0042"),
        "x7": ("x7", "7"),
        "****": ("****", ""),
        "12٣٤": ("12٣٤", "12"),
        None: (None, None),
    }
    check(expected, trimmed_tail, last_digits)


def test_rounded_integer_rounds_half_away_from_zero(check):
    check(
        {
            "9": 9,
            "09": 9,
            " 9.0 ": 9,
            "2.5": 3,
            "-2.5": -3,
            "+0.49": 0,
            "2147483647.4": 2**31 - 1,
        },
        rounded_integer,
    )


def test_rounded_integer_returns_null_for_invalid_input_or_overflow(check):
    check(
        dict.fromkeys(
            ["", " ", "NA", "1e2", "2\t", "1,000", "-", "2147483647.5", "9" * 60, None]
        ),
        rounded_integer,
    )


def test_integer_default_applies_only_to_blank_strings(check):
    check(
        {"": 0, "  ": 0, "2.0": 2, "NA": None, None: None},
        lambda text: integer_or_default(text, 0),
    )


def test_parse_date_accepts_only_valid_year_first_dates(check):
    invalid_dates = dict.fromkeys(
        [
            "2023-02-29",
            "04/07/2023",
            "2023",
            "2023-07-04 10:00",
            " 2023-07-04",
            "0000-1-1",
            "",
        ]
    )
    check(
        {"2024-02-29": date(2024, 2, 29), "2023-7-4": date(2023, 7, 4)} | invalid_dates,
        parse_date,
    )


def test_stay_dates_are_derived_from_arrival_lead_time_and_nights(spark):
    date_columns = (
        "arrival_date_year",
        "arrival_date_month",
        "arrival_date_day_of_month",
        "lead_time",
    )
    night_columns = ("stays_in_weekend_nights", "stays_in_week_nights")
    expected = {
        (2015, "July", 1, 0, 0, 0): (
            date(2015, 7, 1),
            date(2015, 7, 1),
            date(2015, 7, 1),
        ),
        (2016, "FEBRUARY", 28, 59, 1, 1): (
            date(2016, 2, 28),
            date(2015, 12, 31),
            date(2016, 3, 1),
        ),
        (2016, "december", 30, 366, 2, 3): (
            date(2016, 12, 30),
            date(2015, 12, 30),
            date(2017, 1, 4),
        ),
        (2016, "May", 1, None, 1, None): (date(2016, 5, 1), None, None),
        (2016, "May", 1, 2**31 - 1, 2**31 - 1, 1): (date(2016, 5, 1), None, None),
        (2015, "February", 30, 1, 0, 1): (None, None, None),
        (2015, "Jul", 1, 1, 0, 1): (None, None, None),
    }
    bookings = [
        booking(i, **dict(zip(date_columns + night_columns, values)))
        for i, values in enumerate(expected)
    ]
    result_df = with_measures(create_table_df(spark, STAGING, bookings))
    dates = [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "src_row", "arrival_date", "booking_date", "departure_date"
        )
    ]
    assert dates == list(expected.values())


def test_agent_codes_are_padded_or_truncated(check):
    check(
        {9: "AG009", 240: "AG240", 1234: "AG123", None: None},
        lambda id_: format_code(id_, "AG", 3),
        data_type="int",
    )


def test_country_repair_leaves_unknown_codes_unchanged(check):
    expected = {
        "CN": "CHN",
        "cn": "CHN",
        "TMP": "TLS",
        "": None,
        "ZZZ": "ZZZ",
        "CN ": "CN ",
        None: None,
    }
    check(expected, lambda code: repair_code(code, COUNTRY_REPAIRS))


def test_decode_returns_default_for_unmapped_codes(check):
    expected = {
        "Complementary": 1,
        "aviatión": Decimal("0.20"),
        "Direct ": 0,
        "Wholesale": 0,
        None: 0,
    }
    check(expected, lambda name: decode(name, SEGMENT_DISCOUNTS, Decimal("0.00")))


def get_decomposable_characters():
    return [
        char
        for char in map(chr, range(0x110000))
        if unicodedata.normalize("NFKD", char) != char
    ]


def test_unaccented_lower_keeps_letters_that_match_key_normalizes(check):
    expected = {
        "Hôtel BJØRN": ("hotel bjørn", "hotel bjorn"),
        "Straße ": ("straße ", "strasse "),
        None: (None, None),
    }
    check(expected, unaccented_lower, match_key)


def test_unaccented_lower_decomposes_characters_in_all_scripts(check):
    def strip_accents(text):
        return "".join(
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char)[0] != "M"
        )

    decomposable_chars = (
        char
        for char in get_decomposable_characters()
        if unicodedata.normalize("NFD", char) != char
    )
    check(
        {char: strip_accents(char.lower()) for char in decomposable_chars},
        unaccented_lower,
    )


def test_match_key_grouping_matches_unicode_collation(spark):
    words = """
        José Jose Jóse Joses Bjørn Bjorn Łódź Lodz Straße Strasse Ærø Aero Œuvre Oeuvre Nguyễn Nguyen Đà Da İzmir Izmir
        Ёлка Елка Йод Иод Οδός Οδοσ Ｌｅｅ Lee がく かく 檀澈 檀砚 שָׁלוֹם שלום
        김민준 أحمد احمد ﬁona fiona Ĳssel IJssel さくら サクラ ज़रा जरा கௌரி ไก่ ไก
    """.split()
    words += [
        f"Ana{sep}Lee"
        for sep in ("", " ", "  ", "\t", "-", "\N{NO-BREAK SPACE}", "\N{SOFT HYPHEN}")
    ]
    words += [word.upper() for word in words] + [
        "",
        "\0",
        *get_decomposable_characters(),
    ]
    # All ASCII pairs, with and without a soft hyphen, which the collation ignores but which bypasses the fast path.
    words += [
        chr(a) + sep + chr(b)
        for a in range(128)
        for b in range(128)
        for sep in ("", "\N{SOFT HYPHEN}")
    ]
    texts = {
        *words,
        *(
            unicodedata.normalize(form, word)
            for word in words
            for form in ("NFC", "NFD", "NFKD")
        ),
    }
    df = create_df(spark, "text string", [(text,) for text in texts])

    def collect_groups(key):
        return collect_sorted_rows(
            df.groupBy(key).agg(sort_array(collect_list("text")).alias("texts")),
            "texts",
        )

    assert collect_groups(match_key("text")) == collect_groups(
        collate("text", "UNICODE_CI_AI")
    )


def test_match_key_skips_collator_for_accented_latin_text(check, monkeypatch):
    monkeypatch.setattr(folding, "_spelled", lambda sort_key: lit("collated"))
    check(
        {
            "Hôtel BJØRN": "hotel bjorn",
            "Łódź": "lodz",
            "Jose\u0301 ": "jose ",
            "Straße": "collated",
        },
        match_key,
    )


def test_match_key_fast_path_matches_collator_for_all_latin_pairs(spark):
    code_points = (*range(0x180), *range(0x300, 0x370))
    chars_df = create_df(
        spark, "a string", [(chr(code_point),) for code_point in code_points]
    )
    text = concat("a", "b")
    collator_input = concat(lit("\N{SOFT HYPHEN}"), text)
    assert (
        collect_sorted_rows(
            chars_df.crossJoin(chars_df.toDF("b")).filter(
                match_key(text) != match_key(collator_input)
            )
        )
        == []
    )
