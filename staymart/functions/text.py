"""Extract words, digits and suffixes from strings. U+0020 is the only word delimiter, and nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    right,
    substring_index,
    trim,
)


def is_blank(text: Column | str) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return trim(text) == ""


def first_word(text: Column | str) -> Column:
    return substring_index(text, " ", 1)


def last_word(text: Column | str) -> Column:
    return substring_index(text, " ", -1)


def word_count(text: Column | str) -> Column:
    """Return the number of spaces plus one, so leading, trailing and repeated spaces also count."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def last_digits(text: Column | str, count: int = 4) -> Column:
    """Return the last ``count`` digits as a string, keeping leading zeros and ignoring masks and hidden characters."""
    return right(extract_digits(text), lit(count))


def trimmed_tail(text: Column | str, count: int = 4) -> Column:
    """Trim spaces and return the last ``count`` characters. A trailing carriage return remains in the result."""
    return right(trim(text), lit(count))
