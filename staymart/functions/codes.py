"""Decode, correct and format short codes. Comparisons are case- and accent-insensitive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lpad,
    try_element_at,
    when,
)

from staymart.functions.folding import match_key


def is_code(code: Column | str, *known_codes: str) -> Column:
    """Return whether the code is one of the ASCII ``known_codes``, or null for a null code."""
    return match_key(code).isin(*(known_code.lower() for known_code in known_codes))


def decode(
    code: Column | str, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up a code in ``mapping``. Unmapped and null codes return ``default``, a literal or a column."""
    entries = (
        lit(item) for key, value in mapping.items() for item in (key.lower(), value)
    )
    return coalesce(try_element_at(create_map(*entries), match_key(code)), lit(default))


def repair_code(code_col: str, corrections: Mapping[str, str]) -> Column:
    """Correct known invalid codes and convert empty strings to null. Other codes are unchanged."""
    return when(col(code_col) != "", decode(code_col, corrections, col(code_col)))


def format_code(number_col: str, prefix: str, width: int) -> Column:
    """Zero-pad or truncate a number to ``width`` and prepend ``prefix``. For display only: codes may collide."""
    return concat(lit(prefix), lpad(col(number_col).cast("string"), width, "0"))
