"""Strict numeric parsing. Malformed or out-of-range values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when, zeroifnull

from staymart.functions.text import is_blank

MONEY_TYPE = "decimal(38,2)"

# A cast alone would also accept exponents, tabs and line endings.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def rounded_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse a decimal string as an integer, rounding half away from zero. '9', '09' and ' 9.0' all yield 9."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(DECIMAL_PATTERN),
        trimmed.try_cast("decimal(20,0)").try_cast(data_type),
    )


def integer_or_default(text: Column | str, default: int) -> Column:
    """Parse with :func:`rounded_integer`, returning ``default`` for blank strings. Nulls are preserved."""
    return when(is_blank(text), default).otherwise(rounded_integer(text))


def add_counts(*columns: str, null_as_zero: bool = False) -> Column:
    """Add integer columns, casting to bigint to avoid overflow."""
    first, *rest = (col(column).cast("bigint") for column in columns)
    if null_as_zero:
        return sum(map(zeroifnull, rest), zeroifnull(first))
    return sum(rest, first)


def sum_money(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, returning 0 if all are null."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TYPE)
