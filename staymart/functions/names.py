"""Extract first and last names from a full name that may include a title or suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from staymart.functions.text import first_word, last_word

# Regex patterns for leading titles and trailing suffixes.
TITLES = (r"Mr\.?", r"Mrs\.?", r"Ms\.?", "Miss", r"Dr\.?", r"Prof\.?", "Sir", "Madam")
SUFFIXES = (r"Jr\.?", r"Sr\.?", "II", "III", "IV", "MD", "PhD", "DVM", "DDS", r"Esq\.")

_WHITESPACE_PATTERN = r"[\s\p{Z}]++"
_LEADING_TITLE = rf"(?i)\A(?:{'|'.join(TITLES)}){_WHITESPACE_PATTERN}"
_TRAILING_SUFFIX = rf"(?i){_WHITESPACE_PATTERN}(?:{'|'.join(SUFFIXES)})\z"


def first_name(name: Column | str) -> Column:
    """Strip one leading title and return the first word. The input is not trimmed, so a leading space yields ''."""
    return first_word(regexp_replace(name, _LEADING_TITLE, ""))


def last_name(name: Column | str) -> Column:
    """Strip one trailing suffix and return the last word. The input is not trimmed, so a trailing space yields ''."""
    return last_word(regexp_replace(name, _TRAILING_SUFFIX, ""))
