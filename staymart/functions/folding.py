"""String comparison keys that ignore case, accents and Unicode composition but are sensitive to whitespace.

Equality follows Spark's ``UNICODE_CI_AI`` collation for all scripts. Grouping by a collated column would require a
sort that calls the collator on every comparison, with all tasks on an executor contending for one collator. Instead,
each value is normalised to an uncollated string that supports hashing, joins and partial aggregation. Plain ASCII is
just lowercased. Other text is converted to its sort key, with ASCII collation weights mapped back to their characters.
Common accented letters have fixed mappings, so they are translated without calling the collator.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    decode,
    encode,
    length,
    lit,
    octet_length,
    reflect,
    regexp_like,
    regexp_replace,
    translate,
    when,
)

COLLATION = "UNICODE_CI_AI"

# Only printable ASCII and whitespace. The collation ignores the other ASCII control characters.
_ASCII_RUN_PATTERN = r"[\x20-\x7E\x09-\x0D]*+"
_ASCII_ONLY_PATTERN = rf"\A{_ASCII_RUN_PATTERN}\z"

# Accented Latin letters and combining accents. Within this set and plain ASCII, weights are context-independent.
_ACCENT_CODE_POINTS = (*range(0xC0, 0x180), *range(0x300, 0x330))


def match_key(text: Column | str) -> Column:
    """Build a key that matches if and only if the strings are equal under the collation. Nulls are preserved."""
    latin_pattern, source_chars, replacement_chars = _latin_translation()
    return (
        when(regexp_like(text, lit(_ASCII_ONLY_PATTERN)), F.lower(text))
        .when(
            regexp_like(text, lit(latin_pattern)),
            translate(text, source_chars, replacement_chars),
        )
        .otherwise(_spelled(_sort_key(text)))
    )


def unaccented_lower(text: Column | str) -> Column:
    """Lowercase the text, apply canonical decomposition (NFD) and strip combining marks. No letters are dropped."""
    lower = F.lower(text)
    normaliser = lit("com.ibm.icu.text.Normalizer")
    decomposed = reflect(
        normaliser, lit("decompose"), coalesce(lower, lit("")), lit(False)
    )
    return when(
        octet_length(text) > length(text), regexp_replace(decomposed, r"\p{M}", "")
    ).otherwise(lower)


def _sort_key(text: Column | str) -> Column:
    collation_key, expr_utils = _get_catalyst_handles()
    return Column(
        expr_utils.column(
            collation_key(expr_utils.expression(collate(text, COLLATION)._jc))
        )
    )


def _spelled(sort_key: Column) -> Column:
    """Encode each one- or two-byte weight as a single character, then map ASCII weights back to their characters."""
    weights = _ascii_weights()
    lead_bytes = "".join(
        sorted(
            {rf"\x{weight[0]:02X}" for weight in weights.values() if len(weight) == 2}
        )
    )
    widened = regexp_replace(
        decode(sort_key, "ISO-8859-1"), f"(?s)(?=(.))[{lead_bytes}]?(.)", "\0\1$1$2"
    )
    encoded_weights = "".join(
        bytes([0, 1, weight[0], weight[-1]]).decode("utf-32-be")
        for weight in weights.values()
    )
    return translate(
        decode(encode(widened, "ISO-8859-1"), "UTF-32"),
        encoded_weights,
        "".join(weights),
    )


@cache
def _ascii_weights() -> dict[str, bytes]:
    """Map plain ASCII characters to collation weights. The last entry maps '' to the sort key's zero terminator."""
    return _collation_weights(string.printable.lower()) | {"": b"\0"}


@cache
def _latin_translation() -> tuple[str, str, str]:
    """Return the regex and ``translate`` arguments for text whose characters collate as ASCII or are ignorable."""
    by_weight = {
        _ascii_weights()[letter]: letter for letter in string.ascii_lowercase
    } | {b"": ""}
    char_map = {
        char: by_weight[weight]
        for char, weight in _collation_weights(map(chr, _ACCENT_CODE_POINTS)).items()
        if weight in by_weight
    }
    runs = [
        [char for _, char in run]
        for _, run in groupby(enumerate(char_map), lambda item: ord(item[1]) - item[0])
    ]
    accent_ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    pattern = rf"\A{_ASCII_RUN_PATTERN}(?:[{accent_ranges}]{_ASCII_RUN_PATTERN})*+\z"
    # translate() drops characters that have no corresponding replacement, so ignorable characters must come last.
    chars = "".join(sorted(char_map, key=lambda char: not char_map[char]))
    return (
        pattern,
        string.ascii_uppercase + chars,
        string.ascii_lowercase + "".join(map(char_map.get, chars)),
    )


def _collation_weights(chars: Iterable[str]) -> dict[str, bytes]:
    jvm_spark = SparkContext._jvm.org.apache.spark
    factory = jvm_spark.sql.catalyst.util.CollationFactory
    to_utf8 = jvm_spark.unsafe.types.UTF8String.fromString
    get_sort_key = factory.getCollationKeyBytes
    collation_id = factory.collationNameToId(COLLATION)
    return {
        char: bytes(get_sort_key(to_utf8(char), collation_id))[:-1] for char in chars
    }


@cache
def _get_catalyst_handles():
    """Return JVM handles for collation keys, which Spark uses in hash joins but does not expose as a SQL function."""
    jvm_sql = SparkContext._jvm.org.apache.spark.sql
    return jvm_sql.catalyst.expressions.CollationKey, jvm_sql.classic.ExpressionUtils
