"""Builders for small test corpora. All texts, including the deliberately corrupted ones, are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba do fe gi ka lo mu né or pa qui ro sa tü ve wi".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Names that collide with the operators' output and intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    fingerprint component_id keep_id kept text_sha256 row block key size count tokens words votes label piece length ids
    start part digest _id _digest _row _word _source _size _block _position _range _pool __id a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "TWO  WORDS ",
    "É é İ ß \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ 檀澈",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here\x85or\x1chere",
    "nul\0inside \0 \0\0",
    "line\nline\n\n \nline\r\nline \n",
]


def generate_prose(rng, num_words):
    """Generate sentences of synthetic words, with a few sentences per line."""

    def generate_word():
        is_function_word = rng.random() < 0.3
        return (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    separators = (
        rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        for _ in range(num_words)
    )
    return (
        "".join(generate_word() + separator for separator in separators)
        .rstrip(",. \n")
        .capitalize()
        + "."
    )


def generate_low_quality_text(rng, num_words, corruption_type):
    """Generate prose and corrupt it in one of four ways."""
    words = generate_prose(rng, num_words).split()
    return [
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in (words[:20] * num_words)[:num_words]),
        " ".join(word for word in words[:4] for _ in range(num_words // 4)),
    ][corruption_type % 4]


def generate_labelled_texts(seed, count):
    """Generate (text, label) pairs. Every fifth text is low quality (label 0) and the rest are clean (label 1)."""
    rng = random.Random(seed)
    lengths = (rng.randrange(80, 300) for _ in range(count))
    return [
        (
            (generate_prose(rng, n), 1)
            if i % 5
            else (generate_low_quality_text(rng, n, i // 5), 0)
        )
        for i, n in enumerate(lengths)
    ]


def generate_edge_case_rows(seed=0, long_words=60_000):
    """Generate (doc_id, text) rows covering unusual and very long texts, extreme and null ids, and duplicates."""
    rng = random.Random(seed)
    long_text = generate_prose(rng, long_words)
    duplicate_text = generate_prose(rng, 60)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                "x" * 100_000,
                "x" * 70_000,
            ],
            start=9000,
        )
    )
    duplicate_rows = [
        (doc_id, duplicate_text) for doc_id in (2**63 - 2, 8000, 8000, None)
    ]
    return [*rows, (-(2**63), "lowest"), *duplicate_rows, (None, "lost")]


def create_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from the rows, with extra columns to expose column name collisions in operators."""
    return create_df(spark, schema, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
