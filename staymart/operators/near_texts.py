"""An exact edit-distance self-join that avoids all-pairs comparison in large groups.

Each text is assigned signatures such that any two texts within two edits are guaranteed to share one:

* in a small group, the group itself is the signature;
* otherwise a short text has one signature for each way of deleting up to two characters (FastSS);
* a long text would have too many of those, so it is split into thirds, as two edits leave one intact (Pass-Join).

Long texts with a common prefix all share a segment, so groups with many long texts use deletion signatures for them
too. Any remaining hot signatures are salted into blocks that can be processed by separate tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialise

MAX_EDIT_DISTANCE = 2
DEFAULT_BLOCK_SIZE = 1000

# Fraction of the texts sampled to detect hot signatures. Missing one affects performance, not correctness.
_SAMPLE_FRACTION = 0.02

_SMALL_GROUP_MAX_TEXTS = 12
_SMALL_GROUP_MAX_LONG_TEXTS = 500
_SHORT_TEXT_LENGTH = 40


def find_fuzzy_pairs(
    rows: DataFrame,
    group_col: str,
    text_col: str,
    key_col: str,
    block_texts: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return ``<key_col>_a, <key_col>_b, distance`` for each pair in a group whose texts are within two edits.

    ``block_texts`` is the target number of texts per block of a hot signature. It affects the plan, not the result.
    """
    rows = materialise(
        rows.select(group_col, text_col, key_col).toDF("group", "text", "key"), "texts"
    )
    group_sizes = rows.groupBy("group").agg(
        count("*").alias("group_size"),
        count_if(F.length("text") > _SHORT_TEXT_LENGTH).alias("long_texts"),
    )
    candidates = materialise(
        lookup_join(rows, group_sizes.filter("group_size > 1"), ["group"], "inner"),
        "grouped-texts",
    )

    pairs = _generate_candidate_pairs(candidates, block_texts)
    for side in ("a", "b"):
        aliased = candidates.selectExpr(
            *(f"`{column}` AS {column}_{side}" for column in rows.columns)
        )
        pairs = pairs.join(aliased, f"key_{side}")
    return (
        pairs.filter("group_a = group_b")
        .select(
            "key_a",
            "key_b",
            levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .toDF(f"{key_col}_a", f"{key_col}_b", "distance")
    )


def _generate_candidate_pairs(texts: DataFrame, block_texts: int) -> DataFrame:
    """Return key pairs that share a signature. Hot signatures are salted on the left and replicated on the right."""
    block_count = ceil(count("*") / (_SAMPLE_FRACTION * block_texts)).alias("blocks")
    estimates = (
        _explode_signatures(texts.sample(_SAMPLE_FRACTION, seed=1))
        .groupBy("signature")
        .agg(block_count)
    )
    hot_signatures = materialise(estimates.filter("blocks > 1"), "crowded-signatures")

    left = right = _explode_signatures(texts)
    join_keys = ["signature"]
    if not hot_signatures.isEmpty():
        with_block_counts = lookup_join(left, hot_signatures, join_keys).fillna(
            {"blocks": 1}
        )
        left = with_block_counts.withColumn("block", pmod(xxhash64("key"), "blocks"))
        right = with_block_counts.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        join_keys = [*join_keys, "block"]
    return (
        left.withColumnRenamed("key", "key_a")
        .join(right.withColumnRenamed("key", "key_b").hint("merge"), join_keys)
        .filter("key_a < key_b")
        .select("key_a", "key_b")
        .distinct()
    )


def _explode_signatures(texts: DataFrame) -> DataFrame:
    """Return a row per ``signature, key``. Signatures far outnumber texts, so they are hashed to shrink the shuffle."""
    length = F.length("text")
    signatures = (
        when(col("group_size") <= _SMALL_GROUP_MAX_TEXTS, array(lit(0).cast("bigint")))
        .when(
            (length <= _SHORT_TEXT_LENGTH)
            | (col("long_texts") > _SMALL_GROUP_MAX_LONG_TEXTS),
            _deletion_signatures(),
        )
        .when(
            length <= _SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE,
            concat(_deletion_signatures(), _substring_signatures()),
        )
        .otherwise(_substring_signatures())
    )
    exploded = texts.withColumn("own", explode(array_distinct(signatures)))
    return exploded.select(xxhash64("group", "own").alias("signature"), "key")


def _deletion_signatures() -> Column:
    """Hash each variant of the text with positions ``i < j`` deleted. A position past the end deletes nothing."""
    return expr("""
        flatten(transform(sequence(1, length(text) + 1), i ->
            transform(sequence(i + 1, length(text) + 2), j ->
                xxhash64(concat(substr(text, 1, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))))))
        """)


def _substring_signatures() -> Column:
    """Hash each substring that could be an unedited third of a text of equal length or up to two characters shorter."""
    return expr("""
        flatten(flatten(transform(sequence(length(text) - 2, length(text)), size ->
            transform(sequence(0, 2), part ->
                transform(sequence(-part, part), shift ->
                    xxhash64(size, part, substr(text, 1 + part * (size div 3) + shift, size div 3)))))))
        """)
