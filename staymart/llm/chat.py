"""Deduplicate logged conversations and format them for training.

A service that logs the full history with every request stores a snapshot of the conversation for each turn. Snapshots
are detected with a rolling hash: a conversation is a snapshot if its final hash matches a prefix of another. An
anti-join leaves the maximal conversations, and only their texts are shuffled and rendered.

Turns are rows of ``conv_id, turn, role, text``. To handle skew they are processed in *parts*, ranges of turn numbers,
so that even a conversation with a third of all rows is never collected in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from staymart.llm.corpus import bind, text_or_empty, exclude_ids
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialise

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_PART_KEY = ["conv_id", "part"]
_NULL_TURN_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the roles that the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as ``conv_id, part, n_turns, text, spans``.

    A conversation whose turn numbers are below ``part_turns`` is one row, with part zero. A longer one is split into
    parts whose texts concatenate to the full text. ``spans`` gives each turn's ``role``, whether it is ``trained``,
    and the code point range ``[start, stop)`` of its text and end marker within the row's text. Texts are never
    escaped or altered and may contain the markers themselves, so always take turn boundaries from the spans.

    Conversations are compared by their ordered roles and texts, and among duplicates the smallest ``conv_id`` is kept.
    Duplicate rows count once. Turns with the same number are ordered by content hash, and turns with a null number
    sort last in part zero. A null text is treated as empty, a null role as ``unknown``, and rows with a null
    ``conv_id`` form one conversation that is always rendered. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    cleaned = _normalize_turns(turns, part_turns)
    digests = materialise(
        cleaned.dropna(subset="conv_id")
        .select(*_PART_KEY, "turn", "digest")
        .distinct(),
        "turn-digests",
    )
    snapshot_ids = (
        digests.select("conv_id")
        .distinct()
        .join(_find_maximal_conversations(digests), "conv_id", "anti")
    )
    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    return _render(
        exclude_ids(cleaned, snapshot_ids)
        .groupBy(*_PART_KEY)
        .agg(sorted_turns.alias("turns")),
        template,
    )


def _normalize_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    turn_number = col("turn").cast("bigint")
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    content = concat_ws(":", length(role), role, text_or_empty())
    return turns.select(
        "conv_id",
        floor(greatest(turn_number, lit(0)) / part_turns).alias("part"),
        coalesce(turn_number, lit(_NULL_TURN_SENTINEL)).alias("turn"),
        role.alias("role"),
        text_or_empty().alias("text"),
        unhex(substring(sha2(content, 256), 1, 32)).alias("digest"),
    )


def _find_maximal_conversations(digests: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` for each distinct conversation that is not a proper prefix of another.

    The rolling hash is a running sum of 88-bit terms, each derived from a turn's content and position. Unlike a hash
    chain, a sum can be computed part by part.
    """
    indexed = _with_prefix_sum(digests, lit(1), "place")
    high = xxhash64("place", "digest")
    low = pmod(xxhash64("digest", "place"), lit(1 << 24))
    terms = materialise(
        indexed.withColumn("term", high.cast("decimal(19, 0)") * (1 << 24) + low),
        "turn-terms",
    )

    prefix_hashes = (
        _with_prefix_sum(terms, col("term"), "hash")
        .filter("place > 0")
        .select("place", "hash")
        .distinct()
    )
    final_hashes = terms.groupBy("conv_id").agg(
        count("*").alias("place"), F.sum("term").alias("hash")
    )
    deduplicated = final_hashes.groupBy("place", "hash").agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduplicated.join(prefix_hashes, ["place", "hash"], "anti").select("conv_id")


def _with_prefix_sum(turns: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per conversation, over earlier turns in this and all earlier parts."""
    preceding = (Window.unboundedPreceding, -1)
    part_totals = turns.groupBy(*_PART_KEY).agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy("conv_id").orderBy("part").rowsBetween(*preceding)
    )
    part_offsets = materialise(
        part_totals.select(*_PART_KEY, offset.alias("carried")).dropna(), "later-parts"
    )
    local_sum = F.sum(value).over(
        Window.partitionBy(*_PART_KEY).orderBy("turn", "digest").rowsBetween(*preceding)
    )
    summed = lookup_join(turns, part_offsets, _PART_KEY).withColumn(
        output_col, local_sum
    )
    return summed.withColumn(
        output_col, zeroifnull(output_col) + zeroifnull("carried")
    ).drop("carried")


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.after_text))

    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.before_role), turn.role, lit(template.after_role))
        return concat(header, render_body(turn), lit(template.between_turns))

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            stop = offsets[index + 1] - len(template.between_turns)
            return struct(
                turn.role.alias("role"),
                turn.role.isin(*template.trained_roles).alias("trained"),
                (stop - length(render_body(turn))).alias("start"),
                stop.alias("stop"),
            )

        return transform("turns", build_span)

    def append_offset(offsets: Column, turn: Column) -> Column:
        return array_append(
            offsets, element_at(offsets, -1) + length(render_turn(turn))
        )

    return parts.select(
        *_PART_KEY,
        size("turns").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        bind(aggregate("turns", array(lit(0)), append_offset), build_spans).alias(
            "spans"
        ),
    )
