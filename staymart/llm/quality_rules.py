"""Quality filtering by weak supervision: rules vote or abstain, and their accuracy is estimated from their agreement.

No single rule rejects a document. Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on
good and bad documents without labels. The votes are then combined into a posterior probability. Rows are processed
only with built-in DataFrame functions. Fitting needs just the count of each vote pattern, and r rules produce at
most 3 ** r patterns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from staymart.llm.corpus import WORD_PATTERN, bind, select_id_and_text
from staymart.sources.scratch import materialise

GOOD, ABSTAIN, BAD = 1, 0, -1

# Characters that are common in markup, code and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as be on
    le la les de des du et un une en est que qui pour dans
    der die das und den dem ein eine ist zu von mit nicht auf im
    el los las y del una es por con para no se al
""".split()

_MAX_RULES = 12
_REPEAT_WINDOW = 3

# Prior pseudo-counts: every estimate starts from, and is smoothed towards, eight correct votes out of ten.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MOST_ITERATIONS, _SETTLED = 200, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates over :func:`measure_texts` columns. Abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        good="n_letters > 0.9 * word_chars",
        bad="n_letters < 0.75 * word_chars",
    ),
    Rule(
        "real_words",
        good="n_letterless_words < 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "capitals",
        good="n_capitals < 0.15 * n_letters",
        bad="n_capitals > 0.5 * n_letters",
    ),
    Rule(
        "stop_words",
        good="n_stop_words > 0.1 * n_words",
        bad="n_words >= 30 AND n_stop_words < 0.05 * n_words",
    ),
    Rule(
        "sentence_ends",
        good="n_ended_lines > 0.8 * n_lines",
        bad="n_ended_lines < 0.3 * n_lines",
    ),
    Rule(
        "repeated_lines",
        good="n_lines >= 5 AND n_dup_lines = 0",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_words",
        good="n_repeat_words < 0.15 * n_words",
        bad="n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "word_length",
        good="word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """A label model holding the prior probability of a good document and each rule's per-class accuracy."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio, or zero if the rule abstains or is no better than chance."""
        sensitivity = self.right_on_good[rule_index]
        specificity = self.right_on_bad[rule_index]
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def posterior(self, votes: Sequence[int]) -> float:
        return 1 / (
            1
            + math.exp(
                -self._prior()
                - sum(self.evidence(*rule_vote) for rule_vote in enumerate(votes))
            )
        )

    def posterior_column(self, votes: Column) -> Column:
        log_odds = lit(self._prior())
        for rule_index in range(len(self.right_on_good)):
            log_odds += lit(
                [self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))

    def _prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the :func:`measure_texts` columns plus ``votes, quality, base_failed, kept`` for each row.

    ``votes`` has one entry per rule, and ``quality`` is the posterior probability of a good document. A document is
    kept if ``quality`` meets the threshold, unless ``base_failed`` flags too few words or too many repeated words.

    Null or empty text has no words, so it fails. Texts are never truncated. Duplicate rows and rows with a null id
    are scored and included in the fit as usual. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Between 1 and {_MAX_RULES} rules can vote.")
    with_votes = measure_texts(documents).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    with_votes = materialise(with_votes, "rule-votes")
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    quality = fit_vote_model(pattern_counts, len(rules)).posterior_column(col("votes"))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    scored = with_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def fit_vote_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> VoteModel:
    """Fit the model by EM from the document count of each vote pattern, starting with equally weighted rules."""

    def estimate_rate(successes: float, failures: float) -> float:
        return (successes + _PRIOR_RIGHT) / (successes + failures + _PRIOR_VOTES)

    def estimate_accuracies(
        class_counts: Mapping[tuple[int, ...], float], label: int
    ) -> tuple[float, ...]:
        def count_votes(rule_index: int, vote: int) -> float:
            return math.fsum(
                count
                for votes, count in class_counts.items()
                if votes[rule_index] == vote
            )

        return tuple(
            estimate_rate(count_votes(i, label), count_votes(i, -label))
            for i in range(rule_count)
        )

    # Low-quality documents pass most rules and fail only a few, so each BAD vote halves the initial posterior.
    posteriors = {votes: 0.5 ** votes.count(BAD) for votes in pattern_counts}
    for _ in range(_MOST_ITERATIONS):
        good_counts = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        good_share = estimate_rate(
            math.fsum(good_counts.values()), math.fsum(bad_counts.values())
        )
        model = VoteModel(
            good_share,
            estimate_accuracies(good_counts, GOOD),
            estimate_accuracies(bad_counts, BAD),
        )
        prev_posteriors, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < _SETTLED
            for votes in pattern_counts
        ):
            break
    return model


def measure_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text metrics available to rules, computed in one scan without a shuffle.

    ``word_chars`` counts the code points in words. Lines are split on line feeds, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    trigram that occurs more than once in the text, including its first occurrence.
    """
    text, words, lines, rare_chars = map(col, ("text", "words", "lines", "rare"))
    text_parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip the most common characters so that later regexes scan much less text.
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("rare"),
    )
    word_chars = length(concat_ws("", words))
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": _count_characters(rare_chars, f"[{SYMBOLS}]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_ended_lines": size(
            F.filter(lines, lambda line: right(line, lit(4)).rlike(r"[.!?…\"”»]\s*$"))
        ),
        "n_letters": word_chars - _count_characters(rare_chars, r"[^\p{L}\p{M}]"),
        "n_capitals": _count_characters(rare_chars, r"\p{Lu}"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
    }
    # A generator is evaluated once per row, whereas the optimiser may inline a projection into each of its uses.
    parsed = select_id_and_text(documents).select(
        "doc_id", "text", inline(array(text_parts))
    )
    return parsed.select(
        "doc_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting and comparing adjacent entries.

    Integers sort much faster than strings, so each n-gram is first encoded with its hash in the high bits and its
    start index in the low bits. Only n-grams with a duplicate hash are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    encoded_ngrams = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW), encode_ngram
    )
    candidates = _filter_repeated_items(
        encoded_ngrams, lambda encoded: shiftright(encoded, 32)
    )
    repeated = _filter_repeated_items(
        transform(candidates, decode_ngram), lambda candidate: candidate.text
    )
    return when(
        size(words) > _REPEAT_WINDOW,
        bind(sort_array(repeated.start), count_covered_words),
    ).otherwise(0)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return bind(sort_array(items), keep_adjacent_duplicates)
