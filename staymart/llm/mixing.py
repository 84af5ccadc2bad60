"""Temperature-based source mixing: smooth the token shares, then sample documents to match within a token budget.

A source's weight is its token share raised to an exponent, then normalised. An exponent of one preserves the corpus
distribution, and zero gives uniform weights. Lowering it increases both the mixture's entropy and the number of epochs
over the smallest source, so either constraint can be solved by bisection.

Each source is hash-partitioned into blocks, which are read in a new order every epoch until the source's token quota
is reached. A source with n documents has about sqrt(n) blocks, so no task sorts more than about sqrt(n) items,
however skewed the source sizes are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    xxhash64,
)

from staymart.llm.copies import with_duplicate_index
from staymart.llm.corpus import WORD_PATTERN, temp_column_names, text_or_empty
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialise

_BISECTIONS = 50


def estimate_token_count() -> Column:
    """Estimate the token count without a tokenizer, as the word count plus one end-of-document token."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    token_count: Column | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of sources, returning one full row per draw. A document may be drawn zero or more times.

    Weights are smoothed until their entropy is ``target_entropy`` times that of uniform weights, subject to a limit
    of ``max_epochs`` epochs per source. ``budget`` is the mixture size in tokens and defaults to the corpus size.
    Each source meets its quota to within half a document, and the draw counts of its documents differ by at most one.
    The following columns are added, replacing any existing columns with the same names:

    - ``n_tokens``: the value of ``token_count`` (default :func:`estimate_token_count`), with a minimum of one.
    - ``source_weight`` and ``epoch``: the sampling weight and the number of previous draws of the document.
    - ``mix_block`` and ``mix_order``: the training order. Each block has about ``block_tokens`` tokens, contains the
      sources in proportion to their weights, and is shuffled internally.

    A null ``source`` is treated as a separate source, and null text as empty. Duplicate rows and rows with a null
    ``doc_id`` are sampled normally. Empty input gives empty output. The sample depends on the seed, not partitioning.
    """
    (
        source_col,
        size_col,
        block_col,
        hash_col,
        n_blocks_col,
        offset_col,
        plan_col,
        dup_col,
    ) = temp_column_names(
        documents, "source", "size", "block", "draw", "blocks", "before", "plan", "copy"
    )
    sized_docs = with_duplicate_index(
        documents, dup_col, ["doc_id"], ["source", text_or_empty()]
    ).withColumns(
        {
            source_col: coalesce(
                concat(lit("="), col("source").cast("string")), lit("")
            ),
            size_col: greatest(
                (estimate_token_count() if token_count is None else token_count).cast(
                    "bigint"
                ),
                lit(1),
            ),
            hash_col: xxhash64(lit(seed), "doc_id", text_or_empty(), dup_col),
        }
    )
    sizes = materialise(sized_docs.select(source_col, size_col, hash_col), "mix-sizes")
    totals = sizes.groupBy(source_col).agg(
        F.sum(size_col).alias("tokens"), ceil(sqrt(F.count("*"))).alias(n_blocks_col)
    )
    totals = materialise(totals, "mix-sources")

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            totals.select(source_col, n_blocks_col),
            [source_col],
            "inner",
            key_source=sizes,
        )
        return joined.withColumn(block_col, pmod(hash_col, n_blocks_col))

    blocks = (
        assign_blocks(sizes)
        .groupBy(source_col, block_col)
        .agg(F.sum(size_col).alias("block_size"))
    )
    quotas = _compute_quotas(totals, target_entropy, max_epochs, budget, block_tokens)
    block_epochs = materialise(
        _explode_block_epochs(
            blocks.join(quotas, source_col), source_col, block_col, plan_col, seed
        ),
        "mix-readings",
    )

    block_window = (
        Window.partitionBy(source_col, block_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = assign_blocks(sized_docs).withColumn(
        offset_col, F.sum(size_col).over(block_window) - col(size_col)
    )
    plan = col(plan_col)
    quota_fraction = (plan.start + col(offset_col) + col(size_col) / 2) / plan.quota
    output_columns = {
        "n_tokens": col(size_col),
        "source_weight": plan.weight,
        "epoch": plan.epoch,
        "mix_block": floor(quota_fraction * plan.mix_blocks),
        "mix_order": xxhash64(hash_col, plan.epoch),
    }
    sampled = with_offsets.join(block_epochs, [source_col, block_col]).filter(
        quota_fraction < 1
    )
    return sampled.withColumns(output_columns).drop(
        source_col,
        size_col,
        block_col,
        hash_col,
        n_blocks_col,
        offset_col,
        plan_col,
        dup_col,
    )


def draw_mixture(
    documents: DataFrame, target_entropy: float = 0.98, max_epochs: float = 4.0
) -> DataFrame:
    """Return the rows sampled by :func:`mix_sources`, with exactly the columns of ``documents``."""
    wrapped = documents.select("doc_id", "source", "text", struct("*").alias("row"))
    return mix_sources(wrapped, target_entropy, max_epochs).select("row.*")


def choose_exponent(
    source_sizes: Mapping[int, int],
    target_entropy: float,
    max_epochs: float,
    budget: int,
) -> float:
    """Return the largest exponent that meets the entropy target, raised if needed to stay within ``max_epochs``.

    ``source_sizes`` maps each token count to the number of sources of that size.
    """
    sizes, counts = np.array(sorted(source_sizes.items()), float).T
    if budget > max_epochs * (sizes @ counts):
        raise ValueError(
            f"A budget of {budget} tokens takes more than {max_epochs} epochs of the whole corpus."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy >= target_entropy * math.log(counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(is_within_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` that satisfies ``predicate``, which must be true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(_BISECTIONS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _compute_quotas(
    totals: DataFrame,
    entropy: float,
    max_epochs: float,
    budget: int | None,
    block_tokens: int,
) -> DataFrame:
    """Add each source's ``weight`` and token ``quota``, and the total number of ``mix_blocks``."""
    # Safe to collect: t tokens yield at most sqrt(2t) distinct sizes, regardless of the number of sources.
    source_sizes = dict(totals.groupBy("tokens").count().collect()) or {budget or 1: 1}
    budget = (
        sum(size * count for size, count in source_sizes.items())
        if budget is None
        else budget
    )
    exponent = choose_exponent(source_sizes, entropy, max_epochs, budget)
    weight = F.pow("tokens", exponent) / math.fsum(
        size**exponent * count for size, count in source_sizes.items()
    )
    quota = F.round(weight * budget).cast("bigint")
    mix_blocks = lit(math.ceil(budget / block_tokens))
    return totals.withColumns(
        {"weight": weight, "quota": quota, "mix_blocks": mix_blocks}
    ).filter("quota > 0")


def _explode_block_epochs(
    blocks: DataFrame, source_col: str, block_col: str, plan_col: str, seed: int
) -> DataFrame:
    """Return one row per block and epoch whose ``start``, the source's cumulative token offset, is below its quota."""
    epochs = blocks.withColumn(
        "epoch", expr("explode(sequence(0, int((quota - 1) div tokens)))")
    )
    epoch_window = Window.partitionBy(source_col, "epoch").orderBy(
        xxhash64(lit(seed), source_col, "epoch", block_col)
    )
    start = (
        col("epoch") * col("tokens")
        + F.sum("block_size").over(epoch_window)
        - col("block_size")
    )
    within_quota = epochs.withColumn("start", start).filter("start < quota")
    return within_quota.select(
        source_col,
        block_col,
        struct("epoch", "start", "quota", "weight", "mix_blocks").alias(plan_col),
    )
