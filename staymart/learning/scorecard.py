"""Scorecards: additive models that assign points to each feature value.

A single aggregation computes the target encoding (``evidence``) of every value. A regression then weights the
features, which needs one coefficient per feature rather than one per value, and therefore few passes. The fitted
model is a lookup table, regardless of feature cardinality, and rows are scored by joining against it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log,
    log1p,
    positive,
    zeroifnull,
)

from staymart.operators.codegen import codegen_break
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialise

LABEL = "label"

# Smoothing: shrink each value's mean label towards the global mean, as if it had this many extra average examples.
_PRIOR_EXAMPLES = 10

# Rounding removes floating-point noise caused by summation order across tasks, so that training is reproducible.
_DECIMALS = 4


@dataclass(frozen=True)
class Scorecard:
    """A row's score is ``base`` plus, for each feature, its weight times the ``evidence`` of the row's value."""

    base: float
    weights: dict[str, float]
    evidence: DataFrame | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column to the output of :func:`with_features`. Unseen values are treated as average."""
        points = (weight * col(feature) for feature, weight in self.weights.items())
        return _target_encode(df, self.evidence, self.weights).withColumn(
            "score", sum(points, lit(self.base))
        )


def with_features(
    rows: DataFrame, features: Mapping[str, Column], *keep_cols: Column | str
) -> DataFrame:
    """Select ``keep_cols`` and each feature cast to a string, treating null as a regular category."""
    feature_cols = (
        coalesce(value.cast("string"), lit("null")).alias(name)
        for name, value in features.items()
    )
    return codegen_break(rows.select(*keep_cols, *feature_cols))


def log_bucket(count: Column | str, per_doubling: int = 1) -> Column:
    """Bucket a count on a log scale, so that outliers add few categories. Negative counts return null."""
    return floor(log1p(count) * per_doubling / log(lit(2)) + 1e-9)


def fit_scorecard(
    examples: DataFrame,
    mean_label: float,
    estimator: Estimator,
    link: Callable[[Column], Column] = positive,
) -> Scorecard:
    """Fit on materialised ``examples`` of a label and features. ``link`` maps a mean label to the score scale."""
    features = [column for column in examples.columns if column != LABEL]
    smoothed_mean = (F.sum(LABEL) + _PRIOR_EXAMPLES * mean_label) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    evidence_col = F.round(
        link(smoothed_mean) - link(lit(mean_label)), _DECIMALS
    ).alias("evidence")
    grouped = examples.unpivot(LABEL, features, "feature", "value").groupBy(
        "feature", "value"
    )
    evidence = materialise(grouped.agg(evidence_col), "evidence")

    vector = array_to_vector(array(*features)).alias("features")
    model = estimator.fit(
        _target_encode(examples, evidence, features).select(LABEL, vector)
    )
    weights = dict(
        zip(features, model.coefficients.toArray().round(_DECIMALS).tolist())
    )
    return Scorecard(round(model.intercept, _DECIMALS), weights, evidence)


def _target_encode(
    rows: DataFrame, evidence: DataFrame, features: Iterable[str]
) -> DataFrame:
    """Replace each feature value with its target encoding from ``evidence``."""
    encoded = rows
    for feature in features:
        lookup = evidence.filter(col("feature") == feature).selectExpr(
            "value AS _value", "evidence AS _evidence"
        )
        encoded = lookup_join(
            encoded, lookup, {"_value": col(feature)}, key_source=rows
        )
        encoded = encoded.withColumn(feature, zeroifnull("_evidence")).drop("_evidence")
    return encoded
