"""Predict booking cancellation probability with a log-odds scorecard."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, log

from staymart.functions.bookings import booked_nights, parse_column
from staymart.functions.folding import match_key
from staymart.learning.scorecard import (
    LABEL,
    Scorecard,
    fit_scorecard,
    log_bucket,
    with_features,
)
from staymart.sources.scratch import materialise

_CATEGORICAL_COLUMNS = (
    "hotel",
    "country",
    "market_segment",
    "distribution_channel",
    "deposit_type",
    "customer_type",
)
_COUNT_COLUMNS = (
    "lead_time",
    "adults",
    "required_car_parking_spaces",
    "total_of_special_requests",
)


def _build_features() -> dict[str, Column]:
    """Build features known at booking time. Status, assigned room and later changes would cause target leakage."""
    return {
        **{column: match_key(column) for column in _CATEGORICAL_COLUMNS},
        **{column: log_bucket(column, per_doubling=2) for column in _COUNT_COLUMNS},
        "cancelled_before": col("previous_cancellations") > 0,
        "stayed_before": col("previous_bookings_not_canceled") > 0,
        "nights": log_bucket(booked_nights()),
        "waited": col("days_in_waiting_list") > 0,
        "by_agent": parse_column("agent").isNotNull(),
    }


def train_cancellation_model(history: DataFrame) -> Scorecard:
    """Fit a scorecard of cancellation log odds on bookings with a known outcome."""
    label = (col("is_canceled") != 0).cast("double").alias(LABEL)
    train_df = materialise(
        with_features(history.dropna(subset="is_canceled"), _build_features(), label),
        "examples",
    )
    total_count, cancelled_count = train_df.agg(
        count("*"), count_if(col(LABEL) == 1)
    ).first()
    if cancelled_count in (0, total_count):
        # With at most one class in the training data, fall back to an intercept-only model.
        return Scorecard(
            math.log((cancelled_count + 1) / (total_count - cancelled_count + 1)), {}
        )
    estimator = LogisticRegression(regParam=30 / total_count, maxIter=20, tol=1e-4)
    return fit_scorecard(
        train_df,
        cancelled_count / total_count,
        estimator,
        link=lambda p: log(p / (1 - p)),
    )


def predict_cancellation_risk(bookings: DataFrame, model: Scorecard) -> DataFrame:
    """Return the predicted ``cancel_probability`` for each booking."""
    scored = model.score(with_features(bookings, _build_features(), "src_row"))
    return scored.select(
        "src_row", (1 / (1 + exp(-col("score")))).alias("cancel_probability")
    )
