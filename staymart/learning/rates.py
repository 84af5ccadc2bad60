"""Predict a booking's nightly rate as a product of factors for hotel, season, room, market segment and party size."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, exp, log

from staymart.functions.bookings import parse_column
from staymart.functions.folding import match_key
from staymart.learning.scorecard import (
    LABEL,
    Scorecard,
    fit_scorecard,
    log_bucket,
    with_features,
)
from staymart.sources.scratch import materialise


def _build_features() -> dict[str, Column]:
    hotel = match_key("hotel")
    room = match_key("reserved_room_type")
    month = parse_column("arrival_date_month")
    return {
        "hotel": hotel,
        "month": month,
        "room": room,
        "hotel_season": concat_ws("/", month, hotel),
        "hotel_room": concat_ws("/", room, hotel),
        "segment": match_key("market_segment"),
        "meal": match_key("meal"),
        "adults": log_bucket("adults", per_doubling=3),
        "children": log_bucket(parse_column("children"), per_doubling=2),
        "lead_time": log_bucket("lead_time"),
    }


def train_rate_model(history: DataFrame) -> Scorecard:
    """Fit a model to the log of positive rates. The log transform dampens outliers and avoids negative predictions."""
    label = log("adr").alias(LABEL)
    examples = materialise(
        with_features(history.filter(col("adr") > 0), _build_features(), label),
        "examples",
    )
    count, mean, min_label, max_label = examples.agg(
        F.count("*"), avg(LABEL), F.min(LABEL), F.max(LABEL)
    ).first()
    if min_label == max_label:
        return Scorecard(min_label if count else -math.inf, {})
    return fit_scorecard(
        examples, mean, LinearRegression(regParam=1 / count, solver="normal")
    )


def predict_rates(bookings: DataFrame, model: Scorecard) -> DataFrame:
    """Return the actual ``adr`` and the ``predicted_adr`` of each booking."""
    features_df = with_features(bookings, _build_features(), "src_row", "adr")
    return model.score(features_df).select(
        "src_row", "adr", exp("score").alias("predicted_adr")
    )
