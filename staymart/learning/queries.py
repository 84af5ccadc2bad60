"""Entry points for training and applying models against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from staymart.learning import arrivals, cancellations, rates, segments
from staymart.model import RESERVATION, ROOM_TYPE, STAGING
from staymart.sources.inputs import Inputs, read_inputs


def predict_cancellation(
    spark: SparkSession, data_dir: str, from_year: int = 2024
) -> DataFrame:
    """Predict cancellation risk for bookings from ``from_year`` onwards, training on earlier years."""
    staging = Inputs(spark, data_dir)[STAGING]
    is_holdout = col("arrival_date_year") >= from_year
    model = cancellations.train_cancellation_model(staging.filter(~is_holdout))
    return cancellations.predict_cancellation_risk(staging.filter(is_holdout), model)


def predict_daily_rate(
    spark: SparkSession, data_dir: str, from_year: int = 2024
) -> DataFrame:
    """Predict daily rates for unpriced bookings and all from ``from_year`` onwards, training on earlier years."""
    staging = Inputs(spark, data_dir)[STAGING]
    is_holdout = col("arrival_date_year") >= from_year
    model = rates.train_rate_model(staging.filter(~is_holdout))
    return rates.predict_rates(staging.filter(is_holdout | isnull("adr")), model)


def forecast_arrivals(
    spark: SparkSession, data_dir: str, start: date = date(2021, 10, 4)
) -> DataFrame:
    """Backtest each hotel's arrival forecast against actuals for the twelve weeks from ``start``."""
    return arrivals.forecast_weekly_arrivals(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE), start
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paying customers into five segments by frequency, length of stay and price."""
    return segments.segment_customers(*read_inputs(spark, data_dir, RESERVATION))
