"""Tests for model accuracy on held-out data, data leakage and scoring of dirty input."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from staymart.learning import queries
from staymart.learning.arrivals import forecast_weekly_arrivals
from staymart.learning.cancellations import (
    predict_cancellation_risk,
    train_cancellation_model,
)
from staymart.learning.rates import train_rate_model, predict_rates
from staymart.learning.segments import CUSTOMER_FEATURES, segment_customers
from staymart.model import RESERVATION, ROOM_TYPE, STAGING
from staymart.sources.inputs import read_inputs
from tests.awkward import generate_edge_case_tables
from tests.samples import booking, create_table_df, reservation, write_tables
from tests.support import collect_sorted_rows, run_sql

FORECAST_START = date(2021, 10, 4)


def read_staging(data_dir):
    return pd.read_parquet(f"{data_dir}/{STAGING.name}.parquet").astype({"adr": float})


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, supplied_dir):
    scores_pdf = queries.predict_cancellation(spark, supplied_dir).toPandas()
    labelled_pdf = scores_pdf.merge(
        read_staging(supplied_dir).dropna(subset="is_canceled"), on="src_row"
    )
    is_cancelled = labelled_pdf["is_canceled"] != 0
    mean_rank = labelled_pdf["cancel_probability"].rank()[is_cancelled].mean()
    area_under_roc = (mean_rank - (is_cancelled.sum() + 1) / 2) / (~is_cancelled).sum()
    assert area_under_roc >= 0.78
    assert labelled_pdf["cancel_probability"].mean() == pytest.approx(
        is_cancelled.mean(), abs=0.03
    )


def test_rate_model_outperforms_median_baseline(spark, supplied_dir):
    scored_pdf = (
        queries.predict_daily_rate(spark, supplied_dir)
        .where("adr > 0")
        .toPandas()
        .astype(float)
    )
    median = (
        read_staging(supplied_dir)
        .query("arrival_date_year < 2024 and adr > 0")["adr"]
        .median()
    )
    assert (scored_pdf["adr"] - scored_pdf["predicted_adr"]).abs().median() <= 0.4 * (
        scored_pdf["adr"] - median
    ).abs().median()


@pytest.mark.parametrize(
    ("predict", "outcome", "highest"),
    [
        (
            queries.predict_cancellation,
            {"is_canceled": 1, "assigned_room_type": "Z", "booking_changes": 9},
            1,
        ),
        (queries.predict_daily_rate, {"adr": Decimal("5.00")}, np.finfo(float).max),
    ],
)
def test_dirty_bookings_are_scored_without_target_leakage(
    spark, tmp_path, predict, outcome, highest
):
    bookings = generate_edge_case_tables(seed=3)[STAGING]
    holdout_ids = {
        row["src_row"] for row in bookings if (row["arrival_date_year"] or 0) >= 2024
    }
    missing_rate_ids = {
        row["src_row"] for row in bookings if row["adr"] is None and "adr" in outcome
    }
    altered_bookings = [
        row | outcome if row["src_row"] in holdout_ids else row for row in bookings
    ]

    def score_bookings(dir_name, rows):
        return [
            (row[0], row[-1])
            for row in collect_sorted_rows(
                predict(spark, write_tables(tmp_path / dir_name, {STAGING: rows}))
            )
        ]

    original_scores = score_bookings("original", bookings)
    assert [src_row for src_row, _ in original_scores] == sorted(
        holdout_ids | missing_rate_ids
    )
    assert all(0 <= score <= highest for _, score in original_scores)
    assert score_bookings("altered", altered_bookings) == original_scores


@pytest.mark.parametrize(
    "history",
    [[], [booking(1)], [booking(1), booking(2, is_canceled=1, adr=Decimal(90))]],
    ids=["none", "one_outcome", "equal_features"],
)
def test_models_handle_degenerate_training_data(spark, history):
    train_df = create_table_df(spark, STAGING, history)
    bookings_df = create_table_df(spark, STAGING, [{"src_row": 9}])
    assert (
        0
        < predict_cancellation_risk(bookings_df, train_cancellation_model(train_df))
        .first()
        .cancel_probability
        < 1
    )
    assert (
        0
        <= predict_rates(bookings_df, train_rate_model(train_df)).first().predicted_adr
        <= 90
    )


def test_rate_model_fits_high_cardinality_feature(spark):
    bookings = [
        booking(i, hotel=f"Hotel {i % 3000}", adr=Decimal(200 if i % 2 else 50))
        for i in range(6000)
    ]
    train_df = create_table_df(spark, STAGING, bookings)
    scored_pdf = (
        predict_rates(train_df, train_rate_model(train_df)).toPandas().astype(float)
    )
    assert scored_pdf["predicted_adr"].to_list() == pytest.approx(
        scored_pdf["adr"].to_list(), rel=0.02
    )


def test_forecast_outperforms_trailing_year_weekly_mean(spark, larger_dir):
    sql = f"""
        SELECT hotel_id, count(*) FILTER (DATE '{FORECAST_START}' - arrival_date BETWEEN 1 AND 364) / 52 AS baseline
        FROM stored_reservations JOIN stored_room_types ON room_id = reserved_room_id
        WHERE NOT is_cancelled AND arrival_date < '{FORECAST_START}' AND hotel_id IS NOT NULL GROUP BY 1
    """
    baseline_pdf = run_sql(larger_dir, sql).to_pandas()
    forecast_pdf = (
        queries.forecast_arrivals(spark, larger_dir)
        .toPandas()
        .merge(baseline_pdf, on="hotel_id", how="left")
    )
    errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf["actual_arrivals"], axis=0)
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 12 * len(baseline_pdf)
    assert errors["forecast"] <= 0.85 * errors["baseline"]


def test_future_arrivals_do_not_leak_into_forecast(spark, supplied_dir):
    fact_df, rooms_df = read_inputs(spark, supplied_dir, RESERVATION, ROOM_TYPE)
    history_df = fact_df.where(col("arrival_date") < FORECAST_START)
    full_result, history_result = (
        collect_sorted_rows(forecast_weekly_arrivals(df, rooms_df, FORECAST_START))
        for df in (fact_df, history_df)
    )
    assert [row[-1] for row in full_result] == pytest.approx(
        [row[-1] for row in history_result]
    )
    assert all(0 <= forecast < np.inf for *_, forecast in full_result)
    assert (
        sum(actual for *_, actual, _ in full_result)
        > 0
        == sum(actual for *_, actual, _ in history_result)
    )


def test_customer_segments_are_compact(spark, supplied_dir):
    customers_pdf = queries.cluster_customers(spark, supplied_dir).toPandas()
    log_features = np.log(customers_pdf[list(CUSTOMER_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf["cluster_no"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances.argmin(axis=1) == customers_pdf["cluster_no"]
    ).mean() >= 0.97
    assert (
        squared_distances[customers_pdf.index, customers_pdf["cluster_no"]].sum()
        <= 0.42 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("rates", [[80, 80, 80], [80, 80, 200]])
def test_customers_with_identical_features_share_a_segment(spark, rates):
    reservations = [
        reservation(i, customer_id=i, adr=Decimal(rate)) for i, rate in enumerate(rates)
    ]
    segments = set(
        collect_sorted_rows(
            segment_customers(create_table_df(spark, RESERVATION, reservations)),
            "mean_adr",
            "cluster_no",
        )
    )
    assert (
        len(segments)
        == len({cluster_no for _, cluster_no in segments})
        == len(set(rates))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_cancellation,
        queries.predict_daily_rate,
        queries.forecast_arrivals,
        queries.cluster_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
