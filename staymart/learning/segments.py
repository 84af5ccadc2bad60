"""K-means customer segmentation by number of stays, total nights and mean rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from staymart.concurrency import run_concurrently
from staymart.reports.stays import is_stay, nights
from staymart.sources.scratch import materialise

CUSTOMER_FEATURES = ("stays", "nights", "mean_adr")


def compute_customer_features(reservations: DataFrame) -> DataFrame:
    """Aggregate each customer's paid stays into a stay count, total nights and mean rate."""
    return (
        reservations.filter(is_stay() & (col("adr") > 0))
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("stays"),
            F.sum(nights()).alias("nights"),
            (F.sum("adr").cast("double") / count("*")).alias("mean_adr"),
        )
    )


def segment_customers(
    reservations: DataFrame, k: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's features and ``cluster_no``, from the lowest-cost of several k-means runs.

    Features are log-transformed and standardised, so that outliers such as tour operators do not dominate the scale.
    """
    features_df = materialise(compute_customer_features(reservations), "habits")
    stats = features_df.agg(
        *(array(avg(log(name)), stddev_pop(log(name))) for name in CUSTOMER_FEATURES)
    ).first()
    scaled = [
        (log(name) - mean) / stddev
        for name, (mean, stddev) in zip(CUSTOMER_FEATURES, stats)
        if stddev
    ]
    if not scaled:
        return features_df.withColumn("cluster_no", lit(0))

    vectors_df = features_df.withColumn("features", array_to_vector(array(*scaled)))
    estimators = (
        KMeans(k=k, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_no")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        vectors_df.sparkSession,
        *(partial(kmeans.fit, vectors_df) for kmeans in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors_df)
        .drop("features")
    )
