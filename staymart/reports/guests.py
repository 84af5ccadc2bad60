"""Guest mix, value and retention reports. Reservations are aggregated per customer before joining to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    months_between,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from staymart.functions.folding import match_key
from staymart.functions.numbers import MONEY_TYPE
from staymart.operators.grouping import sum_columns
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import rank_descending
from staymart.reports.stays import is_stay, nights, revenue, share_of_total, with_hotel


def guest_country_mix(
    reservations: DataFrame,
    rooms: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Count reservations, customers and cancellations per hotel and country. Unknown countries are null."""
    country_lookup = (
        countries.groupBy(match_key("country_id").alias("country_key"))
        .agg(F.min(struct("country_id", "country_name")).alias("country"))
        .select("country_key", "country.*")
    )
    sum_exprs = sum_columns("reservations", "customers", "cancelled")
    per_country_code = (
        with_hotel(reservations, rooms)
        .groupBy("hotel_id", "customer_id")
        .agg(
            count("*").alias("reservations"),
            count_if("is_cancelled").alias("cancelled"),
        )
        .withColumn("customers", isnotnull("customer_id").cast("int"))
        .join(
            customers.selectExpr("customer_id", "country_id AS code"),
            "customer_id",
            "left",
        )
        .groupBy("hotel_id", "code")
        .agg(*sum_exprs)
    )
    return (
        lookup_join(
            per_country_code, country_lookup, {"country_key": match_key("code")}
        )
        .groupBy("hotel_id", "country_id", "country_name")
        .agg(*sum_exprs)
        .withColumn("hotel_share", share_of_total("reservations", "hotel_id"))
    )


def lifetime_value(
    customers: DataFrame, reservations: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Summarise each customer's reservations, nights, revenue, last arrival, favourite hotel and revenue rank."""
    per_customer_hotel = (
        with_hotel(reservations, rooms, keep_unknown=True)
        .groupBy("customer_id", "hotel_id")
        .agg(
            count("*").alias("reservations"),
            count_if("is_cancelled").alias("cancelled"),
            count_if(is_stay()).alias("stays"),
            F.sum(when(is_stay(), nights())).alias("nights"),
            F.sum(when(is_stay(), revenue())).alias("revenue"),
            F.max(when(is_stay(), col("arrival_date"))).alias("last_arrival"),
        )
    )
    count_columns = ("reservations", "cancelled", "nights")
    hotel_sort_key = when(
        (col("stays") > 0) & isnotnull("hotel_id"), struct(-col("stays"), "hotel_id")
    )
    per_customer = per_customer_hotel.groupBy("customer_id").agg(
        *sum_columns(*count_columns, "revenue"),
        F.max("last_arrival").alias("last_arrival"),
        F.min(hotel_sort_key)["hotel_id"].alias("favourite_hotel_id"),
    )
    customer_metrics = (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .fillna(0, count_columns)
        .withColumn("revenue", zeroifnull("revenue").cast(MONEY_TYPE))
    )
    return rank_descending(customer_metrics, "revenue", "revenue_rank")


def cohort_retention(reservations: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first arrival."""
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        reservations.filter(~col("is_cancelled"))
        .select("customer_id", trunc("arrival_date", "month").alias("month"))
        .dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def hotel_guest_overlap(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute the shared guest count and Jaccard similarity for each pair of hotels with guests in common.

    Each guest's hotels are collected into a set, whose size is bounded by the room table. Guests with the same
    set are aggregated, so hotel pairs are generated once per distinct set rather than per guest or reservation.
    """
    hotel_sets = (
        with_hotel(
            reservations.filter(~col("is_cancelled")).dropna(subset="customer_id"),
            rooms,
        )
        .groupBy("customer_id")
        .agg(sort_array(collect_set("hotel_id")).alias("hotels"))
        .groupBy("hotels")
        .count()
    )
    overlaps = (
        hotel_sets.select("*", posexplode("hotels").alias("at", "hotel_id_a"))
        .withColumn(
            "hotel_id_b", explode(F.slice("hotels", col("at") + 1, size("hotels")))
        )
        .groupBy("hotel_id_a", "hotel_id_b")
        .agg(F.sum("count").alias("shared_guests"))
    )
    shared_count = col("shared_guests")
    hotel_guest_count = F.max(
        when(col("hotel_id_a") == col("hotel_id_b"), shared_count)
    )
    count_a, count_b = (
        hotel_guest_count.over(Window.partitionBy(column))
        for column in ("hotel_id_a", "hotel_id_b")
    )
    return overlaps.withColumn(
        "jaccard", shared_count / (count_a + count_b - shared_count)
    ).filter("hotel_id_a < hotel_id_b")
