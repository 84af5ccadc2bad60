"""Hotel revenue reports by month, market segment, meal plan and business partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    last_day,
    least,
    month,
    row_number,
    sequence,
    trunc,
    try_divide,
    zeroifnull,
)

from staymart.functions.numbers import MONEY_TYPE, add_counts, sum_money
from staymart.operators.joins import lookup_join
from staymart.reports.stays import is_stay, nights, revenue, share_of_total, with_hotel


def monthly_revenue(
    reservations: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Compute room nights, revenue and average rate per hotel and month, with year-to-date and prior-year revenue.

    Each night's revenue is allocated to the month it falls in. Stays with the same dates are pre-aggregated
    before being split across months.
    """
    stay_intervals = (
        with_hotel(reservations.filter(is_stay()), rooms)
        .groupBy(
            "hotel_id",
            "arrival_date",
            date_sub("departure_date", 1).alias("last_night"),
        )
        .agg(
            count("*").alias("stays"),
            count("adr").alias("priced_stays"),
            F.sum("adr").alias("rates"),
        )
    )
    months = sequence(
        trunc("arrival_date", "month"),
        trunc("last_night", "month"),
        expr("INTERVAL 1 MONTH"),
    )
    overlap_start = greatest("arrival_date", "month_start")
    overlap_end = least("last_night", last_day("month_start"))
    nights_in_month = datediff(overlap_end, overlap_start) + 1
    monthly_totals = (
        stay_intervals.withColumn("month_start", explode(months))
        .groupBy("hotel_id", "month_start")
        .agg(
            F.sum(col("stays") * nights_in_month).alias("room_nights"),
            F.sum(col("priced_stays") * nights_in_month).alias("priced_nights"),
            sum_money(col("rates") * nights_in_month).alias("revenue"),
        )
    )
    year = F.year("month_start")
    ytd_window = Window.partitionBy("hotel_id", year).orderBy("month_start")
    prior_year_window = (
        Window.partitionBy("hotel_id")
        .orderBy(12 * year + month("month_start"))
        .rangeBetween(-12, -12)
    )
    with_prior_year = monthly_totals.withColumn(
        "prior_year_revenue", F.max("revenue").over(prior_year_window)
    )
    return lookup_join(with_prior_year, hotels, ["hotel_id"]).select(
        "hotel_id",
        "hotel_name",
        "month_start",
        "room_nights",
        "revenue",
        try_divide(col("revenue").cast("double"), "priced_nights").alias(
            "average_rate"
        ),
        F.sum("revenue").over(ytd_window).alias("ytd_revenue"),
        "prior_year_revenue",
    )


def segment_revenue(reservations: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute gross revenue, net revenue after discount and yearly share per market segment and arrival year."""
    yearly_totals = (
        reservations.filter(is_stay())
        .groupBy("ms_id", F.year("arrival_date").alias("arrival_year"))
        .agg(count("*").alias("stays"), sum_money(revenue()).alias("gross_revenue"))
    )
    net_revenue = col("gross_revenue") * (1 - zeroifnull("ms_discount"))
    return lookup_join(yearly_totals, segments, ["ms_id"]).select(
        "ms_id",
        "ms_name",
        "arrival_year",
        "stays",
        "gross_revenue",
        net_revenue.cast("decimal(38,4)").alias("net_revenue"),
        share_of_total("gross_revenue", "arrival_year").alias("year_share"),
    )


def meal_demand(
    reservations: DataFrame, rooms: DataFrame, meals: DataFrame
) -> DataFrame:
    """Compute guest nights per hotel and meal plan, valued at the plan's cost. Excludes babies, who are not charged."""
    guest_count = add_counts("guest_adults", "guest_children", null_as_zero=True)
    demand = (
        with_hotel(reservations.filter(is_stay()), rooms)
        .groupBy("hotel_id", "meal_id")
        .agg(
            count("*").alias("stays"),
            F.sum(guest_count * nights()).alias("guest_nights"),
        )
    )
    meal_value = (col("guest_nights") * col("meal_cost")).cast(MONEY_TYPE)
    return lookup_join(demand, meals, ["meal_id"]).select(
        "hotel_id",
        "meal_id",
        "meal_code",
        "stays",
        "guest_nights",
        meal_value.alias("meal_value"),
    )


def top_partners(
    reservations: DataFrame, rooms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top agents and top companies by revenue per hotel and year. A stay can count towards both."""
    partition_keys = ["hotel_id", "arrival_year", "partner_kind"]
    partners = expr(
        "stack(2, 'agent', agent_id, 'company', company_id) AS (partner_kind, partner_id)"
    )
    return (
        with_hotel(reservations.filter(is_stay()), rooms)
        .select(
            "hotel_id",
            F.year("arrival_date").alias("arrival_year"),
            revenue().alias("earned"),
            partners,
        )
        .dropna(subset="partner_id")
        .groupBy(*partition_keys, "partner_id")
        .agg(count("*").alias("stays"), sum_money("earned").alias("revenue"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*partition_keys).orderBy(
                    desc("revenue"), "partner_id"
                )
            ),
        )
        .filter(col("place") <= top_n)
        .select(*partition_keys, "place", "partner_id", "stays", "revenue")
    )
