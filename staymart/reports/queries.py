"""Entry points for running reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.model import (
    COUNTRY,
    CUSTOMER,
    HOTEL,
    MARKET_SEGMENT,
    MEAL,
    RESERVATION,
    ROOM_TYPE,
    STAGING,
)
from staymart.reports import (
    cancellations,
    demand,
    guests,
    journeys,
    rates,
    revenue,
    sketches,
)
from staymart.sources.inputs import read_inputs
from staymart.sources.warehouse import Warehouse

PLACEHOLDER_PRONE_COLUMNS = ("email", "phone_number", "agent", "company", "country")


def monthly_hotel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per hotel, allocated by night, with year-to-date and prior-year revenue."""
    return revenue.monthly_revenue(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE, HOTEL)
    )


def segment_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly revenue per market segment, before and after its discount."""
    return revenue.segment_revenue(
        *read_inputs(spark, data_dir, RESERVATION, MARKET_SEGMENT)
    )


def meal_plan_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report guest nights and meal value per hotel and meal plan."""
    return revenue.meal_demand(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE, MEAL)
    )


def top_agents_and_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten travel agents and top ten companies by revenue per hotel and year."""
    return revenue.top_partners(*read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE))


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupied rooms and guests per hotel and night, with a seven-night moving average of rooms."""
    return demand.nightly_occupancy(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE)
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-the-books reservations as of 180, 90, 30, 7 and 0 days before each arrival date."""
    return demand.booking_pace(*read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE))


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days from booking to arrival per segment and cancellation status."""
    return demand.lead_times(*read_inputs(spark, data_dir, RESERVATION))


def room_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequency and mean rate for each pair of reserved and assigned room types."""
    return demand.room_type_changes(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE)
    )


def cancellation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations and lost revenue for every grouping of hotel, segment, channel and deposit type."""
    return cancellations.cancellation_cube(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE)
    )


def cancellation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent reservation patterns and their cancellation rates relative to the overall rate."""
    return cancellations.frequent_patterns(*read_inputs(spark, data_dir, RESERVATION))


def guest_origin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reservations, customers and cancellations per hotel and customer country."""
    return guests.guest_country_mix(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE, CUSTOMER, COUNTRY)
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's lifetime value to date, favourite hotel and revenue rank."""
    return guests.lifetime_value(
        *read_inputs(spark, data_dir, CUSTOMER, RESERVATION, ROOM_TYPE)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by month of first arrival."""
    return guests.cohort_retention(*read_inputs(spark, data_dir, RESERVATION))


def shared_hotel_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report guest overlap between hotels as a count and a Jaccard similarity."""
    return guests.hotel_guest_overlap(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE)
    )


def booking_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer history for each booking, to replace the counts reported in exports."""
    return journeys.prior_bookings(*read_inputs(spark, data_dir, RESERVATION))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping stays for the same customer, such as group bookings and double bookings."""
    return journeys.overlapping_stays(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE)
    )


def guest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's contiguous stays into trips, with revenue and days between trips."""
    return journeys.merge_stays_into_trips(*read_inputs(spark, data_dir, RESERVATION))


def rebooking_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer's next booking, if any, after each cancellation, with days to rebook and rate change."""
    return journeys.next_bookings(*read_inputs(spark, data_dir, RESERVATION))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely rate errors using the interquartile range per room type and quarter."""
    return rates.rate_outliers(*read_inputs(spark, data_dir, RESERVATION))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six nightly rate percentiles per hotel and year, using a sketch to avoid a sort."""
    return rates.rate_quantiles(*read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE))


def approx_distinct_guests(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write mergeable HyperLogLog sketches and use them to estimate distinct guests by hotel, month and overall."""
    guest_sketches = sketches.build_guest_sketches(
        *read_inputs(spark, data_dir, RESERVATION, ROOM_TYPE)
    )
    with Warehouse(spark, location).begin() as txn:
        txn.write(sketches.GUEST_SKETCHES, guest_sketches)
    return sketches.estimate_distinct_guests(txn.read(sketches.GUEST_SKETCHES))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged contact, partner and country values frequent enough to be placeholders or cause join skew."""
    return sketches.frequent_values(
        *read_inputs(spark, data_dir, STAGING), PLACEHOLDER_PRONE_COLUMNS
    )
