"""Entry points for running entity resolution jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.identity import contacts, linkage
from staymart.model import CUSTOMER, STAGING
from staymart.sources.inputs import read_inputs


def guest_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same cluster ID to bookings transitively linked by email or phone number."""
    return contacts.cluster_by_contact(*read_inputs(spark, data_dir, STAGING))


def similar_guest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos by fuzzy matching the names of customers who share an email."""
    return contacts.find_name_typos(*read_inputs(spark, data_dir, STAGING))


def link_guests_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each staged guest's best customer match and its probability using unsupervised record linkage."""
    return linkage.link_guests(*read_inputs(spark, data_dir, STAGING, CUSTOMER))
