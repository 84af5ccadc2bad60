"""Use shared contact details to find duplicate guests that the name and email key misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, trim

from staymart.functions.folding import match_key, unaccented_lower
from staymart.functions.text import extract_digits
from staymart.operators.components import connected_components
from staymart.operators.grouping import alias_columns
from staymart.operators.joins import lookup_join
from staymart.operators.near_texts import find_fuzzy_pairs
from staymart.sources.scratch import materialise


def cluster_by_contact(staging: DataFrame) -> DataFrame:
    """Cluster bookings that are transitively linked by shared emails or phone numbers.

    Bookings with the same email and phone form one node, identified by their lowest ``src_row``. Nodes sharing a value
    each link to the lowest node with that value, so n such nodes produce n - 1 edges instead of n squared.
    """
    contact_keys = {
        "email_key": coalesce(match_key(trim("email")), lit("")),
        "phone_key": coalesce(extract_digits("phone_number"), lit("")),
    }
    nodes = materialise(
        staging.groupBy(*alias_columns(contact_keys))
        .agg(F.min("src_row").alias("node"), count("*").alias("bookings"))
        .filter("email_key != '' OR phone_key != ''"),
        "contacts",
    )
    contact_values = nodes.unpivot("node", list(contact_keys), "kind", "value").filter(
        "value != ''"
    )
    value_counts = contact_values.groupBy("kind", "value").agg(
        F.min("node").alias("a"), count("*").alias("holders")
    )
    shared_values = materialise(value_counts.filter("holders > 1"), "shared-contacts")
    edges = lookup_join(
        contact_values, shared_values, ["kind", "value"], "inner"
    ).selectExpr("a", "node AS b")

    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    clusters = (
        labelled_nodes.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("node").alias("first_row"), F.sum("bookings").alias("size"))
    )
    clustered_nodes = lookup_join(
        labelled_nodes, materialise(clusters, "clusters"), ["component"]
    ).selectExpr(
        *contact_keys,
        "coalesce(first_row, node) AS first_row",
        "coalesce(size, bookings) AS size",
    )
    return lookup_join(
        staging, materialise(clustered_nodes, "clustered-contacts"), contact_keys
    ).selectExpr(
        "src_row",
        "coalesce(first_row, src_row) AS cluster_id",
        "coalesce(size, 1) AS cluster_rows",
    )


def find_name_typos(staging: DataFrame) -> DataFrame:
    """Find customer pairs with the same email and a name edit distance of 1 or 2, ignoring case and accents."""
    customers = (
        staging.filter("name != '' AND email != ''")
        .withColumns(
            {
                "plain_email": unaccented_lower("email"),
                "plain_name": unaccented_lower("name"),
            }
        )
        .groupBy("plain_email", "plain_name")
        .agg(F.min("src_row").alias("src_row"))
    )
    return find_fuzzy_pairs(customers, "plain_email", "plain_name", "src_row")
