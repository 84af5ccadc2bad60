"""Post-load audits of quarantined rows and of values that the load changed or dropped."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    split,
    when,
)

from staymart.functions.folding import match_key
from staymart.operators.grouping import union_all
from staymart.plans.members import TEXT_DIMENSIONS
from staymart.plans.views import denormalise_reservations
from staymart.schema import REASONS, Table
from staymart.sources.warehouse import Snapshot

# Staging columns that are loaded into a dimension, mapped to their names in the denormalised view.
_CUSTOMER_COLUMN_MAP = {
    "name": "name",
    "email": "c_email",
    "phone_number": "c_phone_no",
    "country": "country_id",
}
_ROOM_COLUMN_MAP = {
    "reserved_room_type": "reserved_room_code",
    "assigned_room_type": "assigned_room_code",
}
_STAGING_COLUMN_MAP = (
    dict(TEXT_DIMENSIONS.values()) | _ROOM_COLUMN_MAP | _CUSTOMER_COLUMN_MAP
)


def count_quarantined_rows(
    snapshot: Snapshot, validated_tables: Iterable[Table]
) -> DataFrame:
    """Count quarantined rows per table and violated rule, with the first source row. A row may violate several rules."""
    violations = (
        snapshot.read_or_empty(table.quarantine, lineage=True).select(
            lit(table.name).alias("table_name"),
            explode(split(REASONS, ",")).alias("rule"),
            "src_row",
        )
        for table in validated_tables
    )
    aggregations = (
        count("*").alias("row_count"),
        F.min("src_row").alias("first_src_row"),
    )
    return union_all(violations).groupBy("table_name", "rule").agg(*aggregations)


def compare_with_staging(snapshot: Snapshot, staging: DataFrame) -> DataFrame:
    """Reconcile staged text columns with their stored dimension values, counting bookings per column and outcome.

    A value is the ``same``, ``respelled`` (case or accents differ), ``replaced`` (e.g. by the phone number on the
    guest's surviving record) or ``lost`` (now null). Comparing row counts alone would not detect these changes.
    """
    denormalised = denormalise_reservations(
        snapshot, list(_CUSTOMER_COLUMN_MAP.values())
    )
    stored = denormalised.select(
        "src_row", array(*_STAGING_COLUMN_MAP.values()).alias("all_stored")
    )
    staged = staging.select("src_row", array(*_STAGING_COLUMN_MAP).alias("all_staged"))
    outcome = (
        when(col("staged").eqNullSafe(col("stored")), "same")
        .when(isnull("stored"), "lost")
        .when(match_key("staged") == match_key("stored"), "respelled")
        .otherwise("replaced")
    )
    return (
        staged.join(stored, "src_row", "left")
        .select("all_stored", posexplode("all_staged").alias("at", "staged"))
        .withColumn("stored", get("all_stored", "at"))
        .select(
            get(lit(list(_STAGING_COLUMN_MAP)), "at").alias("column_name"),
            outcome.alias("fate"),
        )
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("fate") == name).alias(name)
                for name in ("same", "respelled", "replaced", "lost")
            )
        )
    )
