"""Upsert a batch's guests into the customer dimension.

The stored customers are joined to the batch's guests once, and only changed rows are written. Each row has one join
key, ``identity``: its full name and email if a load recorded them, and otherwise (e.g. for rows imported from an
external source) its first name, last name and email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from staymart.concurrency import run_concurrently
from staymart.functions.bookings import (
    previous_booking_count,
    guest_key,
    parsed_guest_key,
)
from staymart.functions.folding import match_key
from staymart.functions.numbers import add_counts
from staymart.model import CUSTOMER
from staymart.operators.grouping import alias_columns, pick_survivors
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import assign_surrogate_keys
from staymart.operators.pruning import build_key_prefilter
from staymart.plans.customers import GUEST_COLUMNS, customer_columns, deduplicate_guests
from staymart.plans.keys import build_key_map, stored_customer_match_key
from staymart.sources.scratch import materialise
from staymart.sources.warehouse import ROW_LOCATION, PUBLISHED, Draft
from staymart.updates.merges import ACTION, INSERTED, KEPT, UPDATED, write_merged

_ATTRIBUTE_COLUMNS = [column for column in CUSTOMER.columns if column != CUSTOMER.id]
_RECORD_COLUMNS = ["src_row", "name", *_ATTRIBUTE_COLUMNS]

# Columns that the latest batch overwrites when a returning guest matches a record by parsed name.
_UPDATABLE_COLUMNS = ("src_row", "c_phone_no", "c_completed_book", "c_cancelled_book")


def upsert_by_parsed_names(draft: Draft, staging: DataFrame, after: int) -> None:
    """Upsert staged guests by first name, last name and email, assigning new surrogate keys from ``after + 1``.

    Every matching customer is updated with the phone, booking history and ``src_row`` of the guest's surviving
    booking. Bookings without a name or an email cannot be matched and are skipped.
    """
    bookings = staging.select("src_row", *GUEST_COLUMNS).dropna(
        subset=["name", "email"]
    )
    survivors = pick_survivors(
        bookings,
        {"parsed": _parsed_name_match_key(parsed_guest_key())},
        previous_booking_count(),
        "src_row",
    )
    guest_records = survivors.withColumns(customer_columns()).withColumn(
        "name", lit(None).cast("string")
    )
    guests = materialise(
        guest_records.select(*_RECORD_COLUMNS, array("parsed").alias("identities")),
        "guests",
    )
    matches = _find_matches(
        draft, guests, _parsed_name_match_key(stored_customer_match_key())
    )
    _write_changes(draft, matches, _find_unmatched_guests(guests, matches), after)


def upsert_guests(draft: Draft, staging: DataFrame, after: int) -> DataFrame:
    """Upsert staged guests so that incremental loads produce the same customers as a full build.

    Guests are deduplicated by full name and email, keeping the booking that reports the most previous bookings. Only
    guests with no match on that key fall back to matching imported rows, as in :func:`upsert_by_parsed_names`.
    Returns the key map of the batch's guests.
    """
    full_name_key = _full_name_match_key()
    parsed_name_key = _parsed_name_match_key(stored_customer_match_key())
    guest_records = deduplicate_guests(staging).withColumns(customer_columns())
    guests = materialise(guest_records.select(*_RECORD_COLUMNS), "guests").withColumn(
        "identities", array(full_name_key, parsed_name_key)
    )
    uses_full_name_key = isnotnull("name") | (
        isnull("c_first_name") & isnotnull("src_row")
    )
    candidates = _find_matches(
        draft,
        guests,
        when(uses_full_name_key, full_name_key).otherwise(parsed_name_key),
    )
    exact_matches = candidates.filter("is_whole")
    fallback_matches = candidates.filter("NOT is_whole")
    matches = best_matches = exact_matches
    if not fallback_matches.isEmpty():
        already_matched = materialise(
            exact_matches.select("guest_row").join(
                fallback_matches, "guest_row", "semi"
            ),
            "settled-guests",
        )
        fallback_matches = lookup_join(
            fallback_matches, already_matched, ["guest_row"], "anti"
        )
        matches = exact_matches.unionByName(fallback_matches)
        best_matches = exact_matches.unionByName(_select_best_matches(fallback_matches))
    written = _write_changes(
        draft, best_matches, _find_unmatched_guests(guests, candidates), after
    )

    # A quarantined record becomes published once a higher-ranked booking replaces it.
    is_published = col(PUBLISHED) | (_merged_record() != col("stored"))
    returning_guests = matches.select(
        "guest.name", "guest.c_email", CUSTOMER.id, is_published.alias(PUBLISHED)
    )
    key = guest_key("name", "c_email")
    new_guest_keys = written.filter(col("action") == INSERTED).select(
        *alias_columns(key), CUSTOMER.id, lit(True).alias(PUBLISHED)
    )
    return build_key_map(returning_guests, CUSTOMER, key).unionByName(new_guest_keys)


def _full_name_match_key() -> Column:
    # Match keys never contain these control characters, so they are safe as the null sentinel and separator.
    keys = (coalesce(key, lit("\1")) for key in guest_key("name", "c_email").values())
    return concat_ws("\0", lit("whole"), *keys)


def _parsed_name_match_key(keys: dict[str, Column]) -> Column:
    return concat(
        lit("parsed"), *(part for key in keys.values() for part in (lit("\0"), key))
    )


def _find_matches(draft: Draft, guests: DataFrame, join_key: Column) -> DataFrame:
    """Join each ``stored`` record and its row location to every ``guest`` whose ``identities`` contain its join key."""
    keyed_guests = guests.select(
        explode("identities").alias("identity"), struct(*_RECORD_COLUMNS).alias("guest")
    )
    # Prefiltering by email is safe because every join key includes it.
    prefilter = build_key_prefilter(
        draft.read_written(CUSTOMER), guests, match_key("c_email")
    )
    customers = draft.read_built(CUSTOMER, placed=True, sieve=prefilter).withColumn(
        "identity", join_key
    )
    keyed_guests = build_key_prefilter(
        guests, customers.select("identity"), col("identity")
    )(keyed_guests)
    matches = lookup_join(customers, keyed_guests, ["identity"], "inner").select(
        *ROW_LOCATION,
        CUSTOMER.id,
        PUBLISHED,
        struct(*_RECORD_COLUMNS).alias("stored"),
        "guest",
        col("guest.src_row").alias("guest_row"),
        col("identity").startswith("whole").alias("is_whole"),
    )
    return materialise(matches, "customer-matches")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the top-ranked match per stored row, since different full names can parse to the same key.

    Only row locations and ranks are shuffled to find the rows with multiple matches.
    """
    ranks = matches.groupBy(*ROW_LOCATION).agg(
        F.min(_survivorship_rank("guest"))["row"].alias("best_row"),
        count("*").alias("offers"),
    )
    conflicts = materialise(
        ranks.filter("offers > 1").drop("offers"), "contested-customers"
    )
    return (
        lookup_join(matches, conflicts, list(ROW_LOCATION))
        .filter("best_row IS NULL OR best_row = guest_row")
        .drop("best_row")
    )


def _find_unmatched_guests(guests: DataFrame, matches: DataFrame) -> DataFrame:
    return guests.select(*_RECORD_COLUMNS).join(
        matches.select(col("guest_row").alias("src_row")), "src_row", "anti"
    )


def _write_changes(
    draft: Draft, matches: DataFrame, new_guests: DataFrame, after: int
) -> DataFrame:
    """Replace changed records, insert new guests and return the appended rows. Expects one match per stored record."""
    changed = matches.withColumn("merged", _merged_record()).filter("merged != stored")
    is_updated = col("merged").dropFields("src_row") != col("stored").dropFields(
        "src_row"
    )
    updates = changed.select(
        CUSTOMER.id,
        "merged.*",
        when(is_updated, UPDATED).otherwise(KEPT).alias("action"),
    )

    _, inserts = run_concurrently(
        draft.warehouse.spark,
        lambda: draft.retire(CUSTOMER, changed),
        lambda: assign_surrogate_keys(new_guests, CUSTOMER.id, ["src_row"], after),
    )
    rows = updates.unionByName(inserts.withColumn("action", lit(INSERTED)))
    existing_folder_count = len(draft.folders.get(CUSTOMER.name, []))
    write_merged(draft, CUSTOMER, rows, append=True)
    return draft.read_written(CUSTOMER.with_lineage(ACTION), existing_folder_count)


def _merged_record() -> Column:
    survivor = when(
        _survivorship_rank("guest") < _survivorship_rank("stored"), col("guest")
    ).otherwise(col("stored"))
    updated_record = struct(
        *(
            col("guest" if name in _UPDATABLE_COLUMNS else "stored")[name].alias(name)
            for name in _RECORD_COLUMNS
        )
    )
    return when(col("is_whole"), survivor).otherwise(updated_record)


def _survivorship_rank(record: str) -> Column:
    """Return a sort key matching a full build: previous booking count descending, nulls last, then load order."""
    booking_count = add_counts(
        f"{record}.c_completed_book", f"{record}.c_cancelled_book"
    )
    return struct(
        booking_count.isNull().alias("unknown"),
        (-booking_count).alias("history"),
        col(record).src_row.alias("row"),
    )
