"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from staymart.reports import queries
from staymart.reports.sketches import frequent_values
from tests.support import collect_sorted_rows, run_sql

HOTEL_RESERVATIONS_JOIN = "stored_reservations JOIN stored_room_types ON room_id = reserved_room_id AND hotel_id IS NOT NULL"


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql):
    """Run a DuckDB query and return its rows keyed by the first two columns."""
    return {
        (a, b): rest
        for a, b, *rest in map(dict.values, run_sql(data_dir, sql).to_pylist())
    }


def test_distinct_guest_counts_are_within_five_percent(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        f"""
        SELECT hotel_id, date_trunc('month', arrival_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM {HOTEL_RESERVATIONS_JOIN} WHERE customer_id IS NOT NULL AND arrival_date IS NOT NULL
        GROUP BY CUBE (hotel_id, month) HAVING count(*) > 0
        """,
    )
    estimates = collect_sorted_rows(queries.approx_distinct_guests(spark, data_dir))
    assert len(estimates) == len(exact_results)
    for hotel_id, month, reservations, guests in estimates:
        exact_reservations, exact_guests = exact_results[hotel_id, month]
        assert (reservations, guests) == (
            exact_reservations,
            pytest.approx(exact_guests, rel=0.05),
        )


def test_rate_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        f"""
        SELECT hotel_id, year(arrival_date), list(adr ORDER BY adr) FROM {HOTEL_RESERVATIONS_JOIN}
        WHERE NOT is_cancelled AND adr IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = collect_sorted_rows(queries.approx_rate_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(exact_results)
    assert estimates == sorted(estimates, key=lambda row: (*row[:2], row[-1]))
    for hotel_id, year, percentile, count, rate in estimates:
        (rates,) = exact_results[hotel_id, year]
        assert count == len(rates) and rate in rates
        assert 100 * bisect_left(rates, rate) <= (percentile + 1) * count
        assert 100 * bisect_right(rates, rate) >= (percentile - 1) * count


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    exact_results = query_exact_results(
        data_dir,
        f"""
        SELECT column_name, value, count(*) AS held, (sum(held) OVER (PARTITION BY column_name))::BIGINT
        FROM staging_reservations UNPIVOT (value FOR column_name IN ({", ".join(queries.PLACEHOLDER_PRONE_COLUMNS)}))
        GROUP BY 1, 2
        """,
    )
    estimates = {
        (name, value): count
        for name, value, count in queries.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {
        key
        for key, (exact_count, total) in exact_results.items()
        if 100 * exact_count >= total
    } <= set(estimates)
    for key, count in estimates.items():
        exact_count, total = exact_results[key]
        assert 200 * exact_count >= total and 200 * abs(count - exact_count) <= total


def test_detects_value_at_frequency_threshold_among_unique_values(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' ELSE string(id) END AS email"
    )
    assert collect_sorted_rows(frequent_values(df, ["email"]), "value") == [("",)]
