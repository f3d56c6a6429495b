"""Tests that approximate aggregates stay within their documented error bounds."""

from math import ceil, floor

import pytest

from reelmart import reports
from reelmart.plans.check_sql import STORE_RENTALS_CTE, calls
from tests.support.tables import run_sql, collect_tuples

ONE_SECOND_IN_HOURS = 1 / 3600


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_renters_within_error_bound(spark, source):
    query = f"""
        WITH {STORE_RENTALS_CTE}
        SELECT store_id, date_trunc('month', rental_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM lent WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
        GROUP BY CUBE (store_id, month) HAVING count(*) > 0"""
    exact = {row[:3]: row[3] for row in collect_tuples(run_sql(source, query))}
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(reports.approx_distinct_renters(spark, source))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - renter_count) <= max(2, 0.05 * renter_count)
        for group, renter_count in exact.items()
    )


def test_approx_rental_hour_percentiles_within_rank_error_bound(spark, source):
    query = f"""
        WITH {STORE_RENTALS_CTE}
        SELECT store_id, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) / 3.6e9))
        FROM lent WHERE return_date >= rental_date GROUP BY store_id"""
    exact = dict(collect_tuples(run_sql(source, query)))
    estimated = collect_tuples(reports.approx_rental_hours(spark, source))
    assert sorted(row[:2] for row in estimated) == sorted(
        (store, len(hours)) for store, hours in exact.items()
    )
    for store, count, *percentiles in estimated:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                exact[store][min_rank - 1] - ONE_SECOND_IN_HOURS
                <= estimate
                <= exact[store][max_rank - 1] + ONE_SECOND_IN_HOURS
            )


def test_approx_frequent_searches_match_exact_counts(spark, source):
    query = f"SELECT lower(trim(search_text, ' ')) AS term, count(*) FROM {calls('search_movie')} GROUP BY term"
    exact = {
        term: count for term, count in collect_tuples(run_sql(source, query)) if term
    }
    frequent_terms = {
        term: count
        for term, count in exact.items()
        if 500 * count >= sum(exact.values())
    }
    assert (
        dict(collect_tuples(reports.approx_frequent_searches(spark, source)))
        == frequent_terms
    )
