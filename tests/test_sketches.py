"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect, row_multiset
from vaultloom.quality.sketches import QUANTILES, find_frequent_values
from vaultloom.queries import estimates


@pytest.fixture(params=["sf0.1", "messy"])
def folder(request, data_root):
    return (
        request.getfixturevalue("messy")
        if request.param == "messy"
        else str(data_root / request.param)
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = connect(folder).sql(
        """SELECT execution_date, oid, count(DISTINCT (oid, id)) FILTER (id IS NOT NULL),
                  count(DISTINCT (name, phone)) FILTER (name IS NOT NULL AND phone IS NOT NULL)
           FROM client_ods GROUP BY CUBE (execution_date, oid)"""
    )
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in row_multiset(estimates.approx_distinct_clients(spark, folder))
    } == expected


def assert_frequent(actual, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimated_counts = {row[:-2]: row[-2] for row in actual}
    assert {row[-1] for row in actual} == {total}
    assert {
        value for value, count in exact_counts.items() if count >= 0.001 * total
    } <= estimated_counts.keys()
    assert all(
        abs(count - exact_counts[value]) <= 0.0005 * total <= exact_counts[value]
        for value, count in estimated_counts.items()
    )


def test_finds_all_hot_match_keys(spark, folder):
    counts_sql = "SELECT name, phone, count(*) FROM client_ods WHERE name IS NOT NULL AND phone IS NOT NULL GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2] for row in connect(folder).sql(counts_sql).fetchall()
    }
    assert_frequent(
        row_multiset(estimates.approx_hot_match_keys(spark, folder)), exact_counts
    )


def test_merging_saturated_sketches_retains_values_at_threshold(spark):
    value_expr = "CASE WHEN id % 1000 < 50 THEN -1 - id % 1000 WHEN id % 2500 = 999 THEN -999 ELSE id END"
    values_df = spark.range(0, 2_000_000, numPartitions=100).selectExpr(
        f"{value_expr} AS value"
    )
    actual = row_multiset(find_frequent_values(values_df, ["value"], 0.001))
    assert {value for value, _, _ in actual} == set(range(-50, 0))
    assert all(
        2000 <= estimate <= 2500 and total == 2_000_000 for _, estimate, total in actual
    )


def test_lifetime_quantile_rank_error_is_within_half_a_percent(spark, folder):
    lifetimes = connect(folder).sql("""WITH instants AS (
               SELECT source_system_dk, client_rk, valid_from_dttm, bool_or(delete_flg = 0) AS present,
                      lead(valid_from_dttm)
                          OVER (PARTITION BY source_system_dk, client_rk ORDER BY valid_from_dttm) AS until
               FROM client_sat GROUP BY source_system_dk, client_rk, valid_from_dttm)
           SELECT source_system_dk, list_sort(list(date_diff('microsecond', valid_from_dttm, until) / 1e6))
           FROM instants WHERE present AND until IS NOT NULL GROUP BY ALL""")
    exact_lifetimes = {
        source: [round(seconds, 9) for seconds in values]
        for source, values in lifetimes.fetchall()
    }
    actual = row_multiset(estimates.approx_version_lifetimes(spark, folder))
    assert {row[:2] for row in actual} == {
        (source, len(values)) for source, values in exact_lifetimes.items()
    }
    for source, count, *quantiles in actual:
        for probability, seconds in zip(QUANTILES.values(), quantiles, strict=True):
            min_rank = bisect_left(exact_lifetimes[source], seconds) + 1
            max_rank = bisect_right(exact_lifetimes[source], seconds)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.005 * count - 1
                <= probability * count
                <= max_rank + 0.005 * count + 1
            )
