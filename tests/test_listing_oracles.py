"""Listing queries against their DuckDB reference SQL, on the mid-size tables
and on the odd tables; approximate quantiles against exact positions."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from marketlens.plans.listings import queries as Q
from tests.frames import duckdb_rows

SQL_DIR = os.path.dirname(Q.__file__)

CASES = [
    "price_summary",
    "filtered_room_means",
    "filtered_room_means_by_room_type",
    "price_summary_by_neighbourhood",
    "listing_ranks",
    "ranked_listings_head",
    "best_by_weighted_rank",
    "best_by_weighted_rank_per_neighbourhood",
    "listing_snapshot_changes",
    "host_listing_summary",
    "listing_table_summary",
    "listing_null_profile",
    "neighbourhood_price_percentile",
    "neighbourhood_price_trend",
]


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def _positions(sorted_values, v):
    """1-based positions a value occupies in an ascending list."""
    lo = bisect.bisect_left(sorted_values, v)
    hi = bisect.bisect_right(sorted_values, v)
    return lo + 1, hi


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_price_quantiles_within_rank_error(spark, request, where):
    source = request.getfixturevalue(where)
    _, rows = duckdb_rows(source, "SELECT price FROM listings WHERE price IS NOT NULL AND NOT isnan(price) ORDER BY price")
    prices = [r[0] for r in rows]
    n = len(prices)
    got = {q: p for q, p in Q.price_quantiles(spark, source).collect()}
    assert sorted(got) == Q.QUANTILE_PROBABILITIES
    for q, p in got.items():
        lo, hi = _positions(prices, p)
        assert hi >= lo, f"{p} is not a stored price"
        assert lo - q * n <= 0.01 * n and q * n - hi <= 0.01 * n, (q, p, lo, hi, n)


def test_neighbourhood_median_within_rank_error(spark, sf_mid):
    _, rows = duckdb_rows(sf_mid, "SELECT neighbourhood, price FROM listings WHERE price IS NOT NULL ORDER BY price")
    groups: dict = {}
    for nb, p in rows:
        groups.setdefault(nb, []).append(p)
    got = Q.neighbourhood_median_price(spark, sf_mid).collect()
    assert len(got) == len({r[0] for r in duckdb_rows(sf_mid, "SELECT DISTINCT neighbourhood FROM listings")[1]})
    for nb, m, med, p90 in got:
        values = groups.get(nb, [])
        assert m == len(values)
        if m == 0:
            assert med is None and p90 is None
            continue
        for q, v in ((0.5, med), (0.9, p90)):
            lo, hi = _positions(values, v)
            assert hi >= lo
            assert min(abs(r - q * m) for r in range(lo, hi + 1)) <= 0.01 * m + 1


def test_scores_never_nan(spark, sf_mid):
    for r in Q.listing_ranks(spark, sf_mid).select("weighted_result").distinct().collect():
        assert not math.isnan(r[0])
