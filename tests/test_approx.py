"""Approximate jobs against exact brute-force answers on sf0.01 (tolerances as documented)."""

from __future__ import annotations

import math

from shelfwise.plans import queries as Q
from tests.oracle import duck_rows


def test_distinct_orders_within_five_percent(spark, sf001):
    got = {r.month: r.approx_orders for r in Q.approx_monthly_distinct_orders(spark, sf001).collect()}
    _, rows = duck_rows("SELECT strftime(order_date, '%Y-%m'), count(DISTINCT order_id) "
                        "FROM order_lines GROUP BY 1", sf001)
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values: list[int], q: float, v: int) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_demand_quantiles_rank_bounds(spark, sf001):
    clean = Q.clean_inventory(spark, sf001).select("product_id", "units_sold").collect()
    by = {}
    for r in clean:
        by.setdefault(r.product_id, []).append(r.units_sold)
    for r in Q.approx_demand_quantiles(spark, sf001).collect():
        vals = by[r.product_id]
        assert r.rows == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_approx_iqr_counts_against_returned_quartiles(spark, sf001):
    exact = {r.field: r for r in Q.profile_iqr_outliers(spark, sf001).collect()}
    for r in Q.approx_iqr_outliers(spark, sf001).collect():
        e = exact[r.field]
        assert (r.min_value, r.max_value) == (e.min_value, e.max_value)
        if r.q1 == e.q1 and r.q3 == e.q3:
            assert r.outliers == e.outliers
