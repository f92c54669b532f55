"""Dashboard measures against the single reports, and against a plain calculation under filters."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfwise.operators import dashboard
from shelfwise.plans.context import Context


@pytest.fixture(scope="module")
def page(spark, sf001):
    c = Context(spark, sf001)
    naive = c.split.where("split = 'test'").selectExpr(  # stands in for the fitted models, which need not be trained here
        "date", "store_id", "product_id", "units_sold as actual_demand", "lag_1 as naive_prediction",
        "lag_7 as linear_regression_prediction", "rolling_mean_7 as random_forest_prediction")
    t = c.t
    return c, naive, lambda **choice: dashboard.dashboard_measures(
        c.sales, c.clean, c.alerts, naive, t.stores, t.products, t.suppliers, **choice)


def same(a, b):
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and b is not None else a == b


def test_filters_reach_every_fact(spark, sf001, page):
    c, _, measures = page
    stores = {r.store_id: r for r in c.t.stores.collect()}
    category = c.t.products.first().category
    start, end = dt.date(2024, 3, 4), dt.date(2024, 5, 30)
    got = {r.supplier_id: r for r in measures(by=["supplier_id"], where={"region": [stores["S0001"].region], "category": [category]},
                                              start=start, end=end).collect()}
    products = {r.product_id: r for r in c.t.products.collect()}
    assert set(got) == {p.supplier_id for p in products.values()}
    kept = lambda r: stores[r.store_id].region == stores["S0001"].region and products[r.product_id].category == category
    sales = [r for r in c.sales.collect() if kept(r) and start <= r.order_date <= end]
    ledger = [r for r in c.clean.collect() if kept(r) and start <= r.week_start <= end]
    alerts = [r for r in c.alerts.collect() if kept(r)]
    for supplier, r in got.items():
        own = lambda rows, supplier=supplier: [x for x in rows if products[x.product_id].supplier_id == supplier]
        assert (r.revenue, r.orders, r.records, r.alert_count) == (
            sum(x.revenue for x in own(sales)), len(own(sales)), len(own(ledger)), len(own(alerts)))
        if own(ledger):
            cost = lambda units, supplier=supplier: float(sum(getattr(x, units) * products[x.product_id].unit_cost for x in own(ledger)))
            weeks = len({x.week_start for x in own(ledger)})
            assert math.isclose(r.turnover, cost("units_sold") / (cost("closing_stock") / weeks))
        else:
            assert r.turnover is None and r.stockout_rate is None and r.random_forest_mae is None and r.closing_value == 0
        assert r.product_count == sum(p.supplier_id == supplier for p in products.values())


def test_unknown_slicers_are_refused(page):
    with pytest.raises(ValueError, match="colour"):
        page[2](by=["category"], where={"colour": ["red"]})
