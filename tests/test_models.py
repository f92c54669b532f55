"""The pooled models on sf0.01: least squares against numpy, the forest on held-out weeks."""

from __future__ import annotations

import math

import numpy as np

from shelfwise.operators import forecast
from shelfwise.plans.context import Context


def test_linear_predictions_match_least_squares(spark, sf001):
    c = Context(spark, sf001)
    cols = forecast.FEATURES
    train = c.split.where("split = 'train'").select(*cols, "units_sold").collect()
    x = np.array([[1.0, *[float(r[k]) for k in cols]] for r in train])
    y = np.array([float(r.units_sold) for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    test = c.split.where("split = 'test'")
    got = {(r.date, r.store_id, r.product_id): r.prediction
           for r in forecast.score(c.linear_model, test).collect()}
    for r in test.collect():
        want = float(beta @ np.array([1.0, *[float(r[k]) for k in cols]]))
        assert abs(got[(r.date, r.store_id, r.product_id)] - want) <= 1e-6 * max(1.0, abs(want))


def test_forest_beats_naive_on_held_out_weeks(spark, sf001):
    c = Context(spark, sf001)
    errors = {r.model: r for r in forecast.forecast_errors(c.holdout).collect()}
    assert errors["random_forest"].mae < errors["naive"].mae
    train = c.split.where("split = 'train'").agg({"units_sold": "min"}).first()[0], \
        c.split.where("split = 'train'").agg({"units_sold": "max"}).first()[0]
    for r in c.holdout.select("random_forest_prediction").collect():
        p = r.random_forest_prediction
        assert math.isfinite(p) and train[0] <= p <= train[1]


def test_next_week_forecast_is_finite_and_in_range(spark, sf001):
    c = Context(spark, sf001)
    rows = c.next_week_forest.collect()
    assert len(rows) == c.complete_panel.select("store_id", "product_id").distinct().count()
    assert all(math.isfinite(r.forecast_demand) and r.forecast_demand >= 0 for r in rows)
