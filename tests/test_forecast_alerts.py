"""Demand features without leakage, the split, error metrics, model choice and the risk rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from shelfwise.functions.checks import CheckFailed
from shelfwise.operators import forecast

START = dt.date(2025, 1, 6)


def _panel(spark, demand=lambda store, i: i, weeks=35):
    rows = [(START + dt.timedelta(days=7 * i), s, "P1", int(demand(s, i)))
            for s in ("S1", "S2") for i in range(weeks)]
    return spark.createDataFrame(rows, "date date, store_id string, product_id string, units_sold bigint")


def test_features_equal_a_plain_calculation(spark):
    rng = random.Random(11)
    units = {s: [rng.randrange(90) for _ in range(45)] for s in ("S1", "S2")}
    got = {(r.store_id, (r.date - START).days // 7): r
           for r in forecast.demand_features(_panel(spark, lambda s, i: units[s][i], weeks=45)).collect()}
    for (store, i), r in got.items():
        past = units[store][:i]
        mean = lambda n, past=past: sum(past[-n:]) / n if len(past) >= n else None
        assert [r.lag_1, r.lag_7] == [past[-n] if len(past) >= n else None for n in (1, 7)]
        assert r.rolling_mean_7 == pytest.approx(mean(7)) and r.rolling_mean_30 == pytest.approx(mean(30))
        assert (r.month, r.week_of_year) == (r.date.month, r.date.isocalendar().week)
    assert len(got) == 90


def _split(spark, bump=0):
    """Demand with a yearly wave, split in time; `bump` is added in the holdout weeks only."""
    rng = random.Random(12)
    units = {(s, i): 30 + round(12 * math.sin(i / 4)) + rng.randrange(9) for s in ("S1", "S2") for i in range(60)}
    return forecast.chronological_split(forecast.demand_features(
        _panel(spark, lambda s, i: units[s, i] + bump * (i >= 54), weeks=60)))


def test_forest_settings_are_chosen_without_the_holdout(spark):
    candidates = [forecast.ForestSettings(5, 2, 16), forecast.ForestSettings(5, 6, 16), forecast.ForestSettings(5, 4, 32)]
    plain, bumped = (forecast.tune_forest(_split(spark, bump), candidates, weeks=3).collect() for bump in (0, 40))
    assert [r[:6] for r in plain] == [r[:6] for r in bumped] and {r.validation_rows for r in plain} == {6}
    best = [r for r in plain if r.chosen]
    assert len(best) == 1 and best[0].validation_mae == min(r.validation_mae for r in plain)
    assert [r.holdout_mae is None for r in plain] == [not r.chosen for r in plain]
    assert max(r.holdout_mae or 0 for r in bumped) > best[0].holdout_mae


def test_split_keeps_whole_weeks_in_order(spark):
    s = forecast.chronological_split(forecast.demand_features(_panel(spark, weeks=40)))
    rows = s.collect()
    train = {r.date for r in rows if r.split == "train"}
    test = {r.date for r in rows if r.split == "test"}
    assert train and test and max(train) < min(test) and not (train & test)
    dates = sorted(train | test)
    assert min(test) == dates[int(len(dates) * 0.8)]


def test_split_fails_without_eligible_rows(spark):
    with pytest.raises(CheckFailed):
        forecast.chronological_split(forecast.demand_features(_panel(spark, weeks=20)))


def _holdout(spark, preds):
    rows = [(START, f"S{i}", "P1", a, n, lr, rf) for i, (a, n, lr, rf) in enumerate(preds)]
    return spark.createDataFrame(rows, "date date, store_id string, product_id string, "
                                       "actual_demand bigint, naive_prediction double, "
                                       "linear_regression_prediction double, "
                                       "random_forest_prediction double")


def test_errors_and_model_choice(spark):
    h = _holdout(spark, [(4, 7.0, 4.5, 5.0), (9, 8.0, 9.0, 8.0), (2, 4.0, 2.0, 2.5)])
    e = {r.model: r for r in forecast.forecast_errors(h).collect()}
    assert abs(e["naive"].mae - 2) < 1e-12 and abs(e["naive"].rmse - math.sqrt(14 / 3)) < 1e-12
    sel = {r.model: r for r in forecast.select_model(forecast.forecast_errors(h), h).collect()}
    assert sum(r.recommended for r in sel.values()) == 1
    assert sel["linear_regression"].recommended and sel["linear_regression"].best_by_mae
    bad = _holdout(spark, [(1, 2.0, float("nan"), 1.0)])
    with pytest.raises(CheckFailed):
        forecast.forecast_errors(bad)


def test_negative_learned_model_is_not_recommended(spark):
    h = _holdout(spark, [(1, 3.0, -0.1, 2.0), (3, 1.0, 3.0, 3.5), (5, 2.0, 5.0, 4.0)])
    sel = {r.model: r for r in forecast.select_model(forecast.forecast_errors(h), h).collect()}
    assert sel["linear_regression"].negative_predictions == 1
    assert sel["random_forest"].recommended


RULES = [  # stock, forecast, safety, reorder, average, status
    (12, 12, 3, 2, 9, "STOCKOUT_RISK"), (37, 41.5, 5, 60, 20, "STOCKOUT_RISK"), (0, 7, 3, 2, 9, "STOCKOUT_RISK"),
    (50, 30, 20.5, 10, 40, "LOW_STOCK"), (50, 30, 20, 50, 40, "LOW_STOCK"), (50, 30, 20, 49, 40, "NORMAL"),
    (15, 3, 4, 9, 0, "OVERSTOCK"), (96, 11, 5, 30, 12, "OVERSTOCK"), (95, 11, 5, 30, 12, "NORMAL"),
]


ALERT = dict(forecast_date=dt.date(2025, 1, 13), inventory_week_start=START, product_id="P1", current_stock=9, forecast_demand=2.0,
             safety_stock=3, reorder_point=4, average_weekly_demand=2.5, weeks_of_supply=3.6, risk_status="NORMAL", risk_reason="fine")
ALERT_SCHEMA = ("store_id string, forecast_date date, inventory_week_start date, product_id string, current_stock bigint, "
                "forecast_demand double, safety_stock bigint, reorder_point bigint, average_weekly_demand double, "
                "weeks_of_supply double, risk_status string, risk_reason string")


def test_check_panel_lists_broken_series(spark):
    rows = [(START + dt.timedelta(days=7 * i), "S1", "P1", 1) for i in range(4)]
    rows += [(START + dt.timedelta(days=7 * i), "S2", "P1", 1) for i in (0, 1, 3)]  # a gap
    rows += [(START + dt.timedelta(days=7 * i), "S3", "P1", 1) for i in range(4)]
    rows += [(START, "S3", "P1", 2), (START + dt.timedelta(days=9), "S3", "P1", 1)]  # a repeat, a Wednesday
    panel = spark.createDataFrame(rows, "date date, store_id string, product_id string, units_sold bigint")
    got = {r.store_id: r for r in forecast.check_panel(panel).collect()}
    assert set(got) == {"S2", "S3"}
    assert (got["S2"].weeks_present, got["S2"].weeks_missing) == (3, 1)
    assert (got["S3"].weeks_present, got["S3"].weeks_missing) == (5, 0)
    assert (got["S3"].duplicate_keys, got["S3"].non_monday) == (1, 1)
    assert forecast.complete_series(panel).select("store_id").distinct().collect()[0].store_id == "S1"
