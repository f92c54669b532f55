"""Each stage stores all the tables that it promises, and strict checks stop a stage."""

from __future__ import annotations

import pytest

from shelfwise.functions.checks import CheckFailed
from shelfwise.operators import cleaning, forecast, orders
from shelfwise.plans import jobs
from tests.helpers import chain, simulated_ledger


def rows(spark, folder, *names):
    return [spark.read.parquet(f"{folder}/{name}").count() for name in names]


def test_cleaning_and_loading_store_every_row_once(spark, odd, tmp_path):
    out = str(tmp_path)
    ledger = spark.read.parquet(f"{odd}/inventory_ledger.parquet").distinct().count()
    clean = jobs.clean_inventory_stage(spark, odd, out).count()
    stored, bad, summary = rows(spark, out, "inventory", "quarantined_ledger_rows", "cleaning_summary")
    assert (stored, stored + bad, summary) == (clean, ledger, 9)
    assert jobs.clean_inventory_lenient_stage(spark, odd, out).count() == rows(spark, out, "lenient_inventory")[0] == ledger
    sales = jobs.load_order_lines_stage(spark, odd, out).count()
    report = spark.read.parquet(f"{out}/order_load_report").first()
    assert rows(spark, out, "sales", "quarantined_order_lines") == [sales, report.invalid_rows] and report.rows_written == sales


def test_backtest_stores_errors_and_selection(spark, sf001, tmp_path):
    holdout = jobs.forecast_backtest(spark, sf001, str(tmp_path))
    assert rows(spark, tmp_path, "forecast_holdout", "forecast_errors", "model_selection", "forecast_dataset_summary") == [
        holdout.count(), 3, 3, 1]
    assert rows(spark, tmp_path, "panel_failures")[0] > 0


def test_strict_modes_stop_on_differences(spark):
    t = chain(spark, simulated_ledger(weeks=3))
    clean = cleaning.clean_inventory(t)
    lines = orders.disaggregate_weekly_sales(clean, t.products, seed=3)
    assert orders.reconcile_sales_to_inventory(clean, lines, strict=True).first().unmatched_keys == 0
    assert forecast.weekly_demand_series(clean, lines, strict=True).count() == clean.count()
    short = lines.where("store_id <> 'HILL' or product_id <> 'RYE'")
    for check in (orders.reconcile_sales_to_inventory, forecast.weekly_demand_series):
        with pytest.raises(CheckFailed):
            check(clean, short, strict=True)
