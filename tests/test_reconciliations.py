"""Cross-checks of KPI tables and star schema: all pass on a consistent chain, and each fault is reported."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import cleaning, orders
from shelfwise.plans import jobs
from shelfwise.plans.context import Context
from tests.helpers import SPRING, chain, simulated_ledger

WEEKS = 12


@pytest.fixture(scope="module")
def shop(spark):
    t = chain(spark, simulated_ledger(weeks=WEEKS))
    clean = cleaning.clean_inventory(t).persist()
    sales = orders.disaggregate_weekly_sales(clean, t.products, seed=5).select(*schemas.SALES_COLUMNS).persist()
    return Context(spark, "", tables=t, clean=clean, sales=sales)


def failed(checks):
    return {r.check: r.violations for r in checks.collect() if not r.passed}


ONE = "store_id = 'HILL' and product_id = 'RYE'"
LAST = f"{ONE} and week_start = date'{SPRING + dt.timedelta(weeks=WEEKS - 1)}'"


def changed(column, value, where=ONE):
    """The table with another value, of the same type, in one column of some rows."""
    return lambda df: df.withColumn(column, F.expr(f"if({where}, {value}, {column})").cast(df.schema[column].dataType))


def first_line_free(df):
    return changed("revenue", 0, f"order_id = '{df.agg(F.min('order_id')).first()[0]}'")(df)


#: Per run, what is done to which table, and the checks that must fail with their counts.
STAR_FAULTS = [
    ({"sfact": first_line_free, "clean": changed("supplier_id", "'FARM'"), "snapshot": changed("inventory_value", -1),
      "holdout": lambda df: df.union(df.where(ONE).limit(1)), "alerts": changed("risk_status", "'FINE'")},
     {"sales_unchanged": 1, "sales_totals": 1, "inventory_dimensions_agree": WEEKS, "snapshot_values": 1, "forecast_keys_unique": 1,
      "alert_status_valid": 1, "alert_counts_add_up": 1}),
    ({"clean": changed("units_sold", "units_sold + 1", LAST), "snapshot": lambda df: df.where(f"not ({ONE})"),
      "holdout": changed("actual_demand", -5), "alerts": changed("forecast_date", "forecast_date + 7", "true")},
     {"inventory_units_per_key": 1, "inventory_units_total": 1, "snapshot_pairs": 1, "alert_snapshot_agree": 1, "forecast_actuals": 2,
      "alert_date": 9}),
]


def test_kpi_faults_are_reported_once(shop):
    tables = jobs.kpi_tables(shop)
    products = tables["product_kpis"].withColumns({  # both totals differ, which is still one failed check
        "synthetic_revenue": (F.col("synthetic_revenue") + 1).cast("decimal(18,2)"), "units_sold": F.col("units_sold") + 1})
    found = failed(jobs.reconcile_kpis(shop, tables | {"product_kpis": products}))
    assert found == {"product_totals": 1, "q04_q06": 3}
    snapshot = tables["latest_inventory_snapshot"]
    found = failed(jobs.reconcile_kpis(shop, tables | {"latest_inventory_snapshot": snapshot.union(snapshot.where(ONE))}))
    assert found == {"snapshot_unique": 1}
