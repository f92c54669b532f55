"""Stage jobs that store their outputs, and the full refresh that chains them.

Each stage writes below an output folder chosen by the caller and returns a
small summary DataFrame.  Later stages read the tables stored by earlier
ones (the published inventory and sales tables) instead of recomputing them
from source, so a refresh computes every table once.

``strict`` makes failed checks stop a stage before it writes.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.checks import CheckFailed
from shelfwise.operators import alerts, business, cleaning, forecast, kpis, orders, quality, star
from shelfwise.plans.context import Context
from shelfwise.session import run_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables

log = logging.getLogger(__name__)

PUBLISHED = {"stores": 4, "products": 6, "suppliers": 5, "inventory": 16, "sales": 10}


def _p(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- ingest and clean
def ingest_raw_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the raw ledger export unchanged (all text) and check the stored row count."""
    raw = Tables.load(spark, data_dir).ledger
    path = _p(out_dir, "raw_inventory_ledger")
    written = sinks.write_table(raw, path)
    stored = sinks.read_table(spark, path)
    if stored.count() != written:
        raise CheckFailed(f"raw ledger: stored rows differ from the {written} rows read")
    return stored.select(*schemas.LEDGER_COLUMNS)


def clean_inventory_stage(spark: SparkSession, data_dir: str, out_dir: str,
                          strict: bool = False) -> DataFrame:
    """Check masters, clean the stored raw ledger, store clean ledger, quarantine and summary."""
    t = Tables.load(spark, data_dir)
    stored_raw = sinks.try_read_table(spark, _p(out_dir, "raw_inventory_ledger"))
    if stored_raw is not None:
        t.ledger = stored_raw.select(*schemas.LEDGER_COLUMNS)
    dims = quality.check_dimensions(t)
    if strict:
        from shelfwise.functions.checks import require

        require(dims.where(F.col("rule") != "labels_missing"), "master data", "rule")
    screened = cleaning.screen_ledger(t).persist()
    sinks.write_table(cleaning.clean_rows(screened), _p(out_dir, "inventory"))
    sinks.write_table(cleaning.quarantine_rows(screened), _p(out_dir, "quarantined_ledger_rows"))
    sinks.write_table(cleaning.cleaning_summary(t, screened), _p(out_dir, "cleaning_summary"))
    screened.unpersist()
    return sinks.read_table(spark, _p(out_dir, "inventory"))


def load_order_lines_stage(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate order lines, store valid ones as sales and the rest as quarantine."""
    t = Tables.load(spark, data_dir)
    screened = orders.screen_order_lines(t).persist()
    sinks.write_table(screened.where(F.col("reason").isNull()).select(*schemas.SALES_COLUMNS),
                      _p(out_dir, "sales"))
    sinks.write_table(screened.where(F.col("reason").isNotNull())
                      .select(*schemas.SALES_COLUMNS, "reason"),
                      _p(out_dir, "quarantined_order_lines"))
    sinks.write_table(orders.order_load_report(t, screened), _p(out_dir, "order_load_report"))
    screened.unpersist()
    return sinks.read_table(spark, _p(out_dir, "sales"))


def clean_inventory_lenient_stage(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the ledger cleaned under the lenient policy."""
    path = _p(out_dir, "lenient_inventory")
    sinks.write_table(cleaning.clean_inventory_lenient(Tables.load(spark, data_dir).ledger), path)
    return sinks.read_table(spark, path)


def disaggregate_weekly_sales_stage(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Store synthetic order lines and check that each ledger week's units are all there."""
    c = Context(spark, data_dir)
    path = _p(out_dir, "synthetic_sales")
    sinks.write_table(orders.disaggregate_weekly_sales(c.clean, c.t.products, seed), path)
    stored = sinks.read_table(spark, path)
    orders.reconcile_sales_to_inventory(c.clean, stored, strict=True)
    return stored


def published_context(spark: SparkSession, data_dir: str, out_dir: str) -> Context:
    """A context whose clean ledger and sales are the stored tables."""
    return Context(spark, data_dir,
                   clean=sinks.read_table(spark, _p(out_dir, "inventory")),
                   sales=sinks.read_table(spark, _p(out_dir, "sales")))


# ---------------------------------------------------------------- publish
def publish_tables(spark: SparkSession, data_dir: str, out_dir: str,
                   ctx: Context | None = None) -> DataFrame:
    """Store the five base tables, register them for SQL and check read-back row counts."""
    c = ctx if ctx is not None else Context(spark, data_dir)
    frames = {"stores": c.t.stores, "products": c.t.products, "suppliers": c.t.suppliers,
              "inventory": c.clean, "sales": c.sales}
    rows = []
    for name, df in frames.items():
        path = _p(out_dir, f"published_{name}")
        written = sinks.write_table(df, path)
        stored = sinks.read_table(spark, path)
        stored.createOrReplaceTempView(name)
        n = stored.count()
        if n != written:
            raise CheckFailed(f"{name}: read back {n} rows, wrote {written}")
        rows.append((name, n, len(stored.columns)))
    return _summary(spark, rows, "table_name string, row_count bigint, column_count int")


def published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return sinks.read_table(spark, _p(out_dir, f"published_{name}"))


def reconcile_control_totals(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Six control totals of the stored tables against their recomputation from source."""
    c = Context(spark, data_dir)
    publish_tables(spark, data_dir, out_dir, c)
    fresh = Context(spark, data_dir, reuse=False)
    return quality.reconcile_control_totals(fresh.clean, fresh.sales,
                                            published(spark, out_dir, "inventory"),
                                            published(spark, out_dir, "sales"))


def dataset_diff(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stored clean ledger against clean_inventory recomputed from source, as a multiset diff."""
    c = Context(spark, data_dir)
    sinks.write_table(c.clean, _p(out_dir, "published_inventory"))
    return quality.dataset_diff(published(spark, out_dir, "inventory"),
                                Context(spark, data_dir, reuse=False).clean)


BUSINESS_QUERIES: list[tuple[str, Callable[[Context], DataFrame]]] = [
    ("monthly_revenue", lambda c: business.monthly_revenue(c.sales)),
    ("monthly_orders", lambda c: business.monthly_orders(c.sales)),
    ("monthly_units", lambda c: business.monthly_units(c.sales)),
    ("product_sales_ranking", lambda c: business.product_sales_ranking(c.sales, c.t.products)),
    ("category_sales_ranking", lambda c: business.category_sales_ranking(c.sales, c.t.products)),
    ("region_sales_ranking", lambda c: business.region_sales_ranking(c.sales, c.t.small_stores)),
    ("monthly_revenue_growth", lambda c: business.monthly_revenue_growth(c.sales, c.clean)),
    ("latest_inventory_level", lambda c: business.latest_inventory_level(c.clean)),
    ("stockout_rate", lambda c: business.stockout_rate(c.clean)),
    ("below_reorder_point", lambda c: business.below_reorder_point(c.clean)),
    ("below_safety_stock", lambda c: business.below_safety_stock(c.clean)),
    ("latest_units_by_region", lambda c: business.latest_units_by_region(c.clean, c.t.small_stores)),
    ("latest_units_by_category", lambda c: business.latest_units_by_category(c.clean, c.t.products)),
    ("monthly_ledger_units", lambda c: business.monthly_ledger_units(c.clean)),
    ("supplier_product_count", lambda c: business.supplier_product_count(c.t.suppliers, c.t.products)),
    ("supplier_lead_time", lambda c: business.supplier_lead_time(c.t.suppliers)),
    ("supplier_reliability", lambda c: business.supplier_reliability(c.t.suppliers)),
    ("supplier_stockout_rate", lambda c: business.supplier_stockout_rate(c.clean, c.t.small_suppliers)),
]
MAY_BE_EMPTY = {"below_reorder_point", "below_safety_stock"}


def business_query_run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the eighteen business queries over the published tables and report row counts."""
    publish_tables(spark, data_dir, out_dir)
    t = Tables(stores=published(spark, out_dir, "stores"),
               suppliers=published(spark, out_dir, "suppliers"),
               products=published(spark, out_dir, "products"),
               ledger=Tables.load(spark, data_dir).ledger,
               order_lines=Tables.load(spark, data_dir).order_lines)
    c = Context(spark, data_dir, tables=t, clean=published(spark, out_dir, "inventory"),
                sales=published(spark, out_dir, "sales"))
    rows = []
    for i, (name, q) in enumerate(BUSINESS_QUERIES, start=1):
        n = q(c).count()
        if n == 0 and name not in MAY_BE_EMPTY:
            raise CheckFailed(f"business query {name} returned no row")
        rows.append((i, name, n))
    return _summary(spark, rows, "position int, query string, rows bigint")


# ---------------------------------------------------------------- KPI export
KPI_FILES = ["monthly_kpis", "product_kpis", "category_kpis", "region_kpis", "store_kpis",
             "supplier_kpis", "latest_inventory_snapshot", "overall_kpis"]


def kpi_tables(c: Context) -> dict[str, DataFrame]:
    return {
        "monthly_kpis": kpis.monthly_kpis(c.sales, c.clean),
        "product_kpis": kpis.product_kpis(c.sales_e, c.fact, c.t.products),
        "category_kpis": kpis.category_kpis(c.sales_e, c.fact, c.t.products),
        "region_kpis": kpis.region_kpis(c.sales_e, c.fact, c.t.small_stores, c.snapshot),
        "store_kpis": kpis.store_kpis(c.sales_e, c.fact, c.t.small_stores, c.snapshot),
        "supplier_kpis": kpis.supplier_kpis(c.sales_e, c.fact, c.t.small_suppliers, c.t.products),
        "latest_inventory_snapshot": c.snapshot,
        "overall_kpis": kpis.overall_kpis(c.sales, c.fact),
    }


def reconcile_kpis(c: Context, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    k = tables if tables is not None else kpi_tables(c)
    return kpis.reconcile_kpis(
        k["product_kpis"], k["category_kpis"], k["region_kpis"],
        kpis.overall_totals(c.sales, c.fact), c.clean, k["latest_inventory_snapshot"],
        k["monthly_kpis"], business.monthly_revenue(c.sales), business.monthly_orders(c.sales),
        business.monthly_units(c.sales), business.product_sales_ranking(c.sales, c.t.products),
        business.category_sales_ranking(c.sales, c.t.products),
        business.region_sales_ranking(c.sales, c.t.small_stores),
        business.monthly_revenue_growth(c.sales, c.clean), business.stockout_rate(c.clean))


def export_kpi_tables(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False,
                      ctx: Context | None = None) -> DataFrame:
    """Compute, cross-check and export the KPI tables; returns the formatted headline table."""
    c = ctx if ctx is not None else Context(spark, data_dir)
    computed = kpi_tables(c)
    # Each KPI table is computed once and stored apart from the exports; the cross-checks and
    # the text exports read the stored copies.
    tables, apart = {}, run_dir(spark, "kpi_tables")
    for name, df in computed.items():
        path = _p(apart, name)
        sinks.write_table(df, path)
        tables[name] = sinks.read_table(spark, path)
    checks = reconcile_kpis(c, tables)
    sinks.write_table(checks, _p(out_dir, "kpi_checks"))
    failed = sinks.read_table(spark, _p(out_dir, "kpi_checks")).where(~F.col("passed"))
    if strict and failed.count():
        raise CheckFailed("KPI reconciliation failed: " + ", ".join(
            r["check"] for r in failed.collect()))
    for name in KPI_FILES:
        df = tables[name]
        text = (kpis.format_overall_kpis(df) if name == "overall_kpis"
                else kpis.format_kpi_table(df))
        sinks.write_csv(text, _p(out_dir, f"kpi/{name}"))
    return kpis.format_overall_kpis(computed["overall_kpis"])


# ---------------------------------------------------------------- forecasting and alerts
def forecast_backtest(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False,
                      ctx: Context | None = None) -> DataFrame:
    """Check the panel, backtest the three models, store holdout, errors, selection and summary."""
    c = ctx if ctx is not None else Context(spark, data_dir)
    sinks.write_table(forecast.check_panel(c.panel), _p(out_dir, "panel_failures"))
    path = _p(out_dir, "forecast_holdout")
    sinks.write_table(c.holdout, path)
    holdout = sinks.read_table(spark, path)
    errors = forecast.forecast_errors(holdout, strict=True)
    sinks.write_table(errors, _p(out_dir, "forecast_errors"))
    sinks.write_table(forecast.select_model(sinks.read_table(spark, _p(out_dir, "forecast_errors")),
                                            holdout), _p(out_dir, "model_selection"))
    sinks.write_table(forecast.forecast_dataset_summary(c.features, c.split),
                      _p(out_dir, "forecast_dataset_summary"))
    return holdout


def forecast_and_alert(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False,
                       ctx: Context | None = None) -> DataFrame:
    """Forecast next week with a refitted forest, store it, classify risk and store the alerts."""
    c = ctx if ctx is not None else Context(spark, data_dir)
    sinks.write_table(alerts.check_alert_inputs(c.snapshot, c.complete_panel, c.t.suppliers), _p(out_dir, "alert_input_checks"))
    if strict:
        from shelfwise.functions.checks import require

        require(sinks.read_table(spark, _p(out_dir, "alert_input_checks")), "alert inputs")
    fpath = _p(out_dir, "next_week_forecast")
    sinks.write_table(c.next_week_forest, fpath)
    fc = sinks.read_table(spark, fpath)
    table = alerts.inventory_alerts(fc, c.snapshot, c.recent_demand, c.t.small_suppliers)
    apath = _p(out_dir, "inventory_alerts")
    sinks.write_table(table, apath)
    stored = sinks.read_table(spark, apath)
    sinks.write_table(alerts.alert_distribution(stored, strict=True), _p(out_dir, "alert_distribution"))
    return stored


def publish_star_schema(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False,
                        ctx: Context | None = None) -> DataFrame:
    """Reconcile and export four dimensions and five facts as CSV; report read-back row counts."""
    c = ctx if ctx is not None else Context(spark, data_dir)
    holdout = sinks.try_read_table(spark, _p(out_dir, "forecast_holdout"))
    holdout = holdout if holdout is not None else c.holdout
    alert_rows = sinks.try_read_table(spark, _p(out_dir, "inventory_alerts"))
    alert_rows = alert_rows if alert_rows is not None else c.forest_alerts
    sfact = star.sales_fact(c.sales, c.t.small_stores, c.t.products, c.t.small_suppliers)
    checks = star.reconcile_star_schema(sfact, c.sales, kpis.overall_totals(c.sales, c.fact), c.clean,
                                        c.t.products, c.snapshot, holdout, c.panel, alert_rows)
    sinks.write_table(checks, _p(out_dir, "star_checks"))
    failed = sinks.read_table(spark, _p(out_dir, "star_checks")).where(~F.col("passed"))
    if strict and failed.count():
        raise CheckFailed("star schema reconciliation failed: " + ", ".join(
            r["check"] for r in failed.collect()))
    tables = {
        "dim_date": (star.date_dimension(c.sales, c.clean, alert_rows), ["date"]),
        "dim_store": (c.t.stores, ["store_id"]),
        "dim_product": (c.t.products, ["product_id"]),
        "dim_supplier": (c.t.suppliers, ["supplier_id"]),
        "fact_sales": (sfact, ["order_id"]),
        "fact_inventory": (c.clean, ["store_id", "product_id", "week_start"]),
        "fact_inventory_snapshot": (c.snapshot, ["store_id", "product_id"]),
        "fact_forecast_evaluation": (holdout, ["date", "store_id", "product_id"]),
        "fact_alerts": (alert_rows, ["store_id", "product_id"]),
    }
    rows = []
    for name, (df, key) in tables.items():
        path = _p(out_dir, f"star/{name}")
        sinks.write_csv(df, path, sort_by=key)
        n = spark.read.option("header", True).csv(path).count()
        rows.append((name, n))
    return _summary(spark, rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- full refresh
STAGES = ["ingest_raw_ledger", "clean_inventory", "load_order_lines", "publish_tables",
          "export_kpi_tables", "forecast_backtest", "forecast_and_alert", "publish_star_schema"]


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Run every stage in order, stopping at the first failure; later stages are skipped."""
    def ctx() -> Context:
        return published_context(spark, data_dir, out_dir)

    runners: dict[str, Callable[[], DataFrame]] = {
        "ingest_raw_ledger": lambda: ingest_raw_ledger(spark, data_dir, out_dir),
        "clean_inventory": lambda: clean_inventory_stage(spark, data_dir, out_dir, strict),
        "load_order_lines": lambda: load_order_lines_stage(spark, data_dir, out_dir),
        "publish_tables": lambda: publish_tables(spark, data_dir, out_dir, ctx()),
        "export_kpi_tables": lambda: export_kpi_tables(spark, data_dir, out_dir, strict, ctx()),
        "forecast_backtest": lambda: forecast_backtest(spark, data_dir, out_dir, strict, ctx()),
        "forecast_and_alert": lambda: forecast_and_alert(spark, data_dir, out_dir, strict, ctx()),
        "publish_star_schema": lambda: publish_star_schema(spark, data_dir, out_dir, strict, ctx()),
    }
    rows: list[tuple] = []
    failed = False
    for i, stage in enumerate(STAGES, start=1):
        if failed:
            rows.append((i, stage, "skipped", None))
            continue
        try:
            n = runners[stage]().count()
            rows.append((i, stage, "ok", n))
        except Exception as e:
            log.warning("stage %s failed: %s", stage, e)
            failed = True
            rows.append((i, stage, "failed", None))
    return _summary(spark, rows, "position int, stage string, status string, rows_written bigint")
