"""Every job as a function of (spark, data_dir) returning its result DataFrame.

``data_dir`` holds the five source tables as Parquet.  These functions only
wire operators together; the operators hold the logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    business,
    cleaning,
    dashboard,
    explore,
    forecast,
    kpis,
    lead_time_forecast,
    ledger,
    order_policies,
    orders,
    quality,
    replenishment,
    table_contracts,
)
from shelfwise.plans import jobs
from shelfwise.plans.context import Context
from shelfwise.session import run_dir
from shelfwise.sources.tables import delivered_table


# ---------------------------------------------------------------- cleaning
def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_inventory_stage(spark, data_dir, run_dir(spark, "clean_inventory"))


def quarantined_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_rows(Context(spark, data_dir).screened_ledger)


def clean_inventory_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_inventory_lenient_stage(spark, data_dir, run_dir(spark, "clean_inventory_lenient"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return cleaning.cleaning_summary(c.t, c.screened_ledger)


# ---------------------------------------------------------------- order lines
def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_order_lines_stage(spark, data_dir, run_dir(spark, "load_order_lines"))


def check_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.check_sales(Context(spark, data_dir).t)


def reconcile_sales_to_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return orders.reconcile_sales_to_inventory(c.clean, c.sales)


def disaggregate_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.disaggregate_weekly_sales_stage(spark, data_dir, run_dir(spark, "disaggregate_weekly_sales"))


# ---------------------------------------------------------------- business queries
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.monthly_revenue(Context(spark, data_dir).sales)


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.monthly_orders(Context(spark, data_dir).sales)


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.monthly_units(Context(spark, data_dir).sales)


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.product_sales_ranking(c.sales, c.t.products)


def category_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.category_sales_ranking(c.sales, c.t.products)


def region_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.region_sales_ranking(c.sales, c.t.small_stores)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.monthly_revenue_growth(c.sales, c.clean)


def latest_inventory_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.latest_inventory_level(Context(spark, data_dir).clean)


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.stockout_rate(Context(spark, data_dir).clean)


def below_reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.below_reorder_point(Context(spark, data_dir).clean)


def below_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.below_safety_stock(Context(spark, data_dir).clean)


def latest_units_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.latest_units_by_region(c.clean, c.t.small_stores)


def latest_units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.latest_units_by_category(c.clean, c.t.products)


def monthly_ledger_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.monthly_ledger_units(Context(spark, data_dir).clean)


def supplier_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.supplier_product_count(c.t.suppliers, c.t.products)


def supplier_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.supplier_lead_time(Context(spark, data_dir).t.suppliers)


def supplier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return business.supplier_reliability(Context(spark, data_dir).t.suppliers)


def supplier_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return business.supplier_stockout_rate(c.clean, c.t.small_suppliers)


# ---------------------------------------------------------------- KPIs
def inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).fact


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.product_kpis(c.sales_e, c.fact, c.t.products)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.category_kpis(c.sales_e, c.fact, c.t.products)


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.region_kpis(c.sales_e, c.fact, c.t.small_stores, c.snapshot)


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.store_kpis(c.sales_e, c.fact, c.t.small_stores, c.snapshot)


def supplier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.supplier_kpis(c.sales_e, c.fact, c.t.small_suppliers, c.t.products)


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.overall_kpis(c.sales, c.fact)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.monthly_kpis(c.sales, c.clean)


def latest_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).snapshot


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return kpis.top_products_by_revenue(kpis.product_kpis(c.sales_e, c.fact, c.t.products))


# ---------------------------------------------------------------- lenient ledger queries
def fill_and_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.fill_and_stockout_rate(Context(spark, data_dir).lenient)


def stockout_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stockout_by_category(Context(spark, data_dir).lenient)


def stockout_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return ledger.stockout_by_region(c.lenient, c.t.small_stores)


def top_lost_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return ledger.top_lost_sales_products(c.lenient, c.t.products)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return ledger.supplier_scorecard(c.lenient, c.t.small_suppliers)


def safety_stock_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.safety_stock_early_warning(Context(spark, data_dir).lenient)


def spoilage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return ledger.spoilage_by_category(c.lenient, c.t.products)


def monthly_stockout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.monthly_stockout_trend(Context(spark, data_dir).lenient)


def store_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return ledger.store_type_performance(c.lenient, c.t.small_stores, c.t.products)


def top_reorder_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return ledger.top_reorder_frequency(c.lenient, c.t.products)


# ---------------------------------------------------------------- exploratory analysis
def flat_inventory_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).flat


def sku_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.sku_turnover(Context(spark, data_dir).flat)


def category_turnover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_turnover_days(explore.sku_turnover(Context(spark, data_dir).flat))


def stockout_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.stockout_breakdown(Context(spark, data_dir).flat)


def supplier_stockout_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return explore.supplier_stockout_correlation(c.flat, c.t.small_suppliers)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.moving_average_forecast(Context(spark, data_dir).flat)


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return explore.forecast_mape(explore.moving_average_forecast(c.flat),
                                 explore.best_selling_product(c.flat))


def supply_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return explore.supply_chain_summary(c.flat, c.t.small_suppliers, c.t.products)


# ---------------------------------------------------------------- quality
def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_dimensions(Context(spark, data_dir).t)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationships(Context(spark, data_dir).t)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.check_constraints(c.t, c.clean, c.sales)


def audit_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_stock_balance(Context(spark, data_dir).clean)


def audit_week_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_week_transitions(Context(spark, data_dir).clean)


def audit_stockout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_stockout_flags(Context(spark, data_dir).clean)


def profile_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_iqr_outliers(Context(spark, data_dir).t.ledger)


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_iqr_outliers(Context(spark, data_dir).t.ledger)


def profile_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.profile_category_spellings(c.t.ledger, c.t.products)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.profile_tables(c.t, c.clean, c.sales)


def approx_monthly_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_monthly_distinct_orders(Context(spark, data_dir).t.order_lines)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_demand_quantiles(Context(spark, data_dir).clean)


# ---------------------------------------------------------------- forecasting
def weekly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).panel


def check_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.check_panel(Context(spark, data_dir).panel)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).features


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).split.select("date", "store_id", "product_id", "split")


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.naive_forecast(Context(spark, data_dir).split)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    test = c.split.where("split = 'test'")
    return forecast.score(c.linear_model, test)


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    test = c.split.where("split = 'test'")
    return forecast.score(c.forest_model, test)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.forecast_backtest(spark, data_dir, run_dir(spark, "forecast_backtest"))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_errors(Context(spark, data_dir).holdout)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return forecast.select_model(forecast.forecast_errors(c.holdout), c.holdout)


def tune_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.tune_forest(Context(spark, data_dir).split)


def next_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).next_features


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).next_week_forest


def forecast_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return forecast.forecast_dataset_summary(c.features, c.split)


# ---------------------------------------------------------------- alerts
def recent_average_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).recent_demand


def inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).alerts


def forecast_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.forecast_and_alert(spark, data_dir, run_dir(spark, "forecast_and_alert"))


# ---------------------------------------------------------------- deliveries and stock planning
def supplier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Context(spark, data_dir).t
    return replenishment.supplier_delivery_performance(t.purchase_orders, t.receipts, t.suppliers)


def recover_missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return replenishment.recover_missing_receipts(c.clean, c.t.receipts)


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return replenishment.replenishment_plan(c.recent_demand, c.snapshot, c.t.products, c.t.suppliers,
                                            c.t.purchase_orders, c.t.receipts)


def optimize_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return replenishment.optimize_safety_stock(c.clean, c.snapshot, c.t.products, c.t.purchase_orders, c.t.receipts)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return replenishment.stock_ageing(c.snapshot, c.t.receipts, c.t.products)


def plan_store_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.plan_store_transfers(Context(spark, data_dir).alerts)


def replay_order_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return order_policies.replay_order_policies(c.clean, c.t.products, c.t.suppliers)


def forecast_lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return lead_time_forecast.forecast_lead_time_demand(c.complete_panel, c.t.products, c.t.suppliers)


# ---------------------------------------------------------------- KPI checks and highlights
def reconcile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reconcile_kpis(Context(spark, data_dir))


def business_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    k = jobs.kpi_tables(c)
    return kpis.business_highlights(k["product_kpis"], k["category_kpis"], k["region_kpis"],
                                    k["store_kpis"], k["supplier_kpis"], k["monthly_kpis"], c.sales)


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dashboard page: flagship and express stores from February on, by supplier."""
    c = Context(spark, data_dir)
    return dashboard.dashboard_measures(
        c.sales, c.clean, c.alerts, c.holdout, c.t.stores, c.t.products, c.t.suppliers, by=["supplier_id"],
        where={"store_type": ["Flagship", "Express"]}, start=dt.date(2024, 2, 1), end=dt.date(2024, 12, 31))


# ---------------------------------------------------------------- stages that store tables
def ingest_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_raw_ledger(spark, data_dir, run_dir(spark, "ingest_raw_ledger"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_tables(spark, data_dir, run_dir(spark, "publish_tables"))


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reconcile_control_totals(spark, data_dir, run_dir(spark, "reconcile_control_totals"))


def dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dataset_diff(spark, data_dir, run_dir(spark, "dataset_diff"))


def business_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.business_query_run(spark, data_dir, run_dir(spark, "business_query_run"))


def export_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_kpi_tables(spark, data_dir, run_dir(spark, "export_kpi_tables"))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_star_schema(spark, data_dir, run_dir(spark, "publish_star_schema"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.full_refresh(spark, data_dir, run_dir(spark, "full_refresh"))


# ---------------------------------------------------------------- further reports
def quarantined_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    from pyspark.sql import functions as F

    from shelfwise import schemas

    return c.screened_orders.where(F.col("reason").isNotNull()).select(
        *schemas.SALES_COLUMNS, "reason")


def order_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_load_report(Context(spark, data_dir).t)


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    names = table_contracts.BASE_TABLES
    return table_contracts.check_table_contract({name: delivered_table(spark, data_dir, name) for name in names})


def demand_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return forecast.demand_mismatches(c.clean, c.sales)
