"""All report measures under one choice of slicers and one grouping.

Each fact is first summed to store and product, and only these sums meet the master data that slicers and groups
refer to.  The facts are then stacked, not joined: every group has one row from each, and
picking the filled value of each column puts them side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import count_if, money, ratio
from shelfwise.operators.alerts import STATUSES

SERIES = ["store_id", "product_id"]
STORE_SLICERS = ["store_id", "region", "store_type"]
PRODUCT_SLICERS = ["product_id", "category", "supplier_id"]

#: Measures in report order; those named here are 0 for groups without rows, the others NULL.
MEASURES = [
    "revenue", "orders", "units", "average_order_value", "average_selling_price",
    "records", "stockout_records", "stockout_rate", "fill_rate", "cogs", "closing_value", "turnover",
    "current_inventory", "inventory_value", "snapshot_week", "forecast_week", "forecast_demand", "alert_count",
    "stockout_risk_count", "low_stock_count", "overstock_count", "normal_count",
    "actual_demand", "naive_prediction", "linear_regression_prediction", "random_forest_prediction",
    "random_forest_mae", "random_forest_rmse", "product_count", "supplier_reliability", "average_lead_time",
]
ZERO = {
    "revenue", "orders", "units", "records", "stockout_records", "cogs", "closing_value", "current_inventory", "inventory_value",
    "forecast_demand", "alert_count", "stockout_risk_count", "low_stock_count", "overstock_count", "normal_count", "actual_demand",
    "naive_prediction", "linear_regression_prediction", "random_forest_prediction", "product_count",
}


def between(df: DataFrame, day: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(day) >= F.lit(start))
    return df if end is None else df.where(F.col(day) <= F.lit(end))


def dashboard_measures(sales: DataFrame, clean: DataFrame, alerts: DataFrame, holdout: DataFrame, stores: DataFrame,
                       products: DataFrame, suppliers: DataFrame, by: Sequence[str],
                       where: Mapping[str, Sequence[str]] | None = None, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """One row per group with every measure of sales, inventory, alerts, forecasts and suppliers.

    `by` and the keys of `where` are any of STORE_SLICERS and PRODUCT_SLICERS; `where` gives the values to keep.  Both
    dates count, and limit sales by order_date, inventory by week_start and forecasts by date, never
    alerts.  Groups by product attributes alone list every group of the product master, whatever the
    filters; other groupings list those with rows.  The supplier columns ignore all filters.
    """
    where = where or {}
    unknown = {*by, *where} - {*STORE_SLICERS, *PRODUCT_SLICERS}
    if unknown or not by:
        raise ValueError(f"group and filter by {STORE_SLICERS + PRODUCT_SLICERS}, not {sorted(unknown)}")

    def chosen(master: DataFrame, slicers: list[str], *more: str) -> DataFrame:
        rows = master.select(*slicers, *more)
        return reduce(lambda df, s: df.where(F.col(s).isin(list(where[s]))), [s for s in slicers if s in where], rows)

    places, goods = chosen(stores, STORE_SLICERS), chosen(products, PRODUCT_SLICERS, "unit_cost")
    placed = lambda fact: fact.join(places, "store_id").join(goods, "product_id")
    value = lambda units: F.sum(F.col(units) * F.col("unit_cost"))

    sold = between(sales, "order_date", start, end).groupBy(*SERIES).agg(
        F.sum("revenue").alias("revenue"), F.count("order_id").alias("orders"), F.sum("quantity").alias("units"))
    sold = placed(sold).groupBy(*by).agg(*(F.sum(c).alias(c) for c in ("revenue", "orders", "units")))
    sold = sold.select(*by, money(F.col("revenue")).alias("revenue"), "orders", "units",
                       ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
                       ratio(F.col("revenue"), F.col("units")).alias("average_selling_price"))

    kept = between(clean, "week_start", start, end).select(*SERIES, "week_start", "stockout_flag", "units_sold", "closing_stock")
    weekly = placed(kept).groupBy(*by, "week_start").agg(  # the ledger has one row for each series and week
        F.count("*").alias("records"), F.sum("stockout_flag").alias("stockout_records"),
        value("units_sold").alias("cogs"), value("closing_stock").alias("closing_value"))
    stock = weekly.groupBy(*by).agg(F.count("*").alias("weeks"), *(
        F.sum(c).alias(c) for c in ("records", "stockout_records", "cogs", "closing_value")))
    rate = ratio(F.col("stockout_records"), F.col("records"))
    stock = stock.select(
        *by, "records", "stockout_records", rate.alias("stockout_rate"), (1 - rate).alias("fill_rate"),
        money(F.col("cogs")).alias("cogs"), money(F.col("closing_value")).alias("closing_value"),
        F.try_divide(F.col("cogs").cast("double") * F.col("weeks"), F.col("closing_value").cast("double")).alias("turnover"))

    own = ["current_stock", "inventory_week_start", "forecast_date", "forecast_demand", "risk_status"]
    risks = placed(alerts.select(*SERIES, *own)).groupBy(*by).agg(
        F.sum("current_stock").alias("current_inventory"), money(value("current_stock")).alias("inventory_value"),
        F.max("inventory_week_start").alias("snapshot_week"), F.max("forecast_date").alias("forecast_week"),
        F.sum("forecast_demand").alias("forecast_demand"), F.count("*").alias("alert_count"),
        *(count_if(F.col("risk_status") == s).alias(f"{s.lower()}_count") for s in STATUSES))

    predicted = ["naive_prediction", "linear_regression_prediction", "random_forest_prediction"]
    miss = F.col("actual_demand") - F.col("random_forest_prediction")
    sums = ["actual_demand", *predicted, "apart", "squared", "rows"]
    ahead = between(holdout, "date", start, end).withColumns(
        {"apart": F.abs(miss), "squared": miss * miss, "rows": F.lit(1)}).groupBy(*SERIES).agg(*(F.sum(c).alias(c) for c in sums))
    ahead = placed(ahead).groupBy(*by).agg(*(F.sum(c).alias(c) for c in sums)).select(
        *by, "actual_demand", *predicted, (F.col("apart") / F.col("rows")).alias("random_forest_mae"),
        F.sqrt(F.col("squared") / F.col("rows")).alias("random_forest_rmse"))

    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [sold, stock, risks, ahead])
    on_goods = [c for c in by if c in PRODUCT_SLICERS]
    master = supplier_values(products, suppliers, on_goods)
    if on_goods == list(by):
        facts = facts.unionByName(master, allowMissingColumns=True)
    else:
        told = master.select(*(F.col(c).alias(f"_{c}") if c in on_goods else F.col(c) for c in master.columns))
        same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_{c}")), on_goods, F.lit(True))
        facts = facts.join(F.broadcast(told) if not on_goods else told, same, "left").drop(*(f"_{c}" for c in on_goods))
    found = facts.groupBy(*by).agg(*(F.max(m).alias(m) for m in MEASURES))
    filled = {m: F.coalesce(F.col(m), F.lit(0).cast(found.schema[m].dataType)) for m in ZERO}
    return found.select(*by, *(filled.get(m, F.col(m)).alias(m) for m in MEASURES))


def supplier_values(products: DataFrame, suppliers: DataFrame, by: list[str]) -> DataFrame:
    """Per group of products their number, and the mean reliability and lead time of the suppliers behind them."""
    rows = products.select(*{*by, "product_id", "supplier_id"})
    each = (rows.groupBy(*{*by, "supplier_id"}).agg(F.count_distinct("product_id").alias("n"))
            .join(suppliers.select("supplier_id", "reliability_score", "avg_lead_time_days"), "supplier_id", "left"))
    return each.groupBy(*by).agg(
        F.sum("n").alias("product_count"), F.avg("reliability_score").alias("supplier_reliability"),
        F.avg("avg_lead_time_days").alias("average_lead_time"))
