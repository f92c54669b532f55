"""Exploratory supply-chain analysis over the lenient ledger widened with masters.

``flat_inventory_dataset`` keeps every lenient row (left joins, masters
unique by key), so unknown ids simply carry NULL attributes.  Series-level
turnover, stockout breakdowns, supplier correlations and a moving-average
forecast for the best-selling product are built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import money, round_half_away


def flat_inventory_dataset(lenient: DataFrame, stores: DataFrame, products: DataFrame,
                           suppliers: DataFrame) -> DataFrame:
    """Lenient ledger with store, product and supplier attributes and money columns."""
    s = stores.select("store_id", "store_name", "region", "store_type")
    p = products.select("product_id", "product_name", F.col("category").alias("_m_category"),
                        "unit_cost", "unit_price")
    u = suppliers.select("supplier_id", "avg_lead_time_days", "reliability_score")
    j = lenient.join(s, "store_id", "left").join(p, "product_id", "left").join(u, "supplier_id", "left")

    def m(units: str, price: str) -> Column:
        return money(F.col(units) * F.col(price))

    return j.select(
        "store_id", "product_id",
        F.coalesce(F.col("category"), F.col("_m_category")).alias("category"),
        "week_start", "opening_stock", "units_received", "spoilage_units", "units_sold",
        "closing_stock", "stockout_flag", "lost_sales_units", "reorder_point", "safety_stock",
        "supplier_id", "store_name", "region", "store_type", "product_name", "unit_cost",
        "unit_price", "avg_lead_time_days", "reliability_score",
        m("lost_sales_units", "unit_price").alias("lost_sales_value"),
        m("closing_stock", "unit_cost").alias("inventory_value"),
        m("units_sold", "unit_cost").alias("cogs"),
        m("spoilage_units", "unit_cost").alias("spoilage_cost"),
    )


def sku_turnover(flat: DataFrame) -> DataFrame:
    """Per (category, store, product): total COGS over mean stock value, NULL unless that mean > 0."""
    a = flat.groupBy("category", "store_id", "product_id").agg(
        F.sum("cogs").alias("_cogs"), F.sum("inventory_value").alias("_value"),
        F.count("inventory_value").alias("_n"))
    # cogs / (value / n), kept in doubles so the mean is not rounded to a decimal scale.
    turnover = F.try_divide(F.col("_cogs").cast("double") * F.col("_n"),
                            F.col("_value").cast("double"))
    return a.select(
        "category", "store_id", "product_id",
        F.when(F.col("_value") > 0, turnover).alias("turnover"),
    )


def category_turnover_days(turnover: DataFrame) -> DataFrame:
    """Unweighted mean series turnover by category, and 365 / turnover days (1 decimal)."""
    a = turnover.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.avg("turnover").alias("turnover"))
    days = F.when(F.col("turnover") != 0, round_half_away(F.lit(365.0) / F.col("turnover"), 1))
    return a.select("category", "turnover", days.alias("days_of_inventory")).orderBy("category")


def stockout_breakdown(flat: DataFrame) -> DataFrame:
    """Stockout percent (not rounded) by category, by region and by store type, in one table."""
    rate = F.try_divide(F.sum("stockout_flag") * 100.0, F.count("stockout_flag")).cast("double")
    parts = [
        flat.where(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("member"))
        .agg(rate.alias("stockout_rate_pct"))
        .select(F.lit(dim).alias("dimension"), "member", "stockout_rate_pct")
        for dim in ["category", "region", "store_type"]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("dimension", "member")


def supplier_stockout_rates(flat: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per ledger supplier id: rounded lead time, reliability and stockout percent."""
    by = flat.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.try_divide(F.sum("stockout_flag") * 100.0, F.count("stockout_flag")).alias("_pct"))
    u = suppliers.select("supplier_id", "avg_lead_time_days", "reliability_score")
    j = by.join(u, "supplier_id", "left")
    return j.select(
        "supplier_id",
        round_half_away(F.col("avg_lead_time_days").cast("double"), 2).alias("lead_time"),
        round_half_away(F.col("reliability_score"), 2).alias("reliability"),
        round_half_away(F.col("_pct").cast("double"), 2).alias("stockout_rate_pct"),
    )


def _pearson(x: str, y: str) -> Column:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    cov = F.covar_samp(xs, ys)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when((F.count(xs) >= 2) & (den > 0), F.try_divide(cov, den))


def supplier_stockout_correlation(flat: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sample correlation across suppliers of lead time and of reliability with stockout percent."""
    r = supplier_stockout_rates(flat, suppliers)
    return r.agg(
        _pearson("lead_time", "stockout_rate_pct").alias("lead_time_stockout_corr"),
        _pearson("reliability", "stockout_rate_pct").alias("reliability_stockout_corr"),
    )


def best_selling_product(flat: DataFrame) -> DataFrame:
    """One row: the product with the most units sold (ties: smallest product_id)."""
    totals = flat.groupBy("product_id").agg(F.sum("units_sold").alias("_units"))
    totals = totals.where(F.col("_units").isNotNull() & F.col("product_id").isNotNull())
    return totals.agg(
        F.min_by("product_id", F.struct(-F.col("_units"), F.col("product_id"))).alias("product_id")
    ).where(F.col("product_id").isNotNull())


def moving_average_forecast(flat: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Four-week moving average (previous weeks only) for the best-selling product."""
    best = best_selling_product(flat)
    rows = flat.join(F.broadcast(best), "product_id", "left_semi").where(
        F.col("week_start").isNotNull())
    weekly = rows.groupBy("product_id", "week_start").agg(
        F.sum("units_sold").cast("bigint").alias("actual"))
    w = Window.partitionBy("product_id").orderBy("week_start")
    prev = w.rowsBetween(-window_weeks, -1)
    return (
        weekly.select(
            "product_id", "week_start", "actual",
            F.avg("actual").over(prev).alias("forecast"),
            F.count(F.lit(1)).over(prev).alias("_n"),
        )
        .where(F.col("_n") == window_weeks)
        .drop("_n")
        .orderBy("week_start")
    )


def forecast_mape(forecast: DataFrame, best: DataFrame) -> DataFrame:
    """100 x mean |actual - forecast| / actual over weeks with a non-zero actual."""
    err = F.when(F.col("actual") != 0,
                 F.abs(F.col("actual") - F.col("forecast")) / F.col("actual"))
    m = forecast.agg((F.avg(err) * 100).alias("mape_pct"))
    return best.crossJoin(m).select("product_id", "mape_pct")


def supply_chain_summary(flat: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of headline figures from the exploratory analysis (nothing rounded)."""
    totals = flat.agg(
        F.try_divide(F.sum("stockout_flag") * 100.0, F.count("stockout_flag")).cast("double")
        .alias("stockout_rate_pct"),
        money(F.sum("lost_sales_value")).alias("total_lost_sales_value"),
        money(F.sum("spoilage_cost")).alias("total_spoilage_cost"),
    )
    br = stockout_breakdown(flat)

    def worst(dim: str, name: str, rate: str | None) -> DataFrame:
        rows = br.where(F.col("dimension") == dim)
        pick = F.min_by("member", F.struct(-F.col("stockout_rate_pct"), F.col("member")))
        cols = [pick.alias(name)]
        if rate:
            cols.append(F.max("stockout_rate_pct").alias(rate))
        return rows.where(F.col("stockout_rate_pct").isNotNull()).agg(*cols)

    corr = supplier_stockout_correlation(flat, suppliers)
    best = best_selling_product(flat)
    ma = moving_average_forecast(flat)
    mape = forecast_mape(ma, best)
    name = best.join(products.select("product_id", "product_name"), "product_id", "left").select(
        F.col("product_name").alias("example_product_name"))
    # Each side is a one-row aggregate, so the cross joins stay one row.
    one = (
        totals.crossJoin(worst("category", "worst_category", "worst_category_stockout_pct"))
        .crossJoin(worst("region", "worst_region", None))
        .crossJoin(corr)
        .crossJoin(name.agg(F.first("example_product_name").alias("example_product_name")))
        .crossJoin(mape.agg(F.first("mape_pct").alias("mape_pct")))
    )
    return one.select(
        (F.lit(100.0) - F.col("stockout_rate_pct")).alias("fill_rate_pct"),
        "stockout_rate_pct", "total_lost_sales_value", "total_spoilage_cost",
        "worst_category", "worst_category_stockout_pct", "worst_region",
        "lead_time_stockout_corr", "reliability_stockout_corr", "example_product_name",
        "mape_pct",
    )
