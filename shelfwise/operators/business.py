"""The eighteen fixed business queries over the published sales and inventory tables.

Each takes the sales table (valid distinct order lines), the clean ledger and
the masters it needs, and returns a small aggregate.  "Latest" means each
series' own last ledger week, computed with a hash aggregate (``max_by``)
rather than a sorted window, so it needs one shuffle and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    mean_pct_rounded,
    money,
    month_label,
    pct_rounded,
)

SERIES = ["store_id", "product_id"]


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue by calendar month of order_date."""
    return (
        sales.groupBy(month_label("order_date").alias("month"))
        .agg(money(F.sum("revenue")).alias("synthetic_revenue"))
        .orderBy("month")
    )


def monthly_orders(sales: DataFrame) -> DataFrame:
    """Distinct orders by calendar month of order_date."""
    return (
        sales.groupBy(month_label("order_date").alias("month"))
        .agg(F.count_distinct("order_id").cast("bigint").alias("synthetic_orders"))
        .orderBy("month")
    )


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units on order lines by calendar month of order_date."""
    return (
        sales.groupBy(month_label("order_date").alias("month"))
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
        .orderBy("month")
    )


def _ranking(sales: DataFrame, dim: DataFrame, key: str, group: list[str]) -> DataFrame:
    # Aggregate the fact by its join key first, then join the (smaller) aggregate.
    by_key = sales.groupBy(key).agg(
        F.sum("quantity").alias("units_sold"), F.sum("revenue").alias("synthetic_revenue")
    )
    j = by_key.join(dim, key, "inner")
    return (
        j.groupBy(*group)
        .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
             money(F.sum("synthetic_revenue")).alias("synthetic_revenue"))
        .orderBy(F.col("synthetic_revenue").desc(), *group)
    )


def product_sales_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products with sales, by revenue descending, then product_id."""
    dim = products.select("product_id", "product_name")
    return _ranking(sales, dim, "product_id", ["product_id", "product_name"]).select(
        "product_id", "product_name", "units_sold", "synthetic_revenue"
    ).orderBy(F.col("synthetic_revenue").desc(), "product_id")


def category_sales_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Master categories with sales, by revenue descending, then category."""
    return _ranking(sales, products.select("product_id", "category"), "product_id", ["category"])


def region_sales_ranking(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store regions with sales, by revenue descending, then region."""
    return _ranking(sales, stores.select("store_id", "region"), "store_id", ["region"])


def ledger_coverage(clean: DataFrame) -> DataFrame:
    """One row: first ledger week and the last covered day (last week + 6)."""
    return clean.agg(
        F.min("week_start").alias("coverage_start"),
        F.date_add(F.max("week_start"), 6).alias("coverage_end"),
    )


def month_complete(month_start: F.Column) -> F.Column:
    """Month fully inside coverage: needs coverage_start / coverage_end in scope."""
    return (month_start >= F.col("coverage_start")) & (
        F.last_day(month_start) <= F.col("coverage_end")
    )


def monthly_revenue_growth(sales: DataFrame, clean: DataFrame) -> DataFrame:
    """Revenue per order month with percent growth over the previous listed month.

    Growth needs both months complete (inside the ledger's coverage) and a
    positive previous revenue; it is rounded half away from zero to 2 decimals.
    """
    from pyspark.sql import Window

    rev = sales.groupBy(F.trunc("order_date", "month").alias("_m")).agg(
        F.sum("revenue").alias("_rev")
    )
    j = rev.crossJoin(F.broadcast(ledger_coverage(clean)))
    j = j.withColumn("_complete", F.coalesce(month_complete(F.col("_m")), F.lit(False)))
    w = Window.orderBy("_m")  # one row per month: a tiny aggregate
    prev_rev = F.lag("_rev").over(w)
    prev_complete = F.lag("_complete").over(w)
    growth = F.when(
        F.col("_complete") & prev_complete & (prev_rev > 0),
        pct_rounded((F.col("_rev") - prev_rev) * 100, prev_rev * 100),  # in cents
    )
    return j.select(
        month_label("_m").alias("month"),
        F.col("_complete").cast("int").alias("is_complete_month"),
        money(F.col("_rev")).alias("synthetic_revenue"),
        growth.alias("growth_pct"),
    ).orderBy("month")


def latest_rows(clean: DataFrame, cols: list[str]) -> DataFrame:
    """Each series' row with the greatest week_start, with the requested columns."""
    picked = F.max_by(F.struct(*[F.col(c) for c in ["week_start", *cols]]), "week_start")
    return clean.groupBy(*SERIES).agg(picked.alias("_r")).select(
        *SERIES, "_r.week_start", *[f"_r.{c}" for c in cols]
    )


def latest_inventory_level(clean: DataFrame) -> DataFrame:
    """Closing stock of each series in its own latest ledger week."""
    return latest_rows(clean, ["closing_stock"])


def stockout_rate(clean: DataFrame) -> DataFrame:
    """Share of clean ledger weeks flagged as stockouts, in percent."""
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("inventory_rows"),
        F.coalesce(F.sum("stockout_flag"), F.lit(0)).cast("bigint").alias("stockout_rows"),
    ).select("*", pct_rounded(F.col("stockout_rows"), F.col("inventory_rows")).alias(
        "stockout_rate_pct"))


def below_reorder_point(clean: DataFrame) -> DataFrame:
    """Series whose latest closing stock is strictly below the reorder point."""
    latest = latest_rows(clean, ["closing_stock", "reorder_point"])
    return latest.where(F.col("closing_stock") < F.col("reorder_point")).orderBy(*SERIES)


def below_safety_stock(clean: DataFrame) -> DataFrame:
    """Series whose latest closing stock is strictly below safety stock."""
    latest = latest_rows(clean, ["closing_stock", "safety_stock"])
    return latest.where(F.col("closing_stock") < F.col("safety_stock")).orderBy(*SERIES)


def latest_units_by_region(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Latest closing stock summed by store region."""
    latest = latest_rows(clean, ["closing_stock"])
    return (
        latest.join(stores.select("store_id", "region"), "store_id", "inner")
        .groupBy("region").agg(F.sum("closing_stock").cast("bigint").alias("latest_units"))
        .orderBy("region")
    )


def latest_units_by_category(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Latest closing stock summed by master product category."""
    latest = latest_rows(clean, ["closing_stock"])
    return (
        latest.join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("category").agg(F.sum("closing_stock").cast("bigint").alias("latest_units"))
        .orderBy("category")
    )


def monthly_ledger_units(clean: DataFrame) -> DataFrame:
    """Ledger units sold by calendar month of week_start."""
    return (
        clean.groupBy(month_label("week_start").alias("inventory_month"))
        .agg(F.sum("units_sold").cast("bigint").alias("units_sold"))
        .orderBy("inventory_month")
    )


def supplier_product_count(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Products per supplier, suppliers without products included with 0."""
    counts = products.groupBy("supplier_id").agg(F.count("product_id").alias("_n"))
    return (
        suppliers.select("supplier_id", "supplier_name")
        .join(counts, "supplier_id", "left")
        .select("supplier_id", "supplier_name",
                F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("product_count"))
        .orderBy("supplier_id")
    )


def supplier_lead_time(suppliers: DataFrame) -> DataFrame:
    """Each supplier's master lead time."""
    return suppliers.select("supplier_id", "supplier_name", "avg_lead_time_days").orderBy(
        "supplier_id")


def supplier_reliability(suppliers: DataFrame) -> DataFrame:
    """Each supplier's master reliability score."""
    return suppliers.select("supplier_id", "supplier_name", "reliability_score").orderBy(
        "supplier_id")


def supplier_stockout_rate(clean: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stockout percent of clean ledger weeks by the supplier named on the row."""
    by = clean.groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("inventory_rows"),
        mean_pct_rounded(F.col("stockout_flag")).alias("stockout_rate_pct"),
    )
    return (
        by.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
        .select("supplier_id", "supplier_name", "inventory_rows", "stockout_rate_pct")
        .orderBy(F.col("stockout_rate_pct").desc(), "supplier_id")
    )
