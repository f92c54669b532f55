"""Ten ad-hoc questions over the lenient ledger (older cleaning policy).

The lenient ledger keeps invalid and conflicting rows, so every mean here
skips NULL flags and every ranking breaks ties on its label columns.
Percentages are rounded half away from zero to 2 decimals, computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import mean_pct_rounded, money, month_label, pct_rounded, quotient_rounded


def fill_and_stockout_rate(lenient: DataFrame) -> DataFrame:
    """Overall fill and stockout rate in percent (a flag of 2 counts as 2)."""
    a = lenient.agg(F.sum("stockout_flag").alias("s"), F.count("stockout_flag").alias("n"))
    return a.select(
        pct_rounded(F.col("n") - F.col("s"), F.col("n")).alias("fill_rate_pct"),
        pct_rounded(F.col("s"), F.col("n")).alias("stockout_rate_pct"),
    )


def stockout_by_category(lenient: DataFrame) -> DataFrame:
    """Weeks, stockout weeks and rate by the tidied ledger category."""
    return (
        lenient.groupBy("category").agg(
            F.count(F.lit(1)).cast("bigint").alias("total_weeks"),
            F.sum("stockout_flag").cast("bigint").alias("stockout_weeks"),
            mean_pct_rounded(F.col("stockout_flag")).alias("stockout_rate_pct"),
        )
        .orderBy(F.col("stockout_rate_pct").desc_nulls_last(), "category")
    )


def stockout_by_region(lenient: DataFrame, stores: DataFrame) -> DataFrame:
    """Stockout rate by store region (rows of unknown stores drop out)."""
    by_store = lenient.groupBy("store_id").agg(
        F.sum("stockout_flag").alias("_s"), F.count("stockout_flag").alias("_n"))
    return (
        by_store.join(stores.select("store_id", "region"), "store_id", "inner")
        .groupBy("region")
        .agg(pct_rounded(F.sum("_s"), F.sum("_n")).alias("stockout_rate_pct"))
        .orderBy(F.col("stockout_rate_pct").desc_nulls_last(), "region")
    )


def top_lost_sales_products(lenient: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Ten (product label, ledger category) groups with the largest lost sales value."""
    j = lenient.join(products.select("product_id", "product_name", "unit_price"), "product_id")
    return (
        j.groupBy("product_name", "category").agg(
            F.sum("lost_sales_units").cast("bigint").alias("total_lost_units"),
            money(F.sum(F.col("lost_sales_units") * F.col("unit_price"))).alias(
                "total_lost_sales_value"),
        )
        .orderBy(F.col("total_lost_sales_value").desc_nulls_last(), "product_name", "category")
        .limit(n)
    )


def supplier_scorecard(lenient: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier lead time and reliability beside the stockout rate of its ledger weeks."""
    by = lenient.groupBy("supplier_id").agg(
        mean_pct_rounded(F.col("stockout_flag")).alias("stockout_rate_pct"))
    s = suppliers.select("supplier_id", "supplier_name", "avg_lead_time_days", "reliability_score")
    return (
        by.join(s, "supplier_id", "inner")
        .select("supplier_id", "supplier_name", "avg_lead_time_days", "reliability_score",
                "stockout_rate_pct")
        .orderBy(F.col("stockout_rate_pct").desc_nulls_last(), "supplier_id")
    )


def safety_stock_early_warning(lenient: DataFrame, n: int = 20) -> DataFrame:
    """The n most recent weeks below safety stock that are not flagged as stockouts."""
    return (
        lenient.where((F.col("closing_stock") < F.col("safety_stock"))
                      & (F.col("stockout_flag") == 0))
        .select("store_id", "product_id", "week_start", "closing_stock", "safety_stock")
        .orderBy(F.col("week_start").desc_nulls_last(), "store_id", "product_id")
        .limit(n)
    )


def spoilage_by_category(lenient: DataFrame, products: DataFrame) -> DataFrame:
    """Spoiled units and their cost by the tidied ledger category."""
    j = lenient.join(products.select("product_id", "unit_cost"), "product_id")
    return (
        j.groupBy("category").agg(
            F.sum("spoilage_units").cast("bigint").alias("total_spoiled_units"),
            money(F.sum(F.col("spoilage_units") * F.col("unit_cost"))).alias(
                "total_spoilage_cost"),
        )
        .orderBy(F.col("total_spoilage_cost").desc_nulls_last(), "category")
    )


def monthly_stockout_trend(lenient: DataFrame) -> DataFrame:
    """Stockout rate by calendar month of week_start (unparsed dates form a NULL month)."""
    return (
        lenient.groupBy(month_label("week_start").alias("month"))
        .agg(mean_pct_rounded(F.col("stockout_flag")).alias("stockout_rate_pct"))
        .orderBy("month")
    )


def store_type_performance(lenient: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Fill rate and mean row stock value (closing x cost) by store type."""
    j = (lenient.join(stores.select("store_id", "store_type"), "store_id")
         .join(products.select("product_id", "unit_cost"), "product_id"))
    value = F.col("closing_stock") * F.col("unit_cost")
    a = j.groupBy("store_type").agg(
        F.sum("stockout_flag").alias("_s"), F.count("stockout_flag").alias("_n"),
        F.sum(value).alias("_v"), F.count(value).alias("_vn"),
    )
    avg_value = quotient_rounded(F.col("_v") * 100, F.col("_vn") * 100)  # from cents
    return (
        a.select(
            "store_type",
            pct_rounded(F.col("_n") - F.col("_s"), F.col("_n")).alias("fill_rate_pct"),
            avg_value.cast("double").alias("avg_inventory_value"),
        )
        .orderBy(F.col("fill_rate_pct").desc_nulls_last(), "store_type")
    )


def top_reorder_frequency(lenient: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Ten (product label, ledger category) groups with most weeks below the reorder point."""
    below = lenient.where(F.col("closing_stock") < F.col("reorder_point"))
    j = below.join(products.select("product_id", "product_name"), "product_id")
    return (
        j.groupBy("product_name", "category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("weeks_below_reorder_point"))
        .orderBy(F.col("weeks_below_reorder_point").desc(), "product_name", "category")
        .limit(n)
    )
