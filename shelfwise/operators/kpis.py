"""KPI tables over the sales and inventory facts.

The two facts have different grains (order line vs. ledger week), so they are
never joined row to row: each is aggregated to the dimension's key first and
only the aggregates are joined to the dimension members, which also keeps
members without rows (zero-filled).  Money is summed exactly as decimals or
integer cents and converted once.

Average stock value, the denominator of turnover, is two-level: the stock
value is summed per (keys, week) and those weekly totals are averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.checks import CheckFailed
from shelfwise.functions.columns import MONEY, count_if, money, month_label, ratio
from shelfwise.functions.ranking import checkpointed, rank_desc


def from_cents(c: Column) -> Column:
    return (c.cast("decimal(38,0)") / 100).cast(MONEY)


def inventory_fact(clean: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Clean ledger with master labels and money in cents, one row per ledger key.

    category and supplier_id come from the product master.
    """
    p = products.select("product_id", "product_name", F.col("category").alias("_m_category"),
                        F.col("supplier_id").alias("_m_supplier"), "unit_cost", "unit_price")
    s = stores.select("store_id", "store_name", "region", "store_type")
    j = clean.join(s, "store_id", "left").join(p, "product_id", "left")

    def c(units: str, price: str) -> Column:
        return (F.col(units) * F.col(price) * 100).cast("bigint")

    return j.select(
        "store_id", "product_id", "week_start",
        month_label("week_start").alias("month"),
        "store_name", "region", "store_type", "product_name",
        F.col("_m_category").alias("category"),
        F.col("_m_supplier").alias("supplier_id"),
        "units_sold", "closing_stock", "stockout_flag", "lost_sales_units", "spoilage_units",
        c("units_sold", "unit_cost").alias("estimated_cogs_cents"),
        c("lost_sales_units", "unit_price").alias("estimated_lost_sales_value_cents"),
        c("spoilage_units", "unit_cost").alias("estimated_spoilage_cost_cents"),
        c("closing_stock", "unit_cost").alias("inventory_value_cents"),
    )


def sales_enriched(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the store's region and type and the product's master category and supplier."""
    p = products.select("product_id", "category", "supplier_id")
    s = stores.select("store_id", "region", "store_type")
    return sales.join(s, "store_id", "left").join(p, "product_id", "left")


def sales_aggregate(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, orders and units by `keys`.

    The sales table holds one row per order_id, so counting ids per group is
    the distinct order count without a second (distinct) aggregation pass.
    """
    return sales.groupBy(*keys).agg(
        F.sum("revenue").alias("_revenue"),
        F.count("order_id").alias("_orders"),
        F.sum("quantity").alias("_units"),
    )


def inventory_aggregate(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Ledger totals by `keys`, with the mean over weeks of the weekly stock value."""
    weekly = fact.groupBy(*keys, "week_start").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stockout_flag").alias("_flagged"),
        F.sum("lost_sales_units").alias("_lost_units"),
        F.sum("estimated_lost_sales_value_cents").alias("_lost_cents"),
        F.sum("spoilage_units").alias("_spoil_units"),
        F.sum("estimated_spoilage_cost_cents").alias("_spoil_cents"),
        F.sum("estimated_cogs_cents").alias("_cogs_cents"),
        F.sum("inventory_value_cents").alias("_week_value_cents"),
    )
    return weekly.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ["_rows", "_flagged", "_lost_units", "_lost_cents",
                                      "_spoil_units", "_spoil_cents", "_cogs_cents"]],
        F.avg("_week_value_cents").alias("_avg_value_cents"),
    )


def _zero(c: str, t: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(t)


def dimension_kpis(members: DataFrame, keys: list[str], sales_agg: DataFrame,
                   inv_agg: DataFrame) -> DataFrame:
    """Join both aggregates to every member, zero-fill totals and derive the ratios."""
    j = members.join(sales_agg, keys, "left").join(inv_agg, keys, "left")
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY)
    return j.select(
        *members.columns,
        revenue.alias("synthetic_revenue"),
        _zero("_units").alias("units_sold"),
        _zero("_orders").alias("synthetic_orders"),
        ratio(F.col("_revenue"), F.col("_orders")).alias("synthetic_aov_proxy"),
        ratio(F.col("_revenue"), F.col("_units")).alias("average_selling_price"),
        ratio(F.col("_flagged"), F.col("_rows")).alias("stockout_rate"),
        _zero("_lost_units").alias("lost_sales_units"),
        from_cents(_zero("_lost_cents")).alias("estimated_lost_sales_value"),
        _zero("_spoil_units").alias("spoilage_units"),
        from_cents(_zero("_spoil_cents")).alias("estimated_spoilage_cost"),
        ratio(F.col("_cogs_cents"), F.col("_avg_value_cents")).alias("approx_inventory_turnover"),
        _zero("_rows").alias("_ledger_rows"),
        _zero("_cogs_cents").alias("_cogs_cents"),
    )


def product_kpis(sales_e: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """KPIs for every product, with revenue and unit ranks (ties share the lowest rank)."""
    members = products.select("product_id", "product_name", "category", "supplier_id")
    k = dimension_kpis(members, ["product_id"], sales_aggregate(sales_e, ["product_id"]),
                       inventory_aggregate(fact, ["product_id"]))
    k = checkpointed(k.drop("_ledger_rows", "_cogs_cents", "synthetic_aov_proxy"))
    k = rank_desc(k, "synthetic_revenue", "revenue_rank")
    k = rank_desc(k, "units_sold", "units_rank")
    return k.select(
        "product_id", "product_name", "category", "supplier_id", "synthetic_revenue",
        "units_sold", "synthetic_orders", "average_selling_price", "stockout_rate",
        "lost_sales_units", "estimated_lost_sales_value", "spoilage_units",
        "estimated_spoilage_cost", "approx_inventory_turnover", "revenue_rank", "units_rank",
    ).orderBy("revenue_rank", "product_id")


def _with_shares(k: DataFrame, shares: dict[str, str]) -> DataFrame:
    """Add each member's share of a column's total.

    Only used on per-category and per-region aggregates (a handful of rows),
    so the whole-frame window is cheap and avoids recomputing the inputs for
    a separate total.
    """
    whole = Window.partitionBy()
    for out, src in shares.items():
        k = k.withColumn(out, ratio(F.col(src), F.sum(src).over(whole)))
    return k


def category_kpis(sales_e: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """KPIs for every master category, with revenue and unit shares."""
    members = products.select("category").distinct()
    k = dimension_kpis(members, ["category"], sales_aggregate(sales_e, ["category"]),
                       inventory_aggregate(fact, ["category"]))
    k = _with_shares(k, {"synthetic_revenue_share": "synthetic_revenue",
                         "units_share": "units_sold"})
    return k.select(
        "category", "synthetic_revenue", "synthetic_revenue_share", "units_sold", "units_share",
        "synthetic_orders", "average_selling_price", "stockout_rate", "lost_sales_units",
        "estimated_lost_sales_value", "spoilage_units", "estimated_spoilage_cost",
        "approx_inventory_turnover",
    ).orderBy(F.col("synthetic_revenue").desc(), "category")


def latest_inventory_snapshot(clean: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each series' own latest clean row with labels and stock value."""
    from shelfwise.operators.business import latest_rows

    latest = latest_rows(clean, ["closing_stock", "reorder_point", "safety_stock",
                                 "stockout_flag"])
    s = stores.select("store_id", "store_name", "region")
    p = products.select("product_id", "product_name", "category", "supplier_id", "unit_cost")
    j = latest.join(s, "store_id", "left").join(p, "product_id", "left")
    return j.select(
        "store_id", "store_name", "region", "product_id", "product_name", "category",
        "supplier_id", "week_start", "closing_stock", "reorder_point", "safety_stock",
        "stockout_flag", money(F.col("closing_stock") * F.col("unit_cost")).alias("inventory_value"),
    )


def _latest_by(snapshot: DataFrame, keys: list[str]) -> DataFrame:
    return snapshot.groupBy(*keys).agg(
        F.sum("closing_stock").cast("bigint").alias("latest_inventory_units"),
        money(F.sum("inventory_value")).alias("latest_inventory_value"),
    )


def region_kpis(sales_e: DataFrame, fact: DataFrame, stores: DataFrame,
                snapshot: DataFrame) -> DataFrame:
    """KPIs for every store region, with revenue share and latest stock."""
    members = stores.select("region").distinct()
    k = dimension_kpis(members, ["region"], sales_aggregate(sales_e, ["region"]),
                       inventory_aggregate(fact, ["region"]))
    k = _with_shares(k, {"synthetic_revenue_share": "synthetic_revenue"})
    k = k.join(_latest_by(snapshot, ["region"]), "region", "left")
    return k.select(
        "region", "synthetic_revenue", "synthetic_revenue_share", "units_sold",
        "synthetic_orders", "synthetic_aov_proxy", "average_selling_price", "stockout_rate",
        "lost_sales_units", "estimated_lost_sales_value", "latest_inventory_units",
        "latest_inventory_value",
    ).orderBy(F.col("synthetic_revenue").desc(), "region")


def store_kpis(sales_e: DataFrame, fact: DataFrame, stores: DataFrame,
               snapshot: DataFrame) -> DataFrame:
    """KPIs for every store, with latest stock units and value."""
    members = stores.select("store_id", "store_name", "region", "store_type")
    k = dimension_kpis(members, ["store_id"], sales_aggregate(sales_e, ["store_id"]),
                       inventory_aggregate(fact, ["store_id"]))
    k = k.join(_latest_by(snapshot, ["store_id"]), "store_id", "left")
    return k.select(
        "store_id", "store_name", "region", "store_type", "synthetic_revenue", "units_sold",
        "synthetic_orders", "synthetic_aov_proxy", "stockout_rate", "latest_inventory_units",
        "latest_inventory_value",
    ).orderBy("store_id")


def supplier_kpis(sales_e: DataFrame, fact: DataFrame, suppliers: DataFrame,
                  products: DataFrame) -> DataFrame:
    """KPIs for every supplier through its products, with product count and master attributes."""
    members = suppliers.select("supplier_id", "supplier_name", "avg_lead_time_days",
                               "reliability_score")
    k = dimension_kpis(members, ["supplier_id"], sales_aggregate(sales_e, ["supplier_id"]),
                       inventory_aggregate(fact, ["supplier_id"]))
    counts = products.groupBy("supplier_id").agg(F.count("product_id").alias("_n"))
    k = k.join(counts, "supplier_id", "left")
    return k.select(
        "supplier_id", "supplier_name", _zero("_n").alias("product_count"),
        "avg_lead_time_days", "reliability_score", "synthetic_revenue", "units_sold",
        "stockout_rate", "lost_sales_units", "estimated_lost_sales_value",
    ).orderBy("supplier_id")


OVERALL_METRICS = [
    # (metric, unit, source, caveat)
    ("Synthetic Revenue", "currency", "sales", "order lines are synthetic"),
    ("Synthetic Orders", "orders", "sales", "one order per line"),
    ("Units Sold", "units", "sales", ""),
    ("Synthetic AOV Proxy", "currency/order", "sales", "revenue / orders"),
    ("Synthetic Average Selling Price", "currency/unit", "sales", "revenue / units"),
    ("Stockout Rate", "proportion", "inventory", "flagged ledger rows / ledger rows"),
    ("Record-Based Fill Rate Proxy", "proportion", "inventory", "1 - stockout rate"),
    ("Lost Sales Units", "units", "inventory", ""),
    ("Estimated Lost Sales Value", "currency", "inventory", "lost units x catalogue price"),
    ("Spoilage Units", "units", "inventory", ""),
    ("Estimated Spoilage Cost", "currency", "inventory", "spoiled units x unit cost"),
    ("Approx Inventory Turnover", "ratio", "inventory",
     "COGS / mean weekly stock value at cost"),
]


def overall_totals(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of headline totals (exact) used by overall_kpis and the reconciliations."""
    s = sales.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    )
    inv = inventory_aggregate(fact.withColumn("_all", F.lit(1)), ["_all"]).drop("_all")
    return s.crossJoin(inv)


def overall_kpis(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Twelve headline KPIs in long form (metric, value, unit, source, caveat)."""
    t = overall_totals(sales, fact)
    rate = ratio(F.col("_flagged"), F.col("_rows"))
    values = [
        F.col("revenue").cast("double"),
        F.col("orders").cast("double"),
        F.col("units").cast("double"),
        ratio(F.col("revenue"), F.col("orders")),
        ratio(F.col("revenue"), F.col("units")),
        rate,
        F.lit(1.0) - rate,
        F.coalesce(F.col("_lost_units"), F.lit(0)).cast("double"),
        (F.coalesce(F.col("_lost_cents"), F.lit(0)) / 100).cast("double"),
        F.coalesce(F.col("_spoil_units"), F.lit(0)).cast("double"),
        (F.coalesce(F.col("_spoil_cents"), F.lit(0)) / 100).cast("double"),
        ratio(F.col("_cogs_cents"), F.col("_avg_value_cents")),
    ]
    rows = [
        F.struct(F.lit(m).alias("metric"), v.alias("value"), F.lit(u).alias("unit"),
                 F.lit(src).alias("source"), F.lit(cav).alias("caveat"), F.lit(i).alias("_i"))
        for i, ((m, u, src, cav), v) in enumerate(zip(OVERALL_METRICS, values))
    ]
    return (t.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .orderBy("_i").drop("_i"))


def weeks_consecutive_check(clean: DataFrame) -> DataFrame:
    """One row: distinct ledger weeks and the weeks spanned from first to last."""
    return clean.agg(
        F.count_distinct("week_start").alias("weeks"),
        (F.datediff(F.max("week_start"), F.min("week_start")) / 7 + 1).cast("bigint").alias("span"),
    )


def require_consecutive_weeks(clean: DataFrame) -> None:
    r = weeks_consecutive_check(clean).first()
    if r is not None and r["weeks"] and r["weeks"] != r["span"]:
        raise CheckFailed(f"ledger weeks are not consecutive: {r['weeks']} of {r['span']}")


def monthly_kpis(sales: DataFrame, clean: DataFrame, strict: bool = True) -> DataFrame:
    """Monthly sales totals and ratios, with growth over the previous calendar month.

    Growth (a proportion) needs the previous row to be the preceding calendar
    month, both months complete, and a non-zero previous value.
    """
    from shelfwise.operators.business import ledger_coverage, month_complete

    if strict:
        require_consecutive_weeks(clean)
    m = sales.groupBy(F.trunc("order_date", "month").alias("_m")).agg(
        F.sum("revenue").alias("_rev"), F.count("order_id").alias("_orders"),
        F.sum("quantity").alias("_units"))
    j = m.crossJoin(F.broadcast(ledger_coverage(clean)))
    j = j.withColumn("_complete", F.coalesce(month_complete(F.col("_m")), F.lit(False)))
    w = Window.orderBy("_m")  # one row per month: a tiny aggregate
    prev_m = F.lag("_m").over(w)
    ok = (prev_m == F.add_months(F.col("_m"), -1)) & F.col("_complete") & F.lag("_complete").over(w)

    def growth(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(ok & (prev != 0), ratio(F.col(c) - prev, prev))

    return j.select(
        month_label("_m").alias("month"),
        F.col("_complete").alias("is_complete_month"),
        money(F.col("_rev")).alias("synthetic_revenue"),
        F.col("_orders").cast("bigint").alias("synthetic_orders"),
        F.col("_units").cast("bigint").alias("units_sold"),
        ratio(F.col("_rev"), F.col("_orders")).alias("synthetic_aov_proxy"),
        ratio(F.col("_rev"), F.col("_units")).alias("average_selling_price"),
        growth("_rev").alias("mom_revenue_growth"),
        growth("_units").alias("mom_units_growth"),
    ).orderBy("month")


def top_products_by_revenue(product_kpis_df: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, ties by product_id."""
    return (
        product_kpis_df.select("product_id", "product_name", "synthetic_revenue", "units_sold",
                               "revenue_rank")
        .orderBy(F.col("synthetic_revenue").desc(), "product_id")
        .limit(n)
    )


def _flag(name: str, violations: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), (violations == 0).alias("passed"),
                    violations.cast("bigint").alias("violations"))


def reconcile_kpis(product: DataFrame, category: DataFrame, region: DataFrame,
                   overall: DataFrame, clean: DataFrame, snapshot: DataFrame,
                   monthly: DataFrame, q01: DataFrame, q02: DataFrame, q03: DataFrame,
                   q04: DataFrame, q05: DataFrame, q06: DataFrame, q07: DataFrame,
                   q09: DataFrame) -> DataFrame:
    """Cross-check KPI tables with each other and with the business queries.

    `overall` is the one-row overall_totals frame.  Every side is a small
    aggregate, so the checks are one-row joins of aggregates.
    """
    o = overall.select(F.col("revenue").alias("_orev"), F.col("units").alias("_ounits"),
                       F.col("orders").alias("_oorders"), F.col("_flagged").alias("_oflag"),
                       F.col("_rows").alias("_orows"))

    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.sum("synthetic_revenue").alias("_r"), F.sum("units_sold").alias("_u"),
                      F.sum("synthetic_orders").alias("_o")).crossJoin(o).select(
            (~(F.col("_r").eqNullSafe(F.col("_orev")) & F.col("_u").eqNullSafe(F.col("_ounits")))).cast("int").alias(name),
            (~F.col("_o").eqNullSafe(F.col("_oorders"))).cast("int").alias(f"{name}_orders"))

    def shares(df: DataFrame, name: str) -> DataFrame:
        return df.agg((F.abs(F.sum("synthetic_revenue_share") - 1) > 1e-10).cast("int").alias(name))

    inv_units = clean.agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("_iu")).crossJoin(o).select(
        (~F.col("_iu").eqNullSafe(F.col("_ounits"))).cast("int").alias("sales_inventory_units"))
    series = clean.select("store_id", "product_id").distinct()
    snap_keys = snapshot.select("store_id", "product_id")
    snap_unique = snapshot.agg((F.count(F.lit(1)) - F.count_distinct("store_id", "product_id"))
                               .alias("snapshot_unique"))
    snap_complete = (series.withColumn("_a", F.lit(1))
                     .join(snap_keys.distinct().withColumn("_b", F.lit(1)),
                           ["store_id", "product_id"], "full_outer")
                     .agg(count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias(
                         "snapshot_complete")))
    m = monthly.select("month", "synthetic_revenue", "synthetic_orders", "units_sold")
    q = q01.join(q02, "month", "full_outer").join(q03.withColumnRenamed("units_sold", "_qu"),
                                                  "month", "full_outer")
    q01_q03 = m.join(q, "month", "full_outer").agg(count_if(~(
        m["synthetic_revenue"].eqNullSafe(q01["synthetic_revenue"])
        & m["synthetic_orders"].eqNullSafe(q02["synthetic_orders"])
        & m["units_sold"].eqNullSafe(F.col("_qu")))).alias("q01_q03"))

    def ranking_diff(kpi: DataFrame, ranking: DataFrame, key: str) -> DataFrame:
        k = kpi.where(F.col("units_sold") > 0).select(
            key, F.col("units_sold").alias("_ku"), F.col("synthetic_revenue").alias("_kr"))
        r = ranking.select(key, F.col("units_sold").alias("_ru"),
                           F.col("synthetic_revenue").alias("_rr"))
        return k.join(r, key, "full_outer").agg(count_if(
            ~(F.col("_ku").eqNullSafe(F.col("_ru")) & F.col("_kr").eqNullSafe(F.col("_rr"))))
            .alias("_d"))

    q04_q06 = (ranking_diff(product, q04, "product_id").crossJoin(
        ranking_diff(category, q05, "category").withColumnRenamed("_d", "_d2")).crossJoin(
        ranking_diff(region, q06, "region").withColumnRenamed("_d", "_d3"))
        .select((F.col("_d") + F.col("_d2") + F.col("_d3")).alias("q04_q06")))
    g = monthly.select("month", (F.col("mom_revenue_growth") * 100).alias("_kg")).join(
        q07.select("month", "growth_pct"), "month", "full_outer")
    q07_check = g.agg(count_if(~(
        (F.col("_kg").isNull() & F.col("growth_pct").isNull())
        | F.coalesce(F.abs(F.col("_kg") - F.col("growth_pct")) <= 0.01 + 1e-9, F.lit(False))))
        .alias("q07"))
    q09_check = q09.crossJoin(o).select((~F.coalesce(
        F.abs(F.col("stockout_rate_pct") - F.try_divide(F.col("_oflag") * 100.0, F.col("_orows")))
        <= 0.0051, F.lit(False))).cast("int").alias("q09"))
    wide = (totals(product, "product_totals").crossJoin(
        totals(category, "category_totals").drop("category_totals_orders"))
        .crossJoin(totals(region, "region_totals").drop("region_totals_orders"))
        .crossJoin(shares(category, "category_shares")).crossJoin(shares(region, "region_shares"))
        .crossJoin(inv_units).crossJoin(snap_unique).crossJoin(snap_complete)
        .crossJoin(q01_q03).crossJoin(q04_q06).crossJoin(q07_check).crossJoin(q09_check))
    checks = [
        ("product_totals", "product_totals"), ("category_totals", "category_totals"),
        ("region_totals", "region_totals"), ("product_orders", "product_totals_orders"),
        ("sales_inventory_units", "sales_inventory_units"), ("category_shares", "category_shares"),
        ("region_shares", "region_shares"), ("snapshot_unique", "snapshot_unique"),
        ("snapshot_complete", "snapshot_complete"), ("q01_q03", "q01_q03"),
        ("q04_q06", "q04_q06"), ("q07", "q07"), ("q09", "q09"),
    ]
    return wide.select(F.explode(F.array(*[_flag(n, F.col(c)) for n, c in checks])).alias("r")) \
        .select("r.*")


def business_highlights(product: DataFrame, category: DataFrame, region: DataFrame,
                        store: DataFrame, supplier: DataFrame, monthly: DataFrame,
                        sales: DataFrame, strict: bool = True) -> DataFrame:
    """Leaders by revenue, units, stockout and lost units, best and worst months, and the period."""
    def leader(df: DataFrame, name: str, key: str, metric: str, largest: bool = True) -> DataFrame:
        v = F.col(metric).cast("double")
        order = F.struct((-v if largest else v), F.col(key).cast("string"))
        rows = df.where(F.col(metric).isNotNull())
        return rows.agg(
            F.lit(name).alias("highlight"),
            F.min_by(F.col(key).cast("string"), order).alias("member"),
            (F.max(v) if largest else F.min(v)).alias("value"),
        )

    complete = monthly.where(F.col("is_complete_month"))
    if strict:
        r = complete.agg(F.count(F.lit(1)).alias("n"),
                         F.count("mom_revenue_growth").alias("g")).first()
        if not r["n"] or not r["g"]:
            raise ValueError("highlights need a complete month and a growth value")
    parts = [
        leader(product, "top_product_revenue", "product_id", "synthetic_revenue"),
        leader(product, "top_product_units", "product_id", "units_sold"),
        leader(product, "top_product_stockout_rate", "product_id", "stockout_rate"),
        leader(product, "top_product_lost_units", "product_id", "lost_sales_units"),
        leader(category, "top_category_revenue", "category", "synthetic_revenue"),
        leader(region, "top_region_revenue", "region", "synthetic_revenue"),
        leader(store, "top_store_revenue", "store_id", "synthetic_revenue"),
        leader(supplier, "top_supplier_stockout_rate", "supplier_id", "stockout_rate"),
        leader(complete, "best_month_revenue", "month", "synthetic_revenue"),
        leader(complete, "worst_month_revenue", "month", "synthetic_revenue", largest=False),
        leader(complete, "best_month_growth", "month", "mom_revenue_growth"),
        leader(complete, "worst_month_growth", "month", "mom_revenue_growth", largest=False),
    ]
    period = sales.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).select(
        F.explode(F.array(
            F.struct(F.lit("period_first_sale").alias("highlight"),
                     F.date_format("a", "yyyy-MM-dd").alias("member"),
                     F.lit(None).cast("double").alias("value")),
            F.struct(F.lit("period_last_sale").alias("highlight"),
                     F.date_format("b", "yyyy-MM-dd").alias("member"),
                     F.lit(None).cast("double").alias("value")))).alias("r")).select("r.*")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(period)


def format_kpi_value(value: Column, unit: Column) -> Column:
    """Export text of a KPI value: currency 2 decimals, proportion/ratio 8, otherwise whole."""
    def fixed(n: int) -> Column:
        return value.cast(f"decimal(38,{n})").cast("string")

    text = (F.when(unit.startswith("currency"), fixed(2))
            .when(unit.isin("proportion", "ratio"), fixed(8))
            .otherwise(fixed(0)))
    return F.coalesce(text, F.lit(""))


def format_overall_kpis(overall: DataFrame) -> DataFrame:
    """overall_kpis with `value` rendered as export text by its unit."""
    return overall.select("metric", format_kpi_value(F.col("value"), F.col("unit")).alias("value"),
                          "unit", "source", "caveat")


MONEY_WORDS = ("revenue", "aov", "selling_price", "cogs", "lost_sales_value", "spoilage_cost",
               "inventory_value")
RATE_WORDS = ("rate", "share", "growth", "turnover")


def format_kpi_table(df: DataFrame) -> DataFrame:
    """Render money columns with 2 decimals and rates, shares, growth, turnover with 8; NULL as ''."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float") or dtype.startswith("decimal"):
            if any(w in name for w in RATE_WORDS):
                c = F.coalesce(c.cast("decimal(38,8)").cast("string"), F.lit(""))
            elif any(w in name for w in MONEY_WORDS):
                c = F.coalesce(c.cast("decimal(38,2)").cast("string"), F.lit(""))
        cols.append(c.alias(name))
    return df.select(*cols)
