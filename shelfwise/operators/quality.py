"""Data-quality checks, audits and profiles.

Checks return ``(check, violations)`` rows with zeros listed, evaluated in
one aggregate per table.  Audits count rows meeting candidate rules without
enforcing them.  Profiles describe the raw ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.checks import rule_counts, unpivot_row
from shelfwise.functions.columns import category_key, count_if, is_blank, parse_decimal
from shelfwise.functions.joins import lookup_side
from shelfwise.operators.cleaning import canonical_categories, drop_exact_duplicates
from shelfwise.functions.ranking import running_offset
from shelfwise.sources.tables import Tables


def _dup_beyond_first(key: Column) -> Column:
    """Rows beyond the first per non-NULL key value (an aggregate)."""
    return (F.count(key) - F.count_distinct(key)).cast("bigint")


def check_dimensions(t: Tables) -> DataFrame:
    """Violations of the master-data rules for stores, products and suppliers."""
    st = t.stores.agg(
        count_if(F.col("store_id").isNull()).alias("stores_key_missing"),
        _dup_beyond_first(F.col("store_id")).alias("stores_key_duplicate"),
        count_if(is_blank("store_name") | is_blank("region") | is_blank("store_type")).alias("_l1"),
    )
    known = t.suppliers.select(F.col("supplier_id").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    prod = t.products.join(known, t.products["supplier_id"] == known["_u"], "left")
    pr = prod.agg(
        count_if(F.col("product_id").isNull()).alias("products_key_missing"),
        _dup_beyond_first(F.col("product_id")).alias("products_key_duplicate"),
        count_if(F.col("unit_cost") < 0).alias("products_cost_negative"),
        count_if(~F.coalesce(F.col("unit_price") > 0, F.lit(False))).alias("products_price_not_positive"),
        count_if(F.col("_u").isNull()).alias("products_unknown_supplier"),
        count_if(is_blank("product_name") | is_blank("category")).alias("_l2"),
    )
    su = t.suppliers.agg(
        count_if(F.col("supplier_id").isNull()).alias("suppliers_key_missing"),
        _dup_beyond_first(F.col("supplier_id")).alias("suppliers_key_duplicate"),
        count_if(F.col("avg_lead_time_days") < 0).alias("suppliers_lead_time_negative"),
        count_if(F.col("avg_lead_time_days").cast("double")
                 != F.floor(F.col("avg_lead_time_days").cast("double"))).alias(
            "suppliers_lead_time_fractional"),
        count_if((F.col("reliability_score") < 0) | (F.col("reliability_score") > 1)
                 | F.isnan("reliability_score")).alias("suppliers_reliability_out_of_range"),
        count_if(is_blank("supplier_name")).alias("_l3"),
    )
    wide = st.crossJoin(pr).crossJoin(su).withColumn(
        "labels_missing", F.col("_l1") + F.col("_l2") + F.col("_l3"))
    names = ["stores_key_missing", "stores_key_duplicate", "products_key_missing",
             "products_key_duplicate", "suppliers_key_missing", "suppliers_key_duplicate",
             "products_cost_negative", "products_price_not_positive",
             "products_unknown_supplier", "suppliers_lead_time_negative",
             "suppliers_lead_time_fractional", "suppliers_reliability_out_of_range",
             "labels_missing"]
    return unpivot_row(wide, [(n, n) for n in names], "rule", "violations")


def check_relationships(t: Tables) -> DataFrame:
    """Ledger rows (after repeat removal) with unknown ids or disagreeing with the product master."""
    d = drop_exact_duplicates(t.ledger).withColumn("_cat_key", category_key("category"))
    cats = lookup_side(canonical_categories(t.products))
    p = t.products.select(F.col("product_id").alias("_p"), F.col("supplier_id").alias("_ps"),
                          F.col("category").alias("_pc"))
    s = t.small_stores.select(F.col("store_id").alias("_s"))
    u = t.small_suppliers.select(F.col("supplier_id").alias("_u"))
    j = (d.join(cats, "_cat_key", "left")
         .join(p, d["product_id"] == p["_p"], "left")
         .join(s, d["store_id"] == s["_s"], "left")
         .join(u, d["supplier_id"] == u["_u"], "left"))

    def mismatch(a: str, b: str) -> Column:
        return ~F.coalesce(F.col(a) == F.col(b), F.lit(False))

    rules = [
        ("unmatched_store_id", F.col("_s").isNull()),
        ("unmatched_product_id", F.col("_p").isNull()),
        ("unmatched_supplier_id", F.col("_u").isNull()),
        ("product_supplier_mismatch", mismatch("supplier_id", "_ps")),
        ("product_category_mismatch", mismatch("_canonical_category", "_pc")),
    ]
    return rule_counts(j, rules)


def check_constraints(t: Tables, clean: DataFrame, sales: DataFrame) -> DataFrame:
    """Key, not-null, range and reference rules of the five published tables."""
    def key_rules(df: DataFrame, key: list[str]) -> list[Column]:
        k = F.struct(*key)
        any_null = None
        for c in key:
            any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
        return [count_if(any_null).alias("key_null"),
                (F.count(F.lit(1)) - F.count_distinct(k)).cast("bigint").alias("key_duplicate")]

    def rows(table: str, wide: DataFrame, names: list[str]) -> DataFrame:
        return unpivot_row(wide, [(n, n) for n in names], "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", "violations")

    known_sup = t.suppliers.select(F.col("supplier_id").alias("_u")).distinct()
    p = t.products.join(known_sup, t.products["supplier_id"] == known_sup["_u"], "left")
    products = rows("products", p.agg(
        *key_rules(p, ["product_id"]),
        count_if(F.col("unit_cost") < 0).alias("cost_negative"),
        count_if(~F.coalesce(F.col("unit_price") > 0, F.lit(False))).alias("price_not_positive"),
        count_if(F.col("_u").isNull()).alias("unknown_supplier"),
    ), ["key_null", "key_duplicate", "cost_negative", "price_not_positive", "unknown_supplier"])
    stores = rows("stores", t.stores.agg(*key_rules(t.stores, ["store_id"])),
                  ["key_null", "key_duplicate"])
    suppliers = rows("suppliers", t.suppliers.agg(
        *key_rules(t.suppliers, ["supplier_id"]),
        count_if(F.col("avg_lead_time_days") < 0).alias("lead_time_negative"),
        count_if((F.col("reliability_score") < 0) | (F.col("reliability_score") > 1))
        .alias("reliability_out_of_range"),
    ), ["key_null", "key_duplicate", "lead_time_negative", "reliability_out_of_range"])

    inv_counts = ["opening_stock", "units_received_raw", "units_received_clean",
                  "spoilage_units", "units_sold", "closing_stock", "lost_sales_units",
                  "reorder_point", "safety_stock"]
    neg = None
    for c in inv_counts:
        neg = (F.col(c) < 0) if neg is None else (neg | (F.col(c) < 0))
    s_ids = t.small_stores.select(F.col("store_id").alias("_s"))
    p_ids = t.products.select(F.col("product_id").alias("_p"))
    u_ids = t.small_suppliers.select(F.col("supplier_id").alias("_u"))
    inv = (clean.join(s_ids, clean["store_id"] == s_ids["_s"], "left")
           .join(p_ids, clean["product_id"] == p_ids["_p"], "left")
           .join(u_ids, clean["supplier_id"] == u_ids["_u"], "left"))
    receipt_bad = (~F.col("units_received_raw").eqNullSafe(F.col("units_received_clean"))) | (
        ~F.coalesce(F.col("units_received_missing_flag")
                    == F.col("units_received_raw").isNull().cast("int"), F.lit(False)))
    inventory = rows("inventory", inv.agg(
        *key_rules(inv, ["store_id", "product_id", "week_start"]),
        count_if(F.coalesce(neg, F.lit(False))).alias("count_negative"),
        count_if(~F.coalesce(F.col("stockout_flag").isin(0, 1), F.lit(False))).alias("flag_not_binary"),
        count_if(receipt_bad).alias("receipt_mismatch"),
        count_if(F.col("_s").isNull()).alias("unknown_store"),
        count_if(F.col("_p").isNull()).alias("unknown_product"),
        count_if(F.col("_u").isNull()).alias("unknown_supplier"),
    ), ["key_null", "key_duplicate", "count_negative", "flag_not_binary", "receipt_mismatch",
        "unknown_store", "unknown_product", "unknown_supplier"])

    key = ["week_start", "store_id", "product_id"]
    inv_keys = clean.select(*key).distinct().withColumn("_k", F.lit(True))
    sj = sales.join(inv_keys, key, "left")
    amount_bad = ~F.coalesce((F.col("quantity") > 0) & (F.col("catalog_unit_price") > 0)
                             & (F.col("transaction_unit_price") > 0) & (F.col("revenue") > 0),
                             F.lit(False))
    sales_rows = rows("sales", sj.agg(
        *key_rules(sj, ["order_id"]),
        count_if(amount_bad).alias("amount_not_positive"),
        count_if(~F.coalesce(F.col("synthetic_flag") == 1, F.lit(False))).alias("flag_not_one"),
        count_if(F.col("_k").isNull()).alias("unknown_inventory_key"),
    ), ["key_null", "key_duplicate", "amount_not_positive", "flag_not_one",
        "unknown_inventory_key"])
    return stores.unionByName(products).unionByName(suppliers).unionByName(inventory) \
        .unionByName(sales_rows)


def audit_stock_balance(clean: DataFrame) -> DataFrame:
    """Rows satisfying the balance rule with receipts (A) and without them (B)."""
    a = (F.col("opening_stock") + F.col("units_received_raw") - F.col("spoilage_units")
         - F.col("units_sold") == F.col("closing_stock"))
    b = (F.col("opening_stock") - F.col("spoilage_units") - F.col("units_sold")
         == F.col("closing_stock"))
    return rule_counts(clean, [
        ("rule_a_known_rows", F.col("units_received_raw").isNotNull()),
        ("rule_a_known_match", F.coalesce(a, F.lit(False))),
        ("rule_b_match", F.coalesce(b, F.lit(False))),
    ], "check", "rows")


def audit_week_transitions(clean: DataFrame) -> DataFrame:
    """Consecutive-week audit per series: gaps and opening minus previous closing vs receipt."""
    w = Window.partitionBy("store_id", "product_id").orderBy("week_start")
    prev_close = F.lag("closing_stock").over(w)
    prev_week = F.lag("week_start").over(w)
    rn = F.row_number().over(w)
    x = clean.select(
        "week_start", "units_received_raw",
        (F.col("opening_stock") - prev_close).alias("_diff"),
        prev_week.alias("_prev_week"), rn.alias("_rn"),
    )
    trans = F.col("_rn") > 1
    known = trans & F.col("units_received_raw").isNotNull()
    missing = trans & F.col("units_received_raw").isNull()
    return rule_counts(x, [
        ("transition_rows", trans),
        ("transition_seven_day_gaps", trans & (F.datediff("week_start", "_prev_week") == 7)),
        ("transition_known_receipts", known),
        ("transition_known_match", known & (F.col("_diff") == F.col("units_received_raw"))),
        ("transition_missing_receipts", missing),
        ("transition_missing_positive_difference", missing & (F.col("_diff") > 0)),
        ("transition_missing_zero_difference", missing & (F.col("_diff") == 0)),
        ("first_rows_missing_receipts", (F.col("_rn") == 1) & F.col("units_received_raw").isNull()),
    ], "check", "rows")


def audit_stockout_flags(clean: DataFrame) -> DataFrame:
    """2 x 2 counts of zero closing stock against the stockout flag."""
    z = F.col("closing_stock") == 0
    f = F.col("stockout_flag") == 1
    return rule_counts(clean, [
        ("zero_stock_flag_one", z & f),
        ("zero_stock_flag_zero", z & ~f),
        ("positive_stock_flag_one", (F.col("closing_stock") > 0) & f),
        ("positive_stock_flag_zero", (F.col("closing_stock") > 0) & ~f),
    ], "check", "rows")


def _parsed_counts(raw: DataFrame) -> DataFrame:
    return raw.select(*[parse_decimal(F.trim(F.col(c))).cast("double").alias(c)
                        for c in schemas.LEDGER_COUNTS])


def _iqr_profile(raw: DataFrame, quartiles) -> DataFrame:
    """min, max, the quartiles given by `quartiles(col)` and outliers beyond 1.5 IQR, per column."""
    vals = _parsed_counts(raw)
    stats = vals.agg(*[
        F.struct(F.min(c).alias("mn"), F.max(c).alias("mx"), quartiles(c).alias("q")).alias(c)
        for c in schemas.LEDGER_COUNTS
    ])
    flat = stats.select(*[
        F.struct(F.col(f"{c}.mn").alias("mn"), F.col(f"{c}.mx").alias("mx"),
                 F.col(f"{c}.q")[0].alias("q1"), F.col(f"{c}.q")[1].alias("q3")).alias(c)
        for c in schemas.LEDGER_COUNTS
    ])
    j = vals.crossJoin(F.broadcast(flat.select([F.col(c).alias(f"_s_{c}")
                                                for c in schemas.LEDGER_COUNTS])))

    def out(c: str) -> Column:
        q1, q3 = F.col(f"_s_{c}.q1"), F.col(f"_s_{c}.q3")
        iqr = q3 - q1
        return count_if((F.col(c) < q1 - 1.5 * iqr) | (F.col(c) > q3 + 1.5 * iqr))

    counts = j.agg(*[out(c).alias(f"_o_{c}") for c in schemas.LEDGER_COUNTS])
    # Both sides are one row: one row of all statistics, exploded into a row per column.
    rows = [
        F.struct(F.lit(c).alias("field"), F.col(f"{c}.mn").alias("min_value"),
                 F.col(f"{c}.mx").alias("max_value"), F.col(f"{c}.q1").alias("q1"),
                 F.col(f"{c}.q3").alias("q3"), F.col(f"_o_{c}").cast("bigint").alias("outliers"))
        for c in schemas.LEDGER_COUNTS
    ]
    return flat.crossJoin(counts).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_iqr_outliers(raw: DataFrame) -> DataFrame:
    """Exact IQR profile of the nine ledger counts (linear interpolation between order statistics).

    Values are counted first, and running counts over range partitions give each value its places in
    the order of its column, so no task has to hold all distinct values.  Only one row for each
    column is broadcast.
    """
    vals = _parsed_counts(raw)
    pairs = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in schemas.LEDGER_COUNTS))
    counted = (vals.select(F.explode(pairs).alias("r")).select("r.*").where(F.col("value").isNotNull())
               .groupBy("field", "value").agg(F.count("*").alias("n")))
    placed = running_offset(counted, "n", ["field", "value"], "before")
    columns = placed.groupBy("field").agg(
        F.min("before").alias("first"), F.sum("n").alias("total"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    place = F.col("before") - F.col("first")

    def value_at(k: Column) -> Column:
        return F.max(F.when((place <= k) & (k < place + F.col("n")), F.col("value")))

    def quartile(p: float) -> Column:
        at = (F.col("total") - 1) * p
        low = value_at(F.floor(at))
        return low + (value_at(F.ceil(at)) - low) * F.max(at - F.floor(at))

    profile = (placed.join(F.broadcast(columns), "field").groupBy("field", "min_value", "max_value")
               .agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3")))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    beyond = (F.col("value") < F.col("q1") - reach) | (F.col("value") > F.col("q3") + reach)
    found = (counted.join(F.broadcast(profile), "field").groupBy("field", "min_value", "max_value", "q1", "q3")
             .agg(F.sum(F.when(beyond, F.col("n")).otherwise(0)).alias("outliers")))
    every = vals.sparkSession.createDataFrame([(c,) for c in schemas.LEDGER_COUNTS], "field string")
    return every.join(found, "field", "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)).cast("bigint"))


def approx_iqr_outliers(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """IQR profile with approximate quartiles (a mergeable quantile sketch per column)."""
    return _iqr_profile(raw, lambda c: F.percentile_approx(F.col(c), [0.25, 0.75], accuracy))


def profile_category_spellings(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Each raw category spelling (exact text, NULL its own group) with its canonical value."""
    by = raw.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    cats = lookup_side(canonical_categories(products))
    return (
        by.withColumn("_cat_key", category_key("category"))
        .join(cats, "_cat_key", "left")
        .select(F.col("category").alias("raw_category"),
                F.col("_canonical_category").alias("canonical_category"), "rows")
        .orderBy("raw_category")
    )


def profile_tables(t: Tables, clean: DataFrame, sales: DataFrame) -> DataFrame:
    """Row and column count of each source and cleaned dataset."""
    sets = [("raw_inventory_ledger", t.ledger), ("clean_inventory", clean),
            ("order_lines", t.order_lines), ("sales", sales), ("stores", t.stores),
            ("products", t.products), ("suppliers", t.suppliers)]
    out = None
    for i, (name, df) in enumerate(sets):
        r = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns"),
            F.lit(i).alias("_i"))
        out = r if out is None else out.unionByName(r)
    return out.orderBy("_i").drop("_i")


def control_totals(clean: DataFrame, sales: DataFrame) -> DataFrame:
    """One row of the six control totals of an inventory and a sales table."""
    inv = clean.agg(F.count(F.lit(1)).alias("inventory_rows"),
                    F.coalesce(F.sum("units_sold"), F.lit(0)).alias("inventory_units_sold"))
    s = sales.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("synthetic_sales_quantity"),
        F.coalesce(F.sum(F.col("revenue") * 100), F.lit(0)).cast("bigint").alias(
            "synthetic_revenue_cents"),
        F.count_distinct("order_id").alias("synthetic_orders"),
    )
    return inv.crossJoin(s)


def reconcile_control_totals(expected_clean: DataFrame, expected_sales: DataFrame,
                             stored_clean: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Six control totals, recomputed against stored, plus inventory units against sales units."""
    names = ["inventory_rows", "sales_rows", "inventory_units_sold", "synthetic_sales_quantity",
             "synthetic_revenue_cents", "synthetic_orders"]
    e = control_totals(expected_clean, expected_sales)
    a = control_totals(stored_clean, stored_sales)
    j = e.select([F.col(n).alias(f"e_{n}") for n in names]).crossJoin(
        a.select([F.col(n).alias(f"a_{n}") for n in names]))
    rows = [
        F.struct(F.lit(n).alias("metric"), F.col(f"e_{n}").cast("bigint").alias("expected"),
                 F.col(f"a_{n}").cast("bigint").alias("actual"))
        for n in names
    ]
    rows.append(F.struct(F.lit("units_equal").alias("metric"),
                         F.col("e_inventory_units_sold").cast("bigint").alias("expected"),
                         F.col("e_synthetic_sales_quantity").cast("bigint").alias("actual")))
    return j.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.*", F.col("r.expected").eqNullSafe(F.col("r.actual")).alias("matches"))


def dataset_diff(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables, with the side holding the extra copies.

    Both sides are counted per distinct row value (NULL equal to NULL) and
    joined null-safely on every column; rows are rendered as JSON objects
    with sorted keys.
    """
    cols = sorted(recomputed.columns)
    a = stored.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    b = recomputed.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
    a = a.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json"), "_a")
    b = b.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json"), "_b")
    j = a.join(b, "row_json", "full_outer").select(
        "row_json", F.coalesce(F.col("_a"), F.lit(0)).alias("_a"),
        F.coalesce(F.col("_b"), F.lit(0)).alias("_b"))
    d = j.where(F.col("_a") != F.col("_b"))
    return d.select(
        F.when(F.col("_a") > F.col("_b"), "stored_only").otherwise("recomputed_only").alias("side"),
        F.abs(F.col("_a") - F.col("_b")).cast("bigint").alias("copies"),
        "row_json",
    ).orderBy("side", "row_json")


def approx_monthly_distinct_orders(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct order ids per order month (HyperLogLog++ sketch, mergeable)."""
    return (
        order_lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"))
        .orderBy("month")
    )


def approx_demand_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weekly units sold per product."""
    return (
        clean.groupBy("product_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.percentile_approx("units_sold", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("product_id", "rows", F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p90"))
        .orderBy("product_id")
    )
