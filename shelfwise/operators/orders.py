"""Order lines: loading and validation, synthetic disaggregation, reconciliation.

``screen_order_lines`` keeps one row per order_id (re-delivered copies are
identical) and names the first sales rule each line breaks.  The sales table
and its quarantine are filters of that frame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.checks import CheckFailed, rule_counts
from shelfwise.functions.columns import count_if, is_monday
from shelfwise.functions.copies import distinct_rows
from shelfwise.functions.ranking import checkpointed, running_offset
from shelfwise.sources.tables import Tables

SALES_REASONS = [
    "quantity_not_positive", "amount_not_positive", "flag_not_one", "not_monday",
    "date_outside_week", "unknown_store", "unknown_product",
    "catalog_price_mismatch", "price_out_of_range", "revenue_mismatch",
]


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _bad(c: Column) -> Column:
    """A rule is broken when its 'valid' predicate is false or NULL."""
    return ~_false_if_null(c)


def sales_rule_columns(lines: DataFrame, unit_price: str = "_unit_price") -> dict[str, Column]:
    """Predicates (True = broken) of each sales rule, keyed by rule name."""
    cat = F.col("catalog_unit_price")
    txn = F.col("transaction_unit_price")
    return {
        "quantity_not_positive": _bad(F.col("quantity") >= 1),
        "amount_not_positive": _bad((cat > 0) & (txn > 0) & (F.col("revenue") > 0)),
        "flag_not_one": _bad(F.col("synthetic_flag") == 1),
        "not_monday": _bad(is_monday("week_start")),
        "date_outside_week": _bad(
            (F.col("order_date") >= F.col("week_start"))
            & (F.col("order_date") <= F.date_add("week_start", 6))
        ),
        "catalog_price_mismatch": _bad(F.abs(cat - F.col(unit_price)) <= F.lit(0.001)),
        "price_out_of_range": _bad((txn <= cat) & (txn >= cat * F.lit(Decimal("0.95")) - F.lit(Decimal("0.01")))),
        "revenue_mismatch": _bad(F.col("revenue") == F.col("quantity") * txn),
    }


def screen_order_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with `reason`, the first sales rule broken (NULL if valid)."""
    lines = lines if lines is not None else t.order_lines
    # Re-delivered copies repeat every sales column, so one row per order_id is left.
    return with_reasons(t, distinct_rows(lines.select(*schemas.SALES_COLUMNS)))


def with_reasons(t: Tables, distinct: DataFrame) -> DataFrame:
    """The lines, with any further columns they have, and `reason` as in screen_order_lines."""
    prod = t.products.select(F.col("product_id").alias("_p_id"),
                             F.col("unit_price").alias("_unit_price"))
    stores = t.small_stores.select(F.col("store_id").alias("_s_id"))
    joined = (
        distinct.join(stores, distinct["store_id"] == stores["_s_id"], "left")
        .join(prod, distinct["product_id"] == prod["_p_id"], "left")
    )
    rules = sales_rule_columns(joined)
    rules["unknown_store"] = F.col("_s_id").isNull()
    rules["unknown_product"] = F.col("_p_id").isNull()
    reason = None
    for name in SALES_REASONS:
        reason = (F.when(rules[name], name) if reason is None
                  else reason.when(rules[name], name))
    return joined.withColumn("reason", reason).drop("_s_id", "_p_id", "_unit_price")


def load_order_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """The sales table: one row per valid distinct order line, ten sales columns."""
    s = screen_order_lines(t, lines)
    return s.where(F.col("reason").isNull()).select(*schemas.SALES_COLUMNS)


def quarantined_order_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Distinct order lines rejected by validation, with the first rule broken."""
    s = screen_order_lines(t, lines)
    return s.where(F.col("reason").isNotNull()).select(*schemas.SALES_COLUMNS, "reason")


def order_load_report(t: Tables, screened: DataFrame | None = None) -> DataFrame:
    """Rows read, copies dropped, invalid and written by the sales load."""
    read = t.order_lines.agg(F.count(F.lit(1)).alias("rows_read"))
    screened = screened if screened is not None else screen_order_lines(t)
    s = screened.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        count_if(F.col("reason").isNotNull()).alias("invalid_rows"),
        count_if(F.col("reason").isNull()).alias("rows_written"),
    )
    return read.crossJoin(s).select(
        "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("copies_dropped"),
        "invalid_rows",
        "rows_written",
    )


def check_sales(t: Tables) -> DataFrame:
    """Per sales rule, the number of distinct order lines breaking it (zeros listed)."""
    dup = t.order_lines.agg(
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("v")
    ).select(F.lit("duplicate_order_id").alias("rule"), F.col("v").cast("bigint").alias("violations"))
    distinct = distinct_rows(t.order_lines.select(*schemas.SALES_COLUMNS))
    prod = t.products.select(F.col("product_id").alias("_p_id"),
                             F.col("unit_price").alias("_unit_price"))
    joined = distinct.join(prod, distinct["product_id"] == prod["_p_id"], "left")
    rules = sales_rule_columns(joined)
    order = ["flag_not_one", "quantity_not_positive", "amount_not_positive",
             "date_outside_week", "catalog_price_mismatch", "price_out_of_range",
             "revenue_mismatch"]
    counted = rule_counts(joined, [(n, rules[n]) for n in order], "rule", "violations")
    return dup.unionByName(counted)


def reconcile_sales_to_inventory(clean: DataFrame, sales: DataFrame, strict: bool = False) -> DataFrame:
    """Order units against ledger units_sold per ledger key, summarised in one row.

    In strict mode any unmatched or orphan key raises CheckFailed.
    """
    key = ["week_start", "store_id", "product_id"]
    orders = sales.groupBy(*key).agg(F.sum("quantity").alias("order_units"))
    ledger = clean.select(*key, "units_sold").withColumn("_in_ledger", F.lit(True))
    j = ledger.join(orders, key, "full_outer")
    diff = F.abs(F.col("units_sold") - F.coalesce(F.col("order_units"), F.lit(0)))
    summary = j.agg(
        count_if(F.col("_in_ledger") & (diff == 0)).alias("matched_keys"),
        count_if(F.col("_in_ledger") & (diff != 0)).alias("unmatched_keys"),
        count_if(F.col("_in_ledger").isNull()).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("_in_ledger").isNull(), F.col("order_units"))),
                   F.lit(0)).cast("bigint").alias("orphan_units"),
        F.coalesce(F.max(F.when(F.col("_in_ledger"), diff)), F.lit(0)).cast("bigint")
        .alias("max_abs_difference"),
        F.coalesce(F.sum(F.when(F.col("_in_ledger"), diff)), F.lit(0)).cast("bigint")
        .alias("total_abs_difference"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("inventory_units"),
        F.coalesce(F.sum("order_units"), F.lit(0)).cast("bigint").alias("order_units"),
    )
    dates = sales.agg(F.min("order_date").alias("first_order_date"),
                      F.max("order_date").alias("last_order_date"))
    found = summary.crossJoin(dates)
    if strict:
        r = found.first()
        if r["unmatched_keys"] or r["orphan_keys"]:
            raise CheckFailed(f"sales and ledger differ: unmatched={r['unmatched_keys']} orphan={r['orphan_keys']}")
    return found


def disaggregate_weekly_sales(clean: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """Split each ledger week's units_sold into order lines of 1-10 units, same total.

    Deterministic, table to table: every full block of 11 units becomes two
    lines of `a` and `11 - a` units, with `a` in 1..10 drawn from a hash of
    (seed, key, block); a remainder of 1-10 units becomes one more line.  Days
    (0-6 after week_start) and discounts (0-500 basis points) come from the
    same hash.  Prices are computed in cents, half up.  Order ids are 'ORD'
    plus 11 digits: a per-key offset from the ledger's key order, so no global
    row numbering over lines is needed.
    """
    key = ["store_id", "product_id", "week_start"]
    weeks = clean.where(F.col("units_sold") > 0).select(*key, "units_sold")
    # Per-key offset: 2 ids per block of 11 units plus one, always enough.
    weeks = weeks.withColumn("_slots", F.floor(F.col("units_sold") / 11) * 2 + 1)
    weeks = running_offset(checkpointed(weeks), "_slots", key, "_first_id")
    prices = products.select("product_id", "unit_price")
    w = weeks.join(prices, "product_id", "inner")

    blocks = F.sequence(F.lit(0), (F.floor(F.col("units_sold") / 11)).cast("int"))
    exploded = w.select("*", F.posexplode(blocks).alias("_pos", "_block"))

    def h(tag: str) -> Column:
        s = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), "store_id", "product_id",
                        F.col("week_start").cast("string"), F.col("_block").cast("string"))
        return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")

    full = F.floor(F.col("units_sold") / 11)
    rem = F.col("units_sold") - full * 11
    a = (h("split") % 10) + 1
    lines_per_block = F.when(
        F.col("_block") < full,
        F.array(
            F.struct(F.lit(0).alias("i"), a.alias("q")),
            F.struct(F.lit(1).alias("i"), (F.lit(11) - a).alias("q")),
        ),
    ).otherwise(
        F.when(rem > 0, F.array(F.struct(F.lit(0).alias("i"), rem.alias("q"))))
        .otherwise(F.array().cast("array<struct<i:int,q:bigint>>"))
    )
    lines = exploded.select("*", F.explode(lines_per_block).alias("_line"))
    idx = F.col("_first_id") + F.col("_block") * 2 + F.col("_line.i")
    day = (h("day") + F.col("_line.i")) % 7
    bp = (h("discount") + F.col("_line.i") * 7919) % 501
    cat_cents = (F.col("unit_price") * 100).cast("bigint")
    txn_cents = F.floor((cat_cents * (F.lit(10000) - bp) + 5000) / 10000).cast("bigint")
    qty = F.col("_line.q").cast("bigint")
    return lines.select(
        F.format_string("ORD%011d", idx.cast("bigint")).alias("order_id"),
        F.date_add("week_start", day.cast("int")).alias("order_date"),
        "week_start",
        "store_id",
        "product_id",
        qty.alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("catalog_unit_price"),
        (txn_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("transaction_unit_price"),
        ((txn_cents * qty).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("revenue"),
        F.lit(1).cast("int").alias("synthetic_flag"),
    )
