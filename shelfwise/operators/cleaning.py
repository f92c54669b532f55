"""Ledger cleaning: the validated clean ledger, its quarantine and the lenient variant.

The raw ledger arrives as fourteen text columns.  ``screen_ledger`` parses
every distinct raw row once and names the first rule it breaks (or NULL);
the clean ledger and the quarantine are two filters of that one frame, so a
job that needs both still scans and joins once.

Rule order (first broken rule is the reason): invalid_date, not_monday,
unknown_category, invalid_count, invalid_flag, unknown_store,
unknown_product, unknown_supplier, master_mismatch, conflicting_key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.columns import (
    category_key,
    count_if,
    is_monday,
    parse_decimal,
    parse_whole,
    parse_ymd,
    strip_unicode,
)
from shelfwise.functions.copies import distinct_rows
from shelfwise.functions.joins import lookup_side
from shelfwise.functions.checks import unpivot_row
from shelfwise.sources.tables import Tables

REASONS = [
    "invalid_date", "not_monday", "unknown_category", "invalid_count",
    "invalid_flag", "unknown_store", "unknown_product", "unknown_supplier",
    "master_mismatch", "conflicting_key",
]

KEY = ["store_id", "product_id", "week_start"]


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Collapse rows equal in every raw column (NULL equal to NULL)."""
    return distinct_rows(raw)


def canonical_categories(products: DataFrame) -> DataFrame:
    """Lookup from a category's matching key to the product master's spelling."""
    return (
        products.where(F.col("category").isNotNull())
        .select(category_key("category").alias("_cat_key"), F.col("category").alias("_cat"))
        .groupBy("_cat_key")
        .agg(F.min("_cat").alias("_canonical_category"))
    )


def _count_invalid(c: str, nullable: bool) -> F.Column:
    """True when a raw count is missing (unless nullable), non-numeric, negative or fractional."""
    raw = F.col(c)
    d = parse_decimal(c)
    too_large = d > F.lit(2**63 - 1)
    bad_text = raw.isNotNull() & (d.isNull() | too_large)
    missing = F.lit(False) if nullable else raw.isNull()
    negative = d < 0
    fractional = d != F.floor(d)
    return bad_text | missing | F.coalesce(negative | fractional, F.lit(False))


def screen_ledger(t: Tables) -> DataFrame:
    """Distinct raw rows with parsed values and `reason`, the first rule each breaks.

    Output: the 14 raw columns, `_week` (parsed date), `_category` (master
    spelling), parsed counts as `_<name>`, and `reason` (NULL for clean rows).
    """
    distinct = drop_exact_duplicates(t.ledger)
    cats = lookup_side(canonical_categories(t.products))
    prod = t.products.select(
        F.col("product_id").alias("_p_id"),
        F.col("supplier_id").alias("_p_supplier"),
        F.col("category").alias("_p_category"),
    )
    stores = t.small_stores.select(F.col("store_id").alias("_s_id"))
    sups = t.small_suppliers.select(F.col("supplier_id").alias("_u_id"))

    parsed = distinct.select(
        "*",
        parse_ymd("week_start").alias("_week"),
        category_key("category").alias("_cat_key"),
        *[parse_whole(c).alias(f"_{c}") for c in schemas.LEDGER_COUNTS],
        F.array(*[
            _count_invalid(c, nullable=(c == "units_received"))
            for c in schemas.LEDGER_COUNTS
        ]).alias("_count_bad"),
    )
    joined = (
        parsed.join(cats, "_cat_key", "left")
        .join(prod, parsed["product_id"] == prod["_p_id"], "left")
        .join(stores, parsed["store_id"] == stores["_s_id"], "left")
        .join(sups, parsed["supplier_id"] == sups["_u_id"], "left")
    )
    # Keys shared by two or more distinct rows.  An aggregate with map-side
    # combining (not a window) so one hot key never lands whole in one task;
    # the result is tiny in practice and joins back null-safely (an
    # unparsable week groups with the other unparsable weeks of its series).
    shared = (
        parsed.groupBy("store_id", "product_id", "_week")
        .agg(F.count(F.lit(1)).alias("_key_rows"))
        .where(F.col("_key_rows") > 1)
        .select(F.col("store_id").alias("_k_store"), F.col("product_id").alias("_k_product"),
                F.col("_week").alias("_k_week"), "_key_rows")
    )
    reason = (
        F.when(F.col("_week").isNull(), "invalid_date")
        .when(~is_monday("_week"), "not_monday")
        .when(F.col("_canonical_category").isNull(), "unknown_category")
        .when(F.array_contains("_count_bad", True), "invalid_count")
        .when(~F.col("_stockout_flag").isin(0, 1), "invalid_flag")
        .when(F.col("_s_id").isNull(), "unknown_store")
        .when(F.col("_p_id").isNull(), "unknown_product")
        .when(F.col("_u_id").isNull(), "unknown_supplier")
        .when(
            ~F.coalesce(
                (F.col("supplier_id") == F.col("_p_supplier"))
                & (F.col("_canonical_category") == F.col("_p_category")),
                F.lit(False),
            ),
            "master_mismatch",
        )
        .when(F.coalesce(F.col("_key_rows"), F.lit(1)) > 1, "conflicting_key")
    )
    on_key = (joined["store_id"].eqNullSafe(shared["_k_store"])
              & joined["product_id"].eqNullSafe(shared["_k_product"])
              & joined["_week"].eqNullSafe(shared["_k_week"]))
    return (
        joined.join(shared, on_key, "left")
        .drop("_k_store", "_k_product", "_k_week")
        .withColumn("reason", reason)
        .withColumnRenamed("_canonical_category", "_category")
        .drop("_cat_key", "_p_id", "_p_supplier", "_p_category", "_s_id", "_u_id", "_count_bad")
    )


def clean_rows(screened: DataFrame) -> DataFrame:
    """The clean ledger from a screened frame: one typed row per key."""
    return screened.where(F.col("reason").isNull()).select(
        "store_id",
        "product_id",
        F.col("_category").alias("category"),
        F.col("_week").alias("week_start"),
        F.col("_opening_stock").alias("opening_stock"),
        F.col("_units_received").alias("units_received_raw"),
        F.col("_units_received").isNull().cast("int").alias("units_received_missing_flag"),
        F.col("_units_received").alias("units_received_clean"),
        F.col("_spoilage_units").alias("spoilage_units"),
        F.col("_units_sold").alias("units_sold"),
        F.col("_closing_stock").alias("closing_stock"),
        F.col("_stockout_flag").cast("int").alias("stockout_flag"),
        F.col("_lost_sales_units").alias("lost_sales_units"),
        F.col("_reorder_point").alias("reorder_point"),
        F.col("_safety_stock").alias("safety_stock"),
        "supplier_id",
    )


def quarantine_rows(screened: DataFrame) -> DataFrame:
    """Distinct raw rows left out of the clean ledger, with the first rule broken."""
    return screened.where(F.col("reason").isNotNull()).select(
        *schemas.LEDGER_COLUMNS, "reason"
    )


def clean_inventory(t: Tables) -> DataFrame:
    """Validated clean ledger: one typed row per (store_id, product_id, week_start)."""
    return clean_rows(screen_ledger(t))


def quarantined_ledger_rows(t: Tables) -> DataFrame:
    """Raw ledger rows rejected by cleaning, each with the first rule it broke."""
    return quarantine_rows(screen_ledger(t))


def clean_inventory_lenient(raw: DataFrame) -> DataFrame:
    """Older cleaning policy: collapse exact repeats, tidy category, receipts NULL -> 0.

    Nothing is validated: conflicting, invalid and unknown rows are kept.
    """
    d = drop_exact_duplicates(raw)
    counts = {c: parse_whole(F.trim(F.col(c))) for c in schemas.LEDGER_COUNTS}
    counts["units_received"] = F.coalesce(counts["units_received"], F.lit(0).cast("bigint"))
    return d.select(
        "store_id",
        "product_id",
        F.initcap(strip_unicode("category")).alias("category"),
        parse_ymd(F.trim(F.col("week_start"))).alias("week_start"),
        *[counts[c].alias(c) for c in schemas.LEDGER_COUNTS],
        "supplier_id",
    )


def cleaning_summary(t: Tables, screened: DataFrame | None = None) -> DataFrame:
    """Row, repeat, missing-receipt and category counts before and after cleaning."""
    screened = screened if screened is not None else screen_ledger(t)
    raw = t.ledger.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(F.col("units_received").isNull()).alias("raw_units_received_missing"),
        F.count_distinct("category").alias("raw_category_count"),
    )
    dist = screened.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        count_if(F.col("reason").isNull()).alias("clean_rows"),
        count_if(F.col("reason").isNull() & F.col("_units_received").isNull()).alias(
            "clean_units_received_missing"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("_category"))).alias(
            "canonical_category_count"),
        count_if(F.col("reason").isNotNull()).alias("quarantined_rows"),
    )
    wide = raw.crossJoin(dist).select(
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("raw_duplicate_rows"),
        "raw_units_received_missing",
        "clean_rows",
        F.lit(0).cast("bigint").alias("clean_duplicate_rows"),
        "clean_units_received_missing",
        "raw_category_count",
        "canonical_category_count",
        "quarantined_rows",
    )
    names = ["raw_rows", "raw_duplicate_rows", "raw_units_received_missing", "clean_rows",
             "clean_duplicate_rows", "clean_units_received_missing", "raw_category_count",
             "canonical_category_count", "quarantined_rows"]
    return unpivot_row(wide, [(n, n) for n in names], "metric", "value")
