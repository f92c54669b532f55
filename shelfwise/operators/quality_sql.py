"""Reference SQL (DuckDB dialect) for the checks, audits and profiles, used to test them."""

from shelfwise.operators.cleaning_sql import CLEAN_LEDGER_CTES, SALES_CTES, _WS

_C = f"WITH {CLEAN_LEDGER_CTES}"

AUDIT_STOCK_BALANCE_SQL = f"""{_C}
SELECT * FROM (VALUES
    ('rule_a_known_rows', (SELECT count(*) FROM clean_inventory WHERE units_received_raw IS NOT NULL)),
    ('rule_a_known_match', (SELECT count(*) FROM clean_inventory
        WHERE opening_stock + units_received_raw - spoilage_units - units_sold = closing_stock)),
    ('rule_b_match', (SELECT count(*) FROM clean_inventory
        WHERE opening_stock - spoilage_units - units_sold = closing_stock))
) AS t("check", rows)"""

AUDIT_STOCKOUT_FLAGS_SQL = f"""{_C}
SELECT * FROM (VALUES
    ('zero_stock_flag_one', (SELECT count(*) FROM clean_inventory WHERE closing_stock = 0 AND stockout_flag = 1)),
    ('zero_stock_flag_zero', (SELECT count(*) FROM clean_inventory WHERE closing_stock = 0 AND stockout_flag = 0)),
    ('positive_stock_flag_one', (SELECT count(*) FROM clean_inventory WHERE closing_stock > 0 AND stockout_flag = 1)),
    ('positive_stock_flag_zero', (SELECT count(*) FROM clean_inventory WHERE closing_stock > 0 AND stockout_flag = 0))
) AS t("check", rows)"""

AUDIT_WEEK_TRANSITIONS_SQL = f"""{_C},
t AS (
    SELECT *, opening_stock - lag(closing_stock) OVER w AS diff, lag(week_start) OVER w AS prev_week,
           row_number() OVER w AS rn
    FROM clean_inventory WINDOW w AS (PARTITION BY store_id, product_id ORDER BY week_start)
)
SELECT * FROM (VALUES
    ('transition_rows', (SELECT count(*) FROM t WHERE rn > 1)),
    ('transition_seven_day_gaps', (SELECT count(*) FROM t WHERE rn > 1 AND week_start - prev_week = 7)),
    ('transition_known_receipts', (SELECT count(*) FROM t WHERE rn > 1 AND units_received_raw IS NOT NULL)),
    ('transition_known_match', (SELECT count(*) FROM t WHERE rn > 1 AND diff = units_received_raw)),
    ('transition_missing_receipts', (SELECT count(*) FROM t WHERE rn > 1 AND units_received_raw IS NULL)),
    ('transition_missing_positive_difference', (SELECT count(*) FROM t WHERE rn > 1 AND units_received_raw IS NULL AND diff > 0)),
    ('transition_missing_zero_difference', (SELECT count(*) FROM t WHERE rn > 1 AND units_received_raw IS NULL AND diff = 0)),
    ('first_rows_missing_receipts', (SELECT count(*) FROM t WHERE rn = 1 AND units_received_raw IS NULL))
) AS v("check", rows)"""

CHECK_RELATIONSHIPS_SQL = f"""{_C},
r AS (
    SELECT d.*, k.canonical, p.supplier_id AS p_supplier, p.category AS p_category, p.product_id AS p_id
    FROM ledger_parsed d
    LEFT JOIN category_lookup k ON k.cat_key = d.cat_key
    LEFT JOIN products p ON p.product_id = d.product_id
)
SELECT * FROM (VALUES
    ('unmatched_store_id', (SELECT count(*) FROM r WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores))),
    ('unmatched_product_id', (SELECT count(*) FROM r WHERE p_id IS NULL)),
    ('unmatched_supplier_id', (SELECT count(*) FROM r WHERE supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM suppliers))),
    ('product_supplier_mismatch', (SELECT count(*) FROM r WHERE (supplier_id = p_supplier) IS NOT TRUE)),
    ('product_category_mismatch', (SELECT count(*) FROM r WHERE (canonical = p_category) IS NOT TRUE))
) AS v("check", violations)"""

PROFILE_CATEGORY_SPELLINGS_SQL = rf"""WITH
lookup AS (
    SELECT replace(lower(regexp_replace(category, '^{_WS}+|{_WS}+$', '', 'g')), 'ß', 'ss') AS cat_key,
           min(category) AS canonical
    FROM products WHERE category IS NOT NULL GROUP BY 1
)
SELECT l.category AS raw_category, k.canonical AS canonical_category, count(*)::BIGINT AS rows
FROM inventory_ledger l
LEFT JOIN lookup k ON k.cat_key = replace(lower(regexp_replace(l.category, '^{_WS}+|{_WS}+$', '', 'g')), 'ß', 'ss')
GROUP BY l.category, k.canonical ORDER BY raw_category NULLS FIRST"""

_IQR_COLUMNS = ["opening_stock", "units_received", "spoilage_units", "units_sold", "closing_stock",
                "stockout_flag", "lost_sales_units", "reorder_point", "safety_stock"]

# One UNION branch per count column, in the ledger's column order.
PROFILE_IQR_OUTLIERS_SQL = "WITH " + ",\n".join(
    f"""s_{c} AS (
    SELECT min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM (SELECT try_cast(trim({c}) AS DECIMAL(38,9))::DOUBLE AS v FROM inventory_ledger)
)""" for c in _IQR_COLUMNS) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, mn AS min_value, mx AS max_value, q1, q3,
    (SELECT count(*) FROM (SELECT try_cast(trim({c}) AS DECIMAL(38,9))::DOUBLE AS v FROM inventory_ledger)
     WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM s_{c}""" for c in _IQR_COLUMNS)

PROFILE_TABLES_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {SALES_CTES}
SELECT * FROM (VALUES
    ('raw_inventory_ledger', (SELECT count(*) FROM inventory_ledger), 14),
    ('clean_inventory', (SELECT count(*) FROM clean_inventory), 16),
    ('order_lines', (SELECT count(*) FROM order_lines), 11),
    ('sales', (SELECT count(*) FROM sales), 10),
    ('stores', (SELECT count(*) FROM stores), 4),
    ('products', (SELECT count(*) FROM products), 6),
    ('suppliers', (SELECT count(*) FROM suppliers), 5)
) AS t(dataset, rows, columns)"""

CHECK_SALES_SQL = """WITH
d AS (SELECT DISTINCT ON (order_id) * FROM order_lines),
j AS (SELECT d.*, p.unit_price FROM d LEFT JOIN products p ON p.product_id = d.product_id)
SELECT * FROM (VALUES
    ('duplicate_order_id', (SELECT count(*) - count(DISTINCT order_id) FROM order_lines)),
    ('flag_not_one', (SELECT count(*) FROM j WHERE (synthetic_flag = 1) IS NOT TRUE)),
    ('quantity_not_positive', (SELECT count(*) FROM j WHERE (quantity >= 1) IS NOT TRUE)),
    ('amount_not_positive', (SELECT count(*) FROM j WHERE (catalog_unit_price > 0 AND transaction_unit_price > 0 AND revenue > 0) IS NOT TRUE)),
    ('date_outside_week', (SELECT count(*) FROM j WHERE (order_date BETWEEN week_start AND week_start + 6) IS NOT TRUE)),
    ('catalog_price_mismatch', (SELECT count(*) FROM j WHERE (abs(catalog_unit_price - unit_price) <= 0.001) IS NOT TRUE)),
    ('price_out_of_range', (SELECT count(*) FROM j WHERE (transaction_unit_price <= catalog_unit_price AND transaction_unit_price >= catalog_unit_price * 0.95 - 0.01) IS NOT TRUE)),
    ('revenue_mismatch', (SELECT count(*) FROM j WHERE (revenue = quantity * transaction_unit_price) IS NOT TRUE))
) AS t("rule", violations)"""

RECONCILE_SALES_TO_INVENTORY_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {SALES_CTES},
o AS (SELECT week_start, store_id, product_id, sum(quantity) AS q FROM sales GROUP BY ALL),
k AS (
    SELECT i.units_sold, coalesce(o.q, 0) AS q, abs(i.units_sold - coalesce(o.q, 0)) AS diff
    FROM clean_inventory i LEFT JOIN o USING (week_start, store_id, product_id)
),
orphans AS (
    SELECT o.* FROM o ANTI JOIN clean_inventory i USING (week_start, store_id, product_id)
)
SELECT
    (SELECT count(*) FROM k WHERE diff = 0)::BIGINT AS matched_keys,
    (SELECT count(*) FROM k WHERE diff <> 0)::BIGINT AS unmatched_keys,
    (SELECT count(*) FROM orphans)::BIGINT AS orphan_keys,
    (SELECT coalesce(sum(q), 0) FROM orphans)::BIGINT AS orphan_units,
    (SELECT coalesce(max(diff), 0) FROM k)::BIGINT AS max_abs_difference,
    (SELECT coalesce(sum(diff), 0) FROM k)::BIGINT AS total_abs_difference,
    (SELECT coalesce(sum(units_sold), 0) FROM clean_inventory)::BIGINT AS inventory_units,
    (SELECT coalesce(sum(quantity), 0) FROM sales)::BIGINT AS order_units,
    (SELECT min(order_date) FROM sales) AS first_order_date,
    (SELECT max(order_date) FROM sales) AS last_order_date"""

APPROX_MONTHLY_DISTINCT_ORDERS_EXACT_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id)::BIGINT AS approx_orders
FROM order_lines GROUP BY 1 ORDER BY 1"""

_BLANK = r"regexp_replace({c}, '^[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+|[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+$', '', 'g') = ''"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {_BLANK.format(c=c)})"


CHECK_DIMENSIONS_SQL = f"""
SELECT * FROM (VALUES
    ('stores_key_missing', (SELECT count(*) FROM stores WHERE store_id IS NULL)),
    ('stores_key_duplicate', (SELECT count(store_id) - count(DISTINCT store_id) FROM stores)),
    ('products_key_missing', (SELECT count(*) FROM products WHERE product_id IS NULL)),
    ('products_key_duplicate', (SELECT count(product_id) - count(DISTINCT product_id) FROM products)),
    ('suppliers_key_missing', (SELECT count(*) FROM suppliers WHERE supplier_id IS NULL)),
    ('suppliers_key_duplicate', (SELECT count(supplier_id) - count(DISTINCT supplier_id) FROM suppliers)),
    ('products_cost_negative', (SELECT count(*) FROM products WHERE unit_cost < 0)),
    ('products_price_not_positive', (SELECT count(*) FROM products WHERE (unit_price > 0) IS NOT TRUE)),
    ('products_unknown_supplier', (SELECT count(*) FROM products p
        WHERE p.supplier_id IS NULL OR p.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))),
    ('suppliers_lead_time_negative', (SELECT count(*) FROM suppliers WHERE avg_lead_time_days < 0)),
    ('suppliers_lead_time_fractional', (SELECT count(*) FROM suppliers WHERE avg_lead_time_days <> floor(avg_lead_time_days))),
    ('suppliers_reliability_out_of_range', (SELECT count(*) FROM suppliers WHERE reliability_score < 0 OR reliability_score > 1 OR isnan(reliability_score))),
    ('labels_missing', (SELECT count(*) FROM stores WHERE {_blank('store_name')} OR {_blank('region')} OR {_blank('store_type')})
        + (SELECT count(*) FROM products WHERE {_blank('product_name')} OR {_blank('category')})
        + (SELECT count(*) FROM suppliers WHERE {_blank('supplier_name')}))
) AS t("rule", violations)"""

CHECK_CONSTRAINTS_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {SALES_CTES}
SELECT * FROM (VALUES
    ('stores', 'key_null', (SELECT count(*) FROM stores WHERE store_id IS NULL)),
    ('stores', 'key_duplicate', (SELECT count(*) - count(DISTINCT store_id) FROM stores)),
    ('products', 'key_null', (SELECT count(*) FROM products WHERE product_id IS NULL)),
    ('products', 'key_duplicate', (SELECT count(*) - count(DISTINCT product_id) FROM products)),
    ('products', 'cost_negative', (SELECT count(*) FROM products WHERE unit_cost < 0)),
    ('products', 'price_not_positive', (SELECT count(*) FROM products WHERE (unit_price > 0) IS NOT TRUE)),
    ('products', 'unknown_supplier', (SELECT count(*) FROM products p ANTI JOIN suppliers s USING (supplier_id))),
    ('suppliers', 'key_null', (SELECT count(*) FROM suppliers WHERE supplier_id IS NULL)),
    ('suppliers', 'key_duplicate', (SELECT count(*) - count(DISTINCT supplier_id) FROM suppliers)),
    ('suppliers', 'lead_time_negative', (SELECT count(*) FROM suppliers WHERE avg_lead_time_days < 0)),
    ('suppliers', 'reliability_out_of_range', (SELECT count(*) FROM suppliers WHERE reliability_score < 0 OR reliability_score > 1)),
    ('inventory', 'key_null', (SELECT count(*) FROM clean_inventory WHERE store_id IS NULL OR product_id IS NULL OR week_start IS NULL)),
    ('inventory', 'key_duplicate', (SELECT count(*) - count(DISTINCT (store_id, product_id, week_start)) FROM clean_inventory)),
    ('inventory', 'count_negative', (SELECT count(*) FROM clean_inventory WHERE opening_stock < 0 OR units_received_raw < 0
        OR units_received_clean < 0 OR spoilage_units < 0 OR units_sold < 0 OR closing_stock < 0
        OR lost_sales_units < 0 OR reorder_point < 0 OR safety_stock < 0)),
    ('inventory', 'flag_not_binary', (SELECT count(*) FROM clean_inventory WHERE (stockout_flag IN (0, 1)) IS NOT TRUE)),
    ('inventory', 'receipt_mismatch', (SELECT count(*) FROM clean_inventory
        WHERE units_received_raw IS DISTINCT FROM units_received_clean
           OR (units_received_missing_flag = (units_received_raw IS NULL)::INTEGER) IS NOT TRUE)),
    ('inventory', 'unknown_store', (SELECT count(*) FROM clean_inventory i ANTI JOIN stores s USING (store_id))),
    ('inventory', 'unknown_product', (SELECT count(*) FROM clean_inventory i ANTI JOIN products p USING (product_id))),
    ('inventory', 'unknown_supplier', (SELECT count(*) FROM clean_inventory i ANTI JOIN suppliers u USING (supplier_id))),
    ('sales', 'key_null', (SELECT count(*) FROM sales WHERE order_id IS NULL)),
    ('sales', 'key_duplicate', (SELECT count(*) - count(DISTINCT order_id) FROM sales)),
    ('sales', 'amount_not_positive', (SELECT count(*) FROM sales WHERE (quantity > 0 AND catalog_unit_price > 0
        AND transaction_unit_price > 0 AND revenue > 0) IS NOT TRUE)),
    ('sales', 'flag_not_one', (SELECT count(*) FROM sales WHERE (synthetic_flag = 1) IS NOT TRUE)),
    ('sales', 'unknown_inventory_key', (SELECT count(*) FROM sales x ANTI JOIN clean_inventory i
        USING (week_start, store_id, product_id)))
) AS t(table_name, "rule", violations)"""

RECONCILE_CONTROL_TOTALS_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {SALES_CTES},
m AS (
    SELECT * FROM (VALUES
        ('inventory_rows', (SELECT count(*) FROM clean_inventory)),
        ('sales_rows', (SELECT count(*) FROM sales)),
        ('inventory_units_sold', (SELECT coalesce(sum(units_sold), 0) FROM clean_inventory)),
        ('synthetic_sales_quantity', (SELECT coalesce(sum(quantity), 0) FROM sales)),
        ('synthetic_revenue_cents', (SELECT coalesce(sum(revenue * 100), 0) FROM sales)),
        ('synthetic_orders', (SELECT count(DISTINCT order_id) FROM sales))
    ) AS t(metric, v)
)
SELECT metric, v::BIGINT AS expected, v::BIGINT AS actual, true AS matches FROM m
UNION ALL
SELECT 'units_equal', (SELECT coalesce(sum(units_sold), 0) FROM clean_inventory)::BIGINT,
       (SELECT coalesce(sum(quantity), 0) FROM sales)::BIGINT,
       (SELECT coalesce(sum(units_sold), 0) FROM clean_inventory) = (SELECT coalesce(sum(quantity), 0) FROM sales)"""

DATASET_DIFF_SQL = """
SELECT 'stored_only' AS side, 0::BIGINT AS copies, '' AS row_json WHERE false"""

INGEST_RAW_LEDGER_SQL = "SELECT * FROM inventory_ledger"

PUBLISH_TABLES_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {SALES_CTES}
SELECT * FROM (VALUES
    ('stores', (SELECT count(*) FROM stores), 4),
    ('products', (SELECT count(*) FROM products), 6),
    ('suppliers', (SELECT count(*) FROM suppliers), 5),
    ('inventory', (SELECT count(*) FROM clean_inventory), 16),
    ('sales', (SELECT count(*) FROM sales), 10)
) AS t(table_name, row_count, column_count)"""
