"""Reference SQL (DuckDB dialect) for the cleaning jobs, used to test them.

The statements read the source tables as views named ``stores``,
``suppliers``, ``products``, ``inventory_ledger`` and ``order_lines``.
``CLEAN_LEDGER_CTES`` and ``SALES_CTES`` are WITH-list bodies shared by the
reference SQL of every job built on the clean ledger or the sales table.
"""

# White space stripped from category spellings: ASCII blanks, vertical tab,
# the C0 separators, NEL and every Unicode space separator.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

CLEAN_LEDGER_CTES = rf"""
ledger_distinct AS (
    SELECT DISTINCT * FROM inventory_ledger
),
category_lookup AS (
    SELECT replace(lower(regexp_replace(category, '^{_WS}+|{_WS}+$', '', 'g')), 'ß', 'ss') AS cat_key,
           min(category) AS canonical
    FROM products WHERE category IS NOT NULL GROUP BY 1
),
ledger_parsed AS (
    SELECT l.*,
        CASE WHEN regexp_full_match(week_start, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN
            try_cast(printf('%s-%02d-%02d', split_part(week_start, '-', 1),
                            split_part(week_start, '-', 2)::INT,
                            split_part(week_start, '-', 3)::INT) AS DATE)
        END AS wk,
        replace(lower(regexp_replace(category, '^{_WS}+|{_WS}+$', '', 'g')), 'ß', 'ss') AS cat_key,
        try_cast(trim(opening_stock) AS DECIMAL(38,9)) AS d_opening_stock,
        try_cast(trim(units_received) AS DECIMAL(38,9)) AS d_units_received,
        try_cast(trim(spoilage_units) AS DECIMAL(38,9)) AS d_spoilage_units,
        try_cast(trim(units_sold) AS DECIMAL(38,9)) AS d_units_sold,
        try_cast(trim(closing_stock) AS DECIMAL(38,9)) AS d_closing_stock,
        try_cast(trim(stockout_flag) AS DECIMAL(38,9)) AS d_stockout_flag,
        try_cast(trim(lost_sales_units) AS DECIMAL(38,9)) AS d_lost_sales_units,
        try_cast(trim(reorder_point) AS DECIMAL(38,9)) AS d_reorder_point,
        try_cast(trim(safety_stock) AS DECIMAL(38,9)) AS d_safety_stock
    FROM ledger_distinct l
),
ledger_checked AS (
    SELECT *,
        (opening_stock IS NULL OR d_opening_stock IS NULL OR d_opening_stock < 0 OR d_opening_stock <> floor(d_opening_stock))
        OR (units_received IS NOT NULL AND (d_units_received IS NULL OR d_units_received < 0 OR d_units_received <> floor(d_units_received)))
        OR (spoilage_units IS NULL OR d_spoilage_units IS NULL OR d_spoilage_units < 0 OR d_spoilage_units <> floor(d_spoilage_units))
        OR (units_sold IS NULL OR d_units_sold IS NULL OR d_units_sold < 0 OR d_units_sold <> floor(d_units_sold))
        OR (closing_stock IS NULL OR d_closing_stock IS NULL OR d_closing_stock < 0 OR d_closing_stock <> floor(d_closing_stock))
        OR (stockout_flag IS NULL OR d_stockout_flag IS NULL OR d_stockout_flag < 0 OR d_stockout_flag <> floor(d_stockout_flag))
        OR (lost_sales_units IS NULL OR d_lost_sales_units IS NULL OR d_lost_sales_units < 0 OR d_lost_sales_units <> floor(d_lost_sales_units))
        OR (reorder_point IS NULL OR d_reorder_point IS NULL OR d_reorder_point < 0 OR d_reorder_point <> floor(d_reorder_point))
        OR (safety_stock IS NULL OR d_safety_stock IS NULL OR d_safety_stock < 0 OR d_safety_stock <> floor(d_safety_stock))
        AS bad_count
    FROM ledger_parsed
),
ledger_joined AS (
    SELECT c.*, k.canonical, p.product_id AS p_id, p.supplier_id AS p_supplier,
           p.category AS p_category, s.store_id AS s_id, u.supplier_id AS u_id,
           count(*) OVER (PARTITION BY c.store_id, c.product_id, c.wk) AS key_rows
    FROM ledger_checked c
    LEFT JOIN category_lookup k ON k.cat_key = c.cat_key
    LEFT JOIN products p ON p.product_id = c.product_id
    LEFT JOIN stores s ON s.store_id = c.store_id
    LEFT JOIN suppliers u ON u.supplier_id = c.supplier_id
),
ledger_screened AS (
    SELECT *,
        CASE
            WHEN wk IS NULL THEN 'invalid_date'
            WHEN isodow(wk) <> 1 THEN 'not_monday'
            WHEN canonical IS NULL THEN 'unknown_category'
            WHEN bad_count THEN 'invalid_count'
            WHEN d_stockout_flag NOT IN (0, 1) THEN 'invalid_flag'
            WHEN s_id IS NULL THEN 'unknown_store'
            WHEN p_id IS NULL THEN 'unknown_product'
            WHEN u_id IS NULL THEN 'unknown_supplier'
            WHEN NOT coalesce(supplier_id = p_supplier AND canonical = p_category, false)
                THEN 'master_mismatch'
            WHEN key_rows > 1 THEN 'conflicting_key'
        END AS reason
    FROM ledger_joined
),
clean_inventory AS (
    SELECT store_id, product_id, canonical AS category, wk AS week_start,
           d_opening_stock::BIGINT AS opening_stock,
           d_units_received::BIGINT AS units_received_raw,
           CASE WHEN d_units_received IS NULL THEN 1 ELSE 0 END::INTEGER AS units_received_missing_flag,
           d_units_received::BIGINT AS units_received_clean,
           d_spoilage_units::BIGINT AS spoilage_units,
           d_units_sold::BIGINT AS units_sold,
           d_closing_stock::BIGINT AS closing_stock,
           d_stockout_flag::INTEGER AS stockout_flag,
           d_lost_sales_units::BIGINT AS lost_sales_units,
           d_reorder_point::BIGINT AS reorder_point,
           d_safety_stock::BIGINT AS safety_stock,
           supplier_id
    FROM ledger_screened WHERE reason IS NULL
)
"""

SALES_CTES = r"""
order_distinct AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS copy_no
        FROM order_lines
    ) WHERE copy_no = 1
),
sales AS (
    SELECT o.order_id, o.order_date, o.week_start, o.store_id, o.product_id, o.quantity,
           o.catalog_unit_price, o.transaction_unit_price, o.revenue, o.synthetic_flag
    FROM order_distinct o
    JOIN stores s ON s.store_id = o.store_id
    JOIN products p ON p.product_id = o.product_id
    WHERE o.quantity >= 1
      AND o.catalog_unit_price > 0 AND o.transaction_unit_price > 0 AND o.revenue > 0
      AND o.synthetic_flag = 1
      AND isodow(o.week_start) = 1
      AND o.order_date BETWEEN o.week_start AND o.week_start + 6
      AND abs(o.catalog_unit_price - p.unit_price) <= 0.001
      AND o.transaction_unit_price <= o.catalog_unit_price
      AND o.transaction_unit_price >= o.catalog_unit_price * 0.95 - 0.01
      AND o.revenue = o.quantity * o.transaction_unit_price
)
"""

# Lenient ledger: exact repeats collapsed, category trimmed and title-cased,
# counts parsed as whole numbers (NULL otherwise), missing receipts as 0.
LENIENT_LEDGER_CTES = rf"""
lenient_distinct AS (
    SELECT DISTINCT * FROM inventory_ledger
),
lenient AS (
    SELECT store_id, product_id,
        array_to_string(list_transform(
            string_split(regexp_replace(category, '^{_WS}+|{_WS}+$', '', 'g'), ' '),
            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
        CASE WHEN regexp_full_match(trim(week_start), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN
            try_cast(printf('%s-%02d-%02d', split_part(trim(week_start), '-', 1),
                            split_part(trim(week_start), '-', 2)::INT,
                            split_part(trim(week_start), '-', 3)::INT) AS DATE)
        END AS week_start,
        CASE WHEN try_cast(trim(opening_stock) AS DECIMAL(38,9)) = floor(try_cast(trim(opening_stock) AS DECIMAL(38,9))) THEN try_cast(trim(opening_stock) AS DECIMAL(38,9))::BIGINT END AS opening_stock,
        coalesce(CASE WHEN try_cast(trim(units_received) AS DECIMAL(38,9)) = floor(try_cast(trim(units_received) AS DECIMAL(38,9))) THEN try_cast(trim(units_received) AS DECIMAL(38,9))::BIGINT END, 0) AS units_received,
        CASE WHEN try_cast(trim(spoilage_units) AS DECIMAL(38,9)) = floor(try_cast(trim(spoilage_units) AS DECIMAL(38,9))) THEN try_cast(trim(spoilage_units) AS DECIMAL(38,9))::BIGINT END AS spoilage_units,
        CASE WHEN try_cast(trim(units_sold) AS DECIMAL(38,9)) = floor(try_cast(trim(units_sold) AS DECIMAL(38,9))) THEN try_cast(trim(units_sold) AS DECIMAL(38,9))::BIGINT END AS units_sold,
        CASE WHEN try_cast(trim(closing_stock) AS DECIMAL(38,9)) = floor(try_cast(trim(closing_stock) AS DECIMAL(38,9))) THEN try_cast(trim(closing_stock) AS DECIMAL(38,9))::BIGINT END AS closing_stock,
        CASE WHEN try_cast(trim(stockout_flag) AS DECIMAL(38,9)) = floor(try_cast(trim(stockout_flag) AS DECIMAL(38,9))) THEN try_cast(trim(stockout_flag) AS DECIMAL(38,9))::BIGINT END AS stockout_flag,
        CASE WHEN try_cast(trim(lost_sales_units) AS DECIMAL(38,9)) = floor(try_cast(trim(lost_sales_units) AS DECIMAL(38,9))) THEN try_cast(trim(lost_sales_units) AS DECIMAL(38,9))::BIGINT END AS lost_sales_units,
        CASE WHEN try_cast(trim(reorder_point) AS DECIMAL(38,9)) = floor(try_cast(trim(reorder_point) AS DECIMAL(38,9))) THEN try_cast(trim(reorder_point) AS DECIMAL(38,9))::BIGINT END AS reorder_point,
        CASE WHEN try_cast(trim(safety_stock) AS DECIMAL(38,9)) = floor(try_cast(trim(safety_stock) AS DECIMAL(38,9))) THEN try_cast(trim(safety_stock) AS DECIMAL(38,9))::BIGINT END AS safety_stock,
        supplier_id
    FROM lenient_distinct
)
"""

CLEAN_INVENTORY_SQL = f"WITH {CLEAN_LEDGER_CTES} SELECT * FROM clean_inventory"

QUARANTINED_LEDGER_ROWS_SQL = f"""WITH {CLEAN_LEDGER_CTES}
SELECT store_id, product_id, category, week_start, opening_stock, units_received,
       spoilage_units, units_sold, closing_stock, stockout_flag, lost_sales_units,
       reorder_point, safety_stock, supplier_id, reason
FROM ledger_screened WHERE reason IS NOT NULL"""

CLEAN_INVENTORY_LENIENT_SQL = f"WITH {LENIENT_LEDGER_CTES} SELECT * FROM lenient"

CLEANING_SUMMARY_SQL = f"""WITH {CLEAN_LEDGER_CTES},
raw AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (WHERE units_received IS NULL) AS raw_missing,
           count(DISTINCT category) AS raw_categories
    FROM inventory_ledger
),
screened AS (
    SELECT count(*) AS distinct_rows,
           count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
           count(*) FILTER (WHERE reason IS NULL AND d_units_received IS NULL) AS clean_missing,
           count(DISTINCT canonical) FILTER (WHERE reason IS NULL) AS clean_categories,
           count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
    FROM ledger_screened
)
SELECT metric, value::BIGINT AS value FROM raw, screened,
LATERAL (VALUES
    ('raw_rows', raw_rows),
    ('raw_duplicate_rows', raw_rows - distinct_rows),
    ('raw_units_received_missing', raw_missing),
    ('clean_rows', clean_rows),
    ('clean_duplicate_rows', 0),
    ('clean_units_received_missing', clean_missing),
    ('raw_category_count', raw_categories),
    ('canonical_category_count', clean_categories),
    ('quarantined_rows', quarantined)
) AS m(metric, value)"""

LOAD_ORDER_LINES_SQL = f"WITH {SALES_CTES} SELECT * FROM sales"
