"""Reference SQL (DuckDB dialect) for the eighteen business queries, used to test them."""

from shelfwise.operators.cleaning_sql import CLEAN_LEDGER_CTES, SALES_CTES

_BOTH = f"WITH {CLEAN_LEDGER_CTES}, {SALES_CTES}"
_SALES = f"WITH {SALES_CTES}"
_CLEAN = f"WITH {CLEAN_LEDGER_CTES}"

_LATEST = """, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY week_start DESC) AS rn
        FROM clean_inventory
    ) WHERE rn = 1
)"""

MONTHLY_REVENUE_SQL = f"""{_SALES}
SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue)::DECIMAL(18,2) AS synthetic_revenue
FROM sales GROUP BY 1 ORDER BY 1"""

MONTHLY_ORDERS_SQL = f"""{_SALES}
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id)::BIGINT AS synthetic_orders
FROM sales GROUP BY 1 ORDER BY 1"""

MONTHLY_UNITS_SQL = f"""{_SALES}
SELECT strftime(order_date, '%Y-%m') AS month, sum(quantity)::BIGINT AS units_sold
FROM sales GROUP BY 1 ORDER BY 1"""

PRODUCT_SALES_RANKING_SQL = f"""{_SALES}
SELECT s.product_id, p.product_name, sum(s.quantity)::BIGINT AS units_sold,
       sum(s.revenue)::DECIMAL(18,2) AS synthetic_revenue
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY s.product_id, p.product_name ORDER BY synthetic_revenue DESC, s.product_id"""

CATEGORY_SALES_RANKING_SQL = f"""{_SALES}
SELECT p.category, sum(s.quantity)::BIGINT AS units_sold, sum(s.revenue)::DECIMAL(18,2) AS synthetic_revenue
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY p.category ORDER BY synthetic_revenue DESC, p.category"""

REGION_SALES_RANKING_SQL = f"""{_SALES}
SELECT st.region, sum(s.quantity)::BIGINT AS units_sold, sum(s.revenue)::DECIMAL(18,2) AS synthetic_revenue
FROM sales s JOIN stores st ON st.store_id = s.store_id
GROUP BY st.region ORDER BY synthetic_revenue DESC, st.region"""

MONTHLY_REVENUE_GROWTH_SQL = f"""{_BOTH},
coverage AS (SELECT min(week_start) AS lo, max(week_start) + 6 AS hi FROM clean_inventory),
m AS (
    SELECT date_trunc('month', order_date)::DATE AS ms, sum(revenue) AS rev FROM sales GROUP BY 1
),
c AS (
    SELECT ms, rev, coalesce(ms >= lo AND last_day(ms) <= hi, false) AS complete
    FROM m, coverage
),
g AS (
    SELECT *, lag(rev) OVER (ORDER BY ms) AS prev_rev, lag(complete) OVER (ORDER BY ms) AS prev_complete
    FROM c
)
SELECT strftime(ms, '%Y-%m') AS month, complete::INTEGER AS is_complete_month,
       rev::DECIMAL(18,2) AS synthetic_revenue,
       CASE WHEN complete AND prev_complete AND prev_rev > 0
            THEN round((rev - prev_rev) * 100 / prev_rev, 2)::DOUBLE END AS growth_pct
FROM g ORDER BY month"""

LATEST_INVENTORY_LEVEL_SQL = f"""{_CLEAN}{_LATEST}
SELECT store_id, product_id, week_start, closing_stock FROM latest"""

STOCKOUT_RATE_SQL = f"""{_CLEAN}
SELECT count(*)::BIGINT AS inventory_rows, coalesce(sum(stockout_flag), 0)::BIGINT AS stockout_rows,
       round(sum(stockout_flag)::DECIMAL(20,0) * 100 / nullif(count(*), 0)::DECIMAL(20,0), 2)::DOUBLE
           AS stockout_rate_pct
FROM clean_inventory"""

BELOW_REORDER_POINT_SQL = f"""{_CLEAN}{_LATEST}
SELECT store_id, product_id, week_start, closing_stock, reorder_point FROM latest
WHERE closing_stock < reorder_point ORDER BY store_id, product_id"""

BELOW_SAFETY_STOCK_SQL = f"""{_CLEAN}{_LATEST}
SELECT store_id, product_id, week_start, closing_stock, safety_stock FROM latest
WHERE closing_stock < safety_stock ORDER BY store_id, product_id"""

LATEST_UNITS_BY_REGION_SQL = f"""{_CLEAN}{_LATEST}
SELECT s.region, sum(l.closing_stock)::BIGINT AS latest_units
FROM latest l JOIN stores s ON s.store_id = l.store_id GROUP BY 1 ORDER BY 1"""

LATEST_UNITS_BY_CATEGORY_SQL = f"""{_CLEAN}{_LATEST}
SELECT p.category, sum(l.closing_stock)::BIGINT AS latest_units
FROM latest l JOIN products p ON p.product_id = l.product_id GROUP BY 1 ORDER BY 1"""

MONTHLY_LEDGER_UNITS_SQL = f"""{_CLEAN}
SELECT strftime(week_start, '%Y-%m') AS inventory_month, sum(units_sold)::BIGINT AS units_sold
FROM clean_inventory GROUP BY 1 ORDER BY 1"""

SUPPLIER_PRODUCT_COUNT_SQL = """
SELECT s.supplier_id, s.supplier_name, count(p.product_id)::BIGINT AS product_count
FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name ORDER BY s.supplier_id"""

SUPPLIER_LEAD_TIME_SQL = """
SELECT supplier_id, supplier_name, avg_lead_time_days FROM suppliers ORDER BY supplier_id"""

SUPPLIER_RELIABILITY_SQL = """
SELECT supplier_id, supplier_name, reliability_score FROM suppliers ORDER BY supplier_id"""

SUPPLIER_STOCKOUT_RATE_SQL = f"""{_CLEAN}
SELECT i.supplier_id, s.supplier_name, count(*)::BIGINT AS inventory_rows,
       round(sum(i.stockout_flag)::DECIMAL(20,0) * 100 / count(i.stockout_flag)::DECIMAL(20,0), 2)::DOUBLE
           AS stockout_rate_pct
FROM clean_inventory i JOIN suppliers s ON s.supplier_id = i.supplier_id
GROUP BY i.supplier_id, s.supplier_name ORDER BY stockout_rate_pct DESC, i.supplier_id"""

# The eighteen queries in run order, for the row-count report.
RUN_ORDER = [
    ("monthly_revenue", MONTHLY_REVENUE_SQL), ("monthly_orders", MONTHLY_ORDERS_SQL),
    ("monthly_units", MONTHLY_UNITS_SQL), ("product_sales_ranking", PRODUCT_SALES_RANKING_SQL),
    ("category_sales_ranking", CATEGORY_SALES_RANKING_SQL),
    ("region_sales_ranking", REGION_SALES_RANKING_SQL),
    ("monthly_revenue_growth", MONTHLY_REVENUE_GROWTH_SQL),
    ("latest_inventory_level", LATEST_INVENTORY_LEVEL_SQL), ("stockout_rate", STOCKOUT_RATE_SQL),
    ("below_reorder_point", BELOW_REORDER_POINT_SQL), ("below_safety_stock", BELOW_SAFETY_STOCK_SQL),
    ("latest_units_by_region", LATEST_UNITS_BY_REGION_SQL),
    ("latest_units_by_category", LATEST_UNITS_BY_CATEGORY_SQL),
    ("monthly_ledger_units", MONTHLY_LEDGER_UNITS_SQL),
    ("supplier_product_count", SUPPLIER_PRODUCT_COUNT_SQL),
    ("supplier_lead_time", SUPPLIER_LEAD_TIME_SQL), ("supplier_reliability", SUPPLIER_RELIABILITY_SQL),
    ("supplier_stockout_rate", SUPPLIER_STOCKOUT_RATE_SQL),
]

BUSINESS_QUERY_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT {i}::INTEGER AS position, '{name}' AS query, "
    f"(SELECT count(*) FROM ({sql}))::BIGINT AS rows"
    for i, (name, sql) in enumerate(RUN_ORDER, start=1)
) + "\nORDER BY position"
