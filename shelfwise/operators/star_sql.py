"""Reference SQL (DuckDB dialect) for the star schema's facts and measures, used to test them."""

from shelfwise.operators.alerts_sql import ALERT_CTES

STAR_CTES = f"""{ALERT_CTES},
sales_fact AS (
    SELECT x.order_id, x.order_date, x.week_start, x.store_id, s.store_name, s.region, s.store_type,
           x.product_id, p.product_name, p.category, p.supplier_id, u.supplier_name,
           u.avg_lead_time_days, u.reliability_score, x.quantity, x.catalog_unit_price,
           x.transaction_unit_price, x.revenue, x.synthetic_flag
    FROM sales x JOIN stores s ON s.store_id = x.store_id
    JOIN products p ON p.product_id = x.product_id
    JOIN suppliers u ON u.supplier_id = p.supplier_id
),
coverage AS (SELECT min(week_start) AS c_lo, max(week_start) + 6 AS c_hi FROM clean_inventory),
dim_date AS (
    SELECT d::DATE AS date, year(d)::INTEGER AS year, 'Q' || quarter(d) AS quarter,
           month(d)::INTEGER AS month_number, monthname(d) AS month_name,
           strftime(d, '%Y-%m') AS year_month, (year(d) * 100 + month(d))::INTEGER AS year_month_sort,
           date_trunc('month', d)::DATE AS month_start, weekofyear(d)::INTEGER AS iso_week,
           coalesce(date_trunc('month', d)::DATE >= c_lo AND last_day(d) <= c_hi, false) AS is_complete_month
    FROM coverage, range((SELECT min(order_date) FROM sales),
                         (SELECT max(forecast_date) FROM alerts) + 1, INTERVAL 1 DAY) AS t(d)
)"""

_S = f"WITH {STAR_CTES}"

SALES_FACT_SQL = f"{_S} SELECT * FROM sales_fact"

DATE_DIMENSION_SQL = f"{_S} SELECT * FROM dim_date ORDER BY date"

SALES_MEASURES_SQL = f"""{_S}
SELECT region, category, strftime(order_date, '%Y-%m') AS year_month,
       sum(revenue)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units,
       (sum(revenue) / nullif(count(DISTINCT order_id), 0))::DOUBLE AS average_order_value,
       (sum(revenue) / nullif(sum(quantity), 0))::DOUBLE AS average_selling_price
FROM sales_fact GROUP BY ALL ORDER BY 1, 2, 3"""

INVENTORY_MEASURES_SQL = f"""{_S},
w AS (
    SELECT s.region, p.category, strftime(i.week_start, '%Y-%m') AS year_month, i.week_start,
           count(*) AS r, sum(i.stockout_flag) AS f, sum(i.units_sold * p.unit_cost) AS cogs,
           sum(i.closing_stock * p.unit_cost) AS v
    FROM clean_inventory i JOIN stores s ON s.store_id = i.store_id
    JOIN products p ON p.product_id = i.product_id GROUP BY ALL
)
SELECT region, category, year_month, sum(r)::BIGINT AS records, sum(f)::BIGINT AS stockout_records,
       sum(f)::DOUBLE / sum(r) AS stockout_rate, 1 - sum(f)::DOUBLE / sum(r) AS fill_rate,
       sum(cogs)::DECIMAL(18,2) AS cogs, sum(v)::DECIMAL(18,2) AS closing_value,
       sum(cogs)::DOUBLE / nullif(avg(v)::DOUBLE, 0) AS turnover
FROM w GROUP BY ALL ORDER BY 1, 2, 3"""

SUPPLIER_MEASURES_SQL = """
SELECT u.category, avg(u.reliability_score) AS supplier_reliability,
       avg(u.avg_lead_time_days) AS average_lead_time,
       (SELECT count(DISTINCT p.product_id) FROM products p JOIN suppliers v ON v.supplier_id = p.supplier_id
        WHERE v.category = u.category)::BIGINT AS product_count
FROM suppliers u GROUP BY u.category ORDER BY 1"""

SLICED_MOM_GROWTH_SQL = f"""{_S},
months AS (SELECT DISTINCT month_start, is_complete_month FROM dim_date),
slices AS (SELECT DISTINCT region, category FROM sales_fact),
rev AS (SELECT region, category, date_trunc('month', order_date)::DATE AS month_start, sum(revenue) AS r
        FROM sales_fact GROUP BY ALL),
grid AS (
    SELECT s.region, s.category, m.month_start, m.is_complete_month, coalesce(r.r, 0) AS r
    FROM slices s CROSS JOIN months m LEFT JOIN rev r USING (region, category, month_start)
),
g AS (
    SELECT *, lag(r) OVER w AS prev, lag(month_start) OVER w AS prev_m,
           lag(is_complete_month) OVER w AS prev_c
    FROM grid WINDOW w AS (PARTITION BY region, category ORDER BY month_start)
)
SELECT region, category, strftime(month_start, '%Y-%m') AS year_month, r::DECIMAL(18,2) AS revenue,
       CASE WHEN is_complete_month AND prev_c AND prev_m = month_start - INTERVAL 1 MONTH AND prev > 0
            THEN ((r - prev) / prev)::DOUBLE END AS growth
FROM g ORDER BY 1, 2, 3"""

LATEST_COMPLETE_MONTH_GROWTH_SQL = f"""WITH growth AS ({SLICED_MOM_GROWTH_SQL}),
{STAR_CTES}
SELECT region, category, year_month, growth FROM growth
WHERE year_month = (SELECT strftime(max(month_start), '%Y-%m') FROM dim_date WHERE is_complete_month)
ORDER BY 1, 2"""
