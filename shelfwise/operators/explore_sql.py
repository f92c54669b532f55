"""Reference SQL (DuckDB dialect) for the exploratory analysis, used to test it."""

from shelfwise.operators.cleaning_sql import LENIENT_LEDGER_CTES

FLAT_CTES = f"""{LENIENT_LEDGER_CTES},
flat AS (
    SELECT l.store_id, l.product_id, coalesce(l.category, p.category) AS category, l.week_start,
           l.opening_stock, l.units_received, l.spoilage_units, l.units_sold, l.closing_stock,
           l.stockout_flag, l.lost_sales_units, l.reorder_point, l.safety_stock, l.supplier_id,
           s.store_name, s.region, s.store_type, p.product_name, p.unit_cost, p.unit_price,
           u.avg_lead_time_days, u.reliability_score,
           (l.lost_sales_units * p.unit_price)::DECIMAL(18,2) AS lost_sales_value,
           (l.closing_stock * p.unit_cost)::DECIMAL(18,2) AS inventory_value,
           (l.units_sold * p.unit_cost)::DECIMAL(18,2) AS cogs,
           (l.spoilage_units * p.unit_cost)::DECIMAL(18,2) AS spoilage_cost
    FROM lenient l
    LEFT JOIN stores s ON s.store_id = l.store_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN suppliers u ON u.supplier_id = l.supplier_id
),
turnover AS (
    SELECT category, store_id, product_id,
           CASE WHEN avg(inventory_value) > 0 THEN sum(cogs)::DOUBLE / avg(inventory_value)::DOUBLE END
               AS turnover
    FROM flat GROUP BY category, store_id, product_id
),
best AS (
    SELECT arg_min(product_id, (-total, product_id)) AS product_id FROM (
        SELECT product_id, sum(units_sold) AS total FROM flat
        WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(units_sold) IS NOT NULL
    )
),
moving AS (
    SELECT * FROM (
        SELECT product_id, week_start, actual,
               avg(actual) OVER w AS forecast, count(*) OVER w AS n
        FROM (SELECT f.product_id, f.week_start, sum(f.units_sold)::BIGINT AS actual
              FROM flat f JOIN best b ON b.product_id = f.product_id
              WHERE f.week_start IS NOT NULL GROUP BY f.product_id, f.week_start)
        WINDOW w AS (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    ) WHERE n = 4
)"""

_F = f"WITH {FLAT_CTES}"

FLAT_INVENTORY_DATASET_SQL = f"{_F} SELECT * FROM flat"

SKU_TURNOVER_SQL = f"{_F} SELECT * FROM turnover"

CATEGORY_TURNOVER_DAYS_SQL = f"""{_F}
SELECT category, avg(turnover) AS turnover,
       CASE WHEN avg(turnover) <> 0 THEN round((365 / avg(turnover))::DECIMAL(38,18), 1)::DOUBLE END
           AS days_of_inventory
FROM turnover WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

STOCKOUT_BREAKDOWN_SQL = f"""{_F}
SELECT 'category' AS dimension, category AS member,
       (sum(stockout_flag) * 100.0 / count(stockout_flag))::DOUBLE AS stockout_rate_pct
FROM flat WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'region', region, (sum(stockout_flag) * 100.0 / count(stockout_flag))::DOUBLE
FROM flat WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'store_type', store_type, (sum(stockout_flag) * 100.0 / count(stockout_flag))::DOUBLE
FROM flat WHERE store_type IS NOT NULL GROUP BY store_type
ORDER BY 1, 2"""

SUPPLIER_STOCKOUT_CORRELATION_SQL = f"""{_F},
per_supplier AS (
    SELECT f.supplier_id,
           round(u.avg_lead_time_days::DECIMAL(38,18), 2)::DOUBLE AS lead_time,
           round(u.reliability_score::DECIMAL(38,18), 2)::DOUBLE AS reliability,
           round((sum(f.stockout_flag) * 100.0 / count(f.stockout_flag))::DOUBLE::DECIMAL(38,18), 2)::DOUBLE
               AS rate
    FROM flat f LEFT JOIN suppliers u ON u.supplier_id = f.supplier_id
    WHERE f.supplier_id IS NOT NULL
    GROUP BY f.supplier_id, u.avg_lead_time_days, u.reliability_score
)
SELECT
    CASE WHEN count(*) FILTER (WHERE lead_time IS NOT NULL AND rate IS NOT NULL) >= 2
          AND stddev_samp(lead_time) FILTER (WHERE rate IS NOT NULL) > 0
          AND stddev_samp(rate) FILTER (WHERE lead_time IS NOT NULL) > 0
         THEN corr(lead_time, rate) END AS lead_time_stockout_corr,
    CASE WHEN count(*) FILTER (WHERE reliability IS NOT NULL AND rate IS NOT NULL) >= 2
          AND stddev_samp(reliability) FILTER (WHERE rate IS NOT NULL) > 0
          AND stddev_samp(rate) FILTER (WHERE reliability IS NOT NULL) > 0
         THEN corr(reliability, rate) END AS reliability_stockout_corr
FROM per_supplier"""

MOVING_AVERAGE_FORECAST_SQL = f"""{_F}
SELECT product_id, week_start, actual, forecast FROM moving ORDER BY week_start"""

FORECAST_MAPE_SQL = f"""{_F}
SELECT b.product_id,
       (SELECT 100 * avg(abs(actual - forecast) / actual) FILTER (WHERE actual <> 0) FROM moving) AS mape_pct
FROM best b"""

SUPPLY_CHAIN_SUMMARY_SQL = f"""WITH {FLAT_CTES},
totals AS (
    SELECT (sum(stockout_flag) * 100.0 / count(stockout_flag))::DOUBLE AS rate,
           sum(lost_sales_value)::DECIMAL(18,2) AS lost, sum(spoilage_cost)::DECIMAL(18,2) AS spoil
    FROM flat
),
br AS ({STOCKOUT_BREAKDOWN_SQL}),
wc AS (SELECT member, stockout_rate_pct FROM br WHERE dimension = 'category' AND stockout_rate_pct IS NOT NULL
       ORDER BY stockout_rate_pct DESC, member LIMIT 1),
wr AS (SELECT member FROM br WHERE dimension = 'region' AND stockout_rate_pct IS NOT NULL
       ORDER BY stockout_rate_pct DESC, member LIMIT 1),
cr AS ({SUPPLIER_STOCKOUT_CORRELATION_SQL}),
mp AS ({FORECAST_MAPE_SQL})
SELECT 100 - t.rate AS fill_rate_pct, t.rate AS stockout_rate_pct, t.lost AS total_lost_sales_value,
       t.spoil AS total_spoilage_cost, (SELECT member FROM wc) AS worst_category,
       (SELECT stockout_rate_pct FROM wc) AS worst_category_stockout_pct,
       (SELECT member FROM wr) AS worst_region, cr.lead_time_stockout_corr, cr.reliability_stockout_corr,
       (SELECT p.product_name FROM products p JOIN best b USING (product_id)) AS example_product_name,
       (SELECT mape_pct FROM mp) AS mape_pct
FROM totals t, cr"""
