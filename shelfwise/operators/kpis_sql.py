"""Reference SQL (DuckDB dialect) for the KPI tables, used to test them."""

from shelfwise.operators.cleaning_sql import CLEAN_LEDGER_CTES, SALES_CTES
from shelfwise.operators.kpis import OVERALL_METRICS

KPI_CTES = f"""{CLEAN_LEDGER_CTES}, {SALES_CTES},
fact AS (
    SELECT i.store_id, i.product_id, i.week_start, strftime(i.week_start, '%Y-%m') AS month,
           s.store_name, s.region, s.store_type, p.product_name, p.category, p.supplier_id,
           i.units_sold, i.closing_stock, i.stockout_flag, i.lost_sales_units, i.spoilage_units,
           (i.units_sold * p.unit_cost * 100)::BIGINT AS estimated_cogs_cents,
           (i.lost_sales_units * p.unit_price * 100)::BIGINT AS estimated_lost_sales_value_cents,
           (i.spoilage_units * p.unit_cost * 100)::BIGINT AS estimated_spoilage_cost_cents,
           (i.closing_stock * p.unit_cost * 100)::BIGINT AS inventory_value_cents
    FROM clean_inventory i
    LEFT JOIN stores s ON s.store_id = i.store_id
    LEFT JOIN products p ON p.product_id = i.product_id
),
sales_e AS (
    SELECT x.*, s.region, p.category, p.supplier_id
    FROM sales x LEFT JOIN stores s ON s.store_id = x.store_id
    LEFT JOIN products p ON p.product_id = x.product_id
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY week_start DESC) AS rn
        FROM clean_inventory
    ) WHERE rn = 1
),
snapshot AS (
    SELECT l.store_id, s.store_name, s.region, l.product_id, p.product_name, p.category,
           p.supplier_id, l.week_start, l.closing_stock, l.reorder_point, l.safety_stock,
           l.stockout_flag, (l.closing_stock * p.unit_cost)::DECIMAL(18,2) AS inventory_value
    FROM latest l LEFT JOIN stores s ON s.store_id = l.store_id
    LEFT JOIN products p ON p.product_id = l.product_id
)"""


def _inv(key: str) -> str:
    return f"""(
    SELECT {key}, sum(r) AS rows, sum(f) AS flagged, sum(lu) AS lost_units, sum(lc) AS lost_cents,
           sum(su) AS spoil_units, sum(sc) AS spoil_cents, sum(cc) AS cogs_cents, avg(v) AS avg_value
    FROM (SELECT {key}, week_start, count(*) AS r, sum(stockout_flag) AS f, sum(lost_sales_units) AS lu,
                 sum(estimated_lost_sales_value_cents) AS lc, sum(spoilage_units) AS su,
                 sum(estimated_spoilage_cost_cents) AS sc, sum(estimated_cogs_cents) AS cc,
                 sum(inventory_value_cents) AS v
          FROM fact GROUP BY {key}, week_start)
    GROUP BY {key})"""


def _sal(key: str) -> str:
    return f"""(
    SELECT {key}, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders, sum(quantity) AS units
    FROM sales_e GROUP BY {key})"""


_KPI_COLUMNS = """
    coalesce(a.revenue, 0)::DECIMAL(18,2) AS synthetic_revenue,
    coalesce(a.units, 0)::BIGINT AS units_sold,
    coalesce(a.orders, 0)::BIGINT AS synthetic_orders,
    (a.revenue / nullif(a.orders, 0))::DOUBLE AS synthetic_aov_proxy,
    (a.revenue / nullif(a.units, 0))::DOUBLE AS average_selling_price,
    (b.flagged::DOUBLE / nullif(b.rows, 0)) AS stockout_rate,
    coalesce(b.lost_units, 0)::BIGINT AS lost_sales_units,
    (coalesce(b.lost_cents, 0) / 100)::DECIMAL(18,2) AS estimated_lost_sales_value,
    coalesce(b.spoil_units, 0)::BIGINT AS spoilage_units,
    (coalesce(b.spoil_cents, 0) / 100)::DECIMAL(18,2) AS estimated_spoilage_cost,
    (b.cogs_cents::DOUBLE / nullif(b.avg_value, 0)) AS approx_inventory_turnover"""

PRODUCT_KPIS_SQL = f"""WITH {KPI_CTES},
k AS (
    SELECT m.product_id, m.product_name, m.category, m.supplier_id, {_KPI_COLUMNS}
    FROM products m LEFT JOIN {_sal('product_id')} a ON a.product_id = m.product_id
    LEFT JOIN {_inv('product_id')} b ON b.product_id = m.product_id
)
SELECT product_id, product_name, category, supplier_id, synthetic_revenue, units_sold, synthetic_orders,
       average_selling_price, stockout_rate, lost_sales_units, estimated_lost_sales_value,
       spoilage_units, estimated_spoilage_cost, approx_inventory_turnover,
       (rank() OVER (ORDER BY synthetic_revenue DESC))::INTEGER AS revenue_rank,
       (rank() OVER (ORDER BY units_sold DESC))::INTEGER AS units_rank
FROM k ORDER BY revenue_rank, product_id"""

CATEGORY_KPIS_SQL = f"""WITH {KPI_CTES},
k AS (
    SELECT m.category, {_KPI_COLUMNS}
    FROM (SELECT DISTINCT category FROM products) m
    LEFT JOIN {_sal('category')} a ON a.category = m.category
    LEFT JOIN {_inv('category')} b ON b.category = m.category
)
SELECT category, synthetic_revenue,
       (synthetic_revenue::DOUBLE / nullif(sum(synthetic_revenue) OVER (), 0)::DOUBLE) AS synthetic_revenue_share,
       units_sold, (units_sold::DOUBLE / nullif(sum(units_sold) OVER (), 0)) AS units_share,
       synthetic_orders, average_selling_price, stockout_rate, lost_sales_units,
       estimated_lost_sales_value, spoilage_units, estimated_spoilage_cost, approx_inventory_turnover
FROM k ORDER BY synthetic_revenue DESC, category"""

REGION_KPIS_SQL = f"""WITH {KPI_CTES},
k AS (
    SELECT m.region, {_KPI_COLUMNS}
    FROM (SELECT DISTINCT region FROM stores) m
    LEFT JOIN {_sal('region')} a ON a.region = m.region
    LEFT JOIN {_inv('region')} b ON b.region = m.region
),
lat AS (SELECT region, sum(closing_stock)::BIGINT AS u, sum(inventory_value)::DECIMAL(18,2) AS v
        FROM snapshot GROUP BY region)
SELECT k.region, synthetic_revenue,
       (synthetic_revenue::DOUBLE / nullif(sum(synthetic_revenue) OVER (), 0)::DOUBLE) AS synthetic_revenue_share,
       units_sold, synthetic_orders, synthetic_aov_proxy, average_selling_price, stockout_rate,
       lost_sales_units, estimated_lost_sales_value, lat.u AS latest_inventory_units,
       lat.v AS latest_inventory_value
FROM k LEFT JOIN lat ON lat.region = k.region ORDER BY synthetic_revenue DESC, k.region"""

STORE_KPIS_SQL = f"""WITH {KPI_CTES},
k AS (
    SELECT m.store_id, m.store_name, m.region, m.store_type, {_KPI_COLUMNS}
    FROM stores m LEFT JOIN {_sal('store_id')} a ON a.store_id = m.store_id
    LEFT JOIN {_inv('store_id')} b ON b.store_id = m.store_id
),
lat AS (SELECT store_id, sum(closing_stock)::BIGINT AS u, sum(inventory_value)::DECIMAL(18,2) AS v
        FROM snapshot GROUP BY store_id)
SELECT k.store_id, store_name, region, store_type, synthetic_revenue, units_sold, synthetic_orders,
       synthetic_aov_proxy, stockout_rate, lat.u AS latest_inventory_units, lat.v AS latest_inventory_value
FROM k LEFT JOIN lat ON lat.store_id = k.store_id ORDER BY k.store_id"""

SUPPLIER_KPIS_SQL = f"""WITH {KPI_CTES},
k AS (
    SELECT m.supplier_id, m.supplier_name, m.avg_lead_time_days, m.reliability_score, {_KPI_COLUMNS}
    FROM suppliers m LEFT JOIN {_sal('supplier_id')} a ON a.supplier_id = m.supplier_id
    LEFT JOIN {_inv('supplier_id')} b ON b.supplier_id = m.supplier_id
)
SELECT k.supplier_id, supplier_name,
       (SELECT count(*) FROM products p WHERE p.supplier_id = k.supplier_id)::BIGINT AS product_count,
       avg_lead_time_days, reliability_score, synthetic_revenue, units_sold, stockout_rate,
       lost_sales_units, estimated_lost_sales_value
FROM k ORDER BY k.supplier_id"""

LATEST_INVENTORY_SNAPSHOT_SQL = f"WITH {KPI_CTES} SELECT * FROM snapshot"

INVENTORY_FACT_SQL = f"WITH {KPI_CTES} SELECT * FROM fact"

OVERALL_KPIS_VALUES_SQL = f"""WITH {KPI_CTES},
s AS (SELECT sum(revenue) AS revenue, count(DISTINCT order_id) AS orders, sum(quantity) AS units FROM sales),
w AS (SELECT week_start, sum(inventory_value_cents) AS v FROM fact GROUP BY week_start),
i AS (SELECT count(*) AS rows, sum(stockout_flag) AS flagged, sum(lost_sales_units) AS lu,
             sum(estimated_lost_sales_value_cents) AS lc, sum(spoilage_units) AS su,
             sum(estimated_spoilage_cost_cents) AS sc, sum(estimated_cogs_cents) AS cc FROM fact)
SELECT metric, value FROM s, i, LATERAL (VALUES
    ('Synthetic Revenue', s.revenue::DOUBLE),
    ('Synthetic Orders', s.orders::DOUBLE),
    ('Units Sold', s.units::DOUBLE),
    ('Synthetic AOV Proxy', (s.revenue / nullif(s.orders, 0))::DOUBLE),
    ('Synthetic Average Selling Price', (s.revenue / nullif(s.units, 0))::DOUBLE),
    ('Stockout Rate', i.flagged::DOUBLE / nullif(i.rows, 0)),
    ('Record-Based Fill Rate Proxy', 1 - i.flagged::DOUBLE / nullif(i.rows, 0)),
    ('Lost Sales Units', i.lu::DOUBLE),
    ('Estimated Lost Sales Value', i.lc / 100.0),
    ('Spoilage Units', i.su::DOUBLE),
    ('Estimated Spoilage Cost', i.sc / 100.0),
    ('Approx Inventory Turnover', i.cc::DOUBLE / nullif((SELECT avg(v) FROM w), 0))
) AS m(metric, value)"""

MONTHLY_KPIS_SQL = f"""WITH {KPI_CTES},
coverage AS (SELECT min(week_start) AS lo, max(week_start) + 6 AS hi FROM clean_inventory),
m AS (SELECT date_trunc('month', order_date)::DATE AS ms, sum(revenue) AS rev,
             count(DISTINCT order_id) AS orders, sum(quantity) AS units FROM sales GROUP BY 1),
c AS (SELECT m.*, coalesce(ms >= lo AND last_day(ms) <= hi, false) AS complete FROM m, coverage),
g AS (SELECT *, lag(ms) OVER o AS pm, lag(rev) OVER o AS prev, lag(units) OVER o AS prev_u,
             lag(complete) OVER o AS pc FROM c WINDOW o AS (ORDER BY ms))
SELECT strftime(ms, '%Y-%m') AS month, complete AS is_complete_month,
       rev::DECIMAL(18,2) AS synthetic_revenue, orders::BIGINT AS synthetic_orders,
       units::BIGINT AS units_sold, (rev / nullif(orders, 0))::DOUBLE AS synthetic_aov_proxy,
       (rev / nullif(units, 0))::DOUBLE AS average_selling_price,
       CASE WHEN pm = ms - INTERVAL 1 MONTH AND complete AND pc AND prev <> 0
            THEN ((rev - prev) / prev)::DOUBLE END AS mom_revenue_growth,
       CASE WHEN pm = ms - INTERVAL 1 MONTH AND complete AND pc AND prev_u <> 0
            THEN ((units - prev_u)::DOUBLE / prev_u) END AS mom_units_growth
FROM g ORDER BY month"""


OVERALL_KPIS_SQL = "WITH v AS (" + OVERALL_KPIS_VALUES_SQL + """), labels AS (
    SELECT * FROM (VALUES """ + ", ".join(
    f"('{m}', '{u}', '{src}', '{cav}', {i})" for i, (m, u, src, cav) in enumerate(OVERALL_METRICS)
) + """) AS l(metric, unit, source, caveat, pos)
)
SELECT l.metric, v.value, l.unit, l.source, l.caveat FROM labels l JOIN v USING (metric) ORDER BY l.pos"""

TOP_PRODUCTS_BY_REVENUE_SQL = "WITH k AS (" + PRODUCT_KPIS_SQL + """)
SELECT product_id, product_name, synthetic_revenue, units_sold, revenue_rank FROM k
ORDER BY synthetic_revenue DESC, product_id LIMIT 10"""


def _leader(name: str, table_sql: str, key: str, metric: str, largest: bool = True,
            where: str = "true") -> str:
    direction = "DESC" if largest else "ASC"
    return f"""SELECT * FROM (
    SELECT '{name}' AS highlight, {key}::VARCHAR AS member, {metric}::DOUBLE AS value
    FROM ({table_sql}) WHERE {metric} IS NOT NULL AND {where}
    ORDER BY {metric}::DOUBLE {direction}, {key}::VARCHAR LIMIT 1)"""


BUSINESS_HIGHLIGHTS_SQL = "\nUNION ALL\n".join([
    _leader("top_product_revenue", PRODUCT_KPIS_SQL, "product_id", "synthetic_revenue"),
    _leader("top_product_units", PRODUCT_KPIS_SQL, "product_id", "units_sold"),
    _leader("top_product_stockout_rate", PRODUCT_KPIS_SQL, "product_id", "stockout_rate"),
    _leader("top_product_lost_units", PRODUCT_KPIS_SQL, "product_id", "lost_sales_units"),
    _leader("top_category_revenue", CATEGORY_KPIS_SQL, "category", "synthetic_revenue"),
    _leader("top_region_revenue", REGION_KPIS_SQL, "region", "synthetic_revenue"),
    _leader("top_store_revenue", STORE_KPIS_SQL, "store_id", "synthetic_revenue"),
    _leader("top_supplier_stockout_rate", SUPPLIER_KPIS_SQL, "supplier_id", "stockout_rate"),
    _leader("best_month_revenue", MONTHLY_KPIS_SQL, "month", "synthetic_revenue",
            where="is_complete_month"),
    _leader("worst_month_revenue", MONTHLY_KPIS_SQL, "month", "synthetic_revenue", False,
            where="is_complete_month"),
    _leader("best_month_growth", MONTHLY_KPIS_SQL, "month", "mom_revenue_growth",
            where="is_complete_month"),
    _leader("worst_month_growth", MONTHLY_KPIS_SQL, "month", "mom_revenue_growth", False,
            where="is_complete_month"),
    f"""SELECT * FROM (WITH {SALES_CTES}
    SELECT 'period_first_sale' AS highlight, strftime(min(order_date), '%Y-%m-%d') AS member,
           NULL::DOUBLE AS value FROM sales)""",
    f"""SELECT * FROM (WITH {SALES_CTES}
    SELECT 'period_last_sale' AS highlight, strftime(max(order_date), '%Y-%m-%d') AS member,
           NULL::DOUBLE AS value FROM sales)""",
])
