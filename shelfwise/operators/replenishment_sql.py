"""Reference SQL (DuckDB dialect) for supplier delivery and stock planning, used to test them.

Besides the five base tables the statements read ``purchase_orders`` and ``goods_receipts``.
"""

from shelfwise.operators.alerts_sql import ALERT_CTES
from shelfwise.operators.cleaning_sql import CLEAN_LEDGER_CTES

RECEIPT_CTES = """
booking AS (SELECT DISTINCT ON (receipt_id) * FROM goods_receipts),
delivered AS (
    SELECT o.*, (SELECT max(received_on) FROM booking b WHERE b.po_id = o.po_id AND b.units_received > 0) AS delivered_on
    FROM purchase_orders o
)"""

LATEST_CTE = """
newest AS (
    SELECT c.* FROM clean_inventory c
    WHERE week_start = (SELECT max(week_start) FROM clean_inventory d
                        WHERE d.store_id = c.store_id AND d.product_id = c.product_id)
)"""

SUPPLIER_DELIVERY_PERFORMANCE_SQL = f"""WITH {RECEIPT_CTES},
judged AS (
    SELECT *, promised_on <= (SELECT max(received_on) FROM goods_receipts) AS due,
           coalesce(delivered_on <= promised_on, false) AS on_time
    FROM delivered
)
SELECT s.supplier_id, any_value(s.supplier_name) AS supplier_name, count(j.po_id) AS orders,
       count(j.delivered_on) AS delivered_orders, count(*) FILTER (due) AS due_orders,
       avg(delivered_on - ordered_on) AS measured_lead_time_days,
       (count(*) FILTER (due AND on_time))::DOUBLE / nullif(count(*) FILTER (due), 0) AS measured_reliability
FROM suppliers s LEFT JOIN judged j USING (supplier_id) GROUP BY s.supplier_id"""

RECOVER_MISSING_RECEIPTS_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {RECEIPT_CTES},
weekly AS (
    SELECT c.store_id, c.product_id, c.week_start, any_value(c.units_received_raw) AS raw, sum(b.units_received)::BIGINT AS booked
    FROM clean_inventory c LEFT JOIN booking b ON b.store_id = c.store_id AND b.product_id = c.product_id
         AND b.received_on BETWEEN c.week_start AND c.week_start + 6
    GROUP BY ALL
)
SELECT store_id, product_id, week_start, raw AS units_received_raw, booked AS booked_units,
       coalesce(raw, booked) AS units_received_clean,
       CASE WHEN raw IS NULL THEN CASE WHEN booked IS NULL THEN 'unknown' ELSE 'recovered' END
            WHEN raw = coalesce(booked, 0) THEN 'agrees' ELSE 'differs' END AS receipt_status
FROM weekly"""

REPLENISHMENT_PLAN_SQL = f"""WITH {ALERT_CTES}, {RECEIPT_CTES},
open_orders AS (
    SELECT store_id, product_id, sum(greatest(0, units_ordered - coalesce(
        (SELECT sum(units_received) FROM booking b WHERE b.po_id = o.po_id), 0)))::BIGINT AS units
    FROM purchase_orders o WHERE promised_on > (SELECT max(received_on) FROM goods_receipts) GROUP BY ALL
),
need AS (
    SELECT r.store_id, r.product_id, p.supplier_id, l.closing_stock AS current_stock, coalesce(o.units, 0) AS on_order_units,
           r.average_weekly_demand, u.avg_lead_time_days AS lead_time_days, l.safety_stock,
           r.average_weekly_demand * u.avg_lead_time_days / 7 + l.safety_stock AS reorder_point,
           (r.average_weekly_demand * 4)::BIGINT * (u.avg_lead_time_days + 7)
               + 28 * (l.safety_stock - l.closing_stock - coalesce(o.units, 0)) AS parts, p.unit_cost
    FROM recent r JOIN latest l USING (store_id, product_id) JOIN products p ON p.product_id = r.product_id
    JOIN suppliers u ON u.supplier_id = p.supplier_id
    LEFT JOIN open_orders o ON o.store_id = r.store_id AND o.product_id = r.product_id
),
sized AS (SELECT *, CASE WHEN parts <= 0 THEN 0 ELSE (parts + 27) // 28 END AS order_units FROM need)
SELECT store_id, product_id, supplier_id, current_stock, on_order_units, average_weekly_demand, lead_time_days, safety_stock,
       reorder_point, order_units, order_units * unit_cost AS order_cost
FROM sized"""

OPTIMIZE_SAFETY_STOCK_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {RECEIPT_CTES}, {LATEST_CTE},
demand AS (
    SELECT store_id, product_id, avg(units_sold + lost_sales_units) AS mean, var_samp(units_sold + lost_sales_units) AS variance
    FROM clean_inventory GROUP BY ALL
),
lead AS (
    SELECT supplier_id, avg(delivered_on - ordered_on) / 7 AS mean, var_samp(delivered_on - ordered_on) / 49 AS variance
    FROM delivered GROUP BY supplier_id
),
proposal AS (
    SELECT d.store_id, d.product_id, p.supplier_id, n.safety_stock AS current_safety_stock,
           CASE WHEN l.mean >= 0 THEN 1.645 * sqrt(l.mean * d.variance + d.mean ** 2 * l.variance) END AS proposed_safety_stock
    FROM demand d JOIN newest n USING (store_id, product_id) LEFT JOIN products p ON p.product_id = d.product_id
    LEFT JOIN lead l ON l.supplier_id = p.supplier_id
)
SELECT *, proposed_safety_stock - current_safety_stock AS change FROM proposal"""

STOCK_AGEING_SQL = f"""WITH {CLEAN_LEDGER_CTES}, {RECEIPT_CTES}, {LATEST_CTE},
layer AS (
    SELECT n.store_id, n.product_id, b.received_on, n.week_start + 6 AS as_of, sum(b.units_received) AS units,
           any_value(n.closing_stock) AS closing_stock
    FROM newest n JOIN booking b ON b.store_id = n.store_id AND b.product_id = n.product_id
         AND b.received_on <= n.week_start + 6 AND b.units_received > 0
    GROUP BY ALL
),
taken AS (
    SELECT a.*, least(a.units, a.closing_stock - coalesce((
        SELECT sum(units) FROM layer b WHERE b.store_id = a.store_id AND b.product_id = a.product_id
        AND b.received_on > a.received_on), 0)) AS units_left
    FROM layer a
),
parts AS (
    SELECT store_id, product_id, received_on, (as_of - received_on)::INT AS age_days, units_left FROM taken WHERE units_left > 0
    UNION ALL
    SELECT store_id, product_id, NULL, NULL, closing_stock - coalesce((
        SELECT sum(units) FROM layer b WHERE b.store_id = n.store_id AND b.product_id = n.product_id), 0) AS units_left
    FROM newest n WHERE units_left > 0
)
SELECT t.store_id, t.product_id, received_on, age_days, units_left::BIGINT AS units_left, units_left * unit_cost AS stock_value
FROM parts t LEFT JOIN products p ON p.product_id = t.product_id"""

PLAN_STORE_TRANSFERS_SQL = f"""WITH {ALERT_CTES},
side AS (
    SELECT product_id, store_id,
           CASE WHEN risk_status = 'OVERSTOCK' THEN greatest(0, floor(current_stock - 8 * average_weekly_demand)) ELSE 0 END::BIGINT AS surplus,
           greatest(0, ceil(forecast_demand + safety_stock - current_stock))::BIGINT AS shortage
    FROM alerts
),
giver AS (
    SELECT product_id, store_id, surplus, sum(surplus) OVER (PARTITION BY product_id ORDER BY surplus DESC, store_id) AS upto
    FROM side WHERE surplus > 0
),
taker AS (
    SELECT product_id, store_id, shortage, sum(shortage) OVER (PARTITION BY product_id ORDER BY shortage DESC, store_id) AS upto
    FROM side WHERE shortage > 0
)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       (least(g.upto, t.upto) - greatest(g.upto - surplus, t.upto - shortage))::BIGINT AS units
FROM giver g JOIN taker t ON t.product_id = g.product_id AND least(g.upto, t.upto) > greatest(g.upto - surplus, t.upto - shortage)"""
