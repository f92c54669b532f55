"""Reference SQL (DuckDB dialect) for the naive-forecast alerts and their summaries, used to test them."""

from shelfwise.operators import alerts as A
from shelfwise.operators.forecast_sql import PANEL_CTES

ALERT_CTES = f"""{PANEL_CTES},
last_dates AS (SELECT DISTINCT date FROM complete ORDER BY date DESC LIMIT 4),
recent AS (
    SELECT store_id, product_id, avg(units_sold::DOUBLE) AS average_weekly_demand
    FROM complete WHERE date IN (SELECT date FROM last_dates) GROUP BY ALL HAVING count(*) = 4
),
fc AS (
    SELECT date + 7 AS forecast_date, store_id, product_id, units_sold::DOUBLE AS forecast_demand
    FROM complete WHERE date = (SELECT max(date) FROM complete)
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY week_start DESC) AS rn
        FROM clean_inventory
    ) WHERE rn = 1
),
alerts AS (
    SELECT f.forecast_date, l.week_start AS inventory_week_start, f.store_id, s.store_name, s.region,
           f.product_id, p.product_name, p.category, p.supplier_id, u.supplier_name,
           u.avg_lead_time_days AS supplier_lead_time_days, l.closing_stock AS current_stock,
           f.forecast_demand, l.safety_stock, l.reorder_point, r.average_weekly_demand,
           l.closing_stock - f.forecast_demand AS projected_stock_after_forecast,
           CASE WHEN r.average_weekly_demand <> 0 THEN l.closing_stock / r.average_weekly_demand END
               AS weeks_of_supply,
           CASE
               WHEN l.closing_stock <= f.forecast_demand THEN 'STOCKOUT_RISK'
               WHEN l.closing_stock - f.forecast_demand < l.safety_stock
                    OR l.closing_stock <= l.reorder_point THEN 'LOW_STOCK'
               WHEN r.average_weekly_demand = 0 AND l.closing_stock > 0 THEN 'OVERSTOCK'
               WHEN r.average_weekly_demand > 0
                    AND l.closing_stock / r.average_weekly_demand >= {A.OVERSTOCK_WEEKS} THEN 'OVERSTOCK'
               ELSE 'NORMAL'
           END AS risk_status,
           CASE
               WHEN l.closing_stock <= f.forecast_demand AND l.closing_stock = 0 THEN '{A.REASON_ZERO_STOCK}'
               WHEN l.closing_stock <= f.forecast_demand THEN '{A.REASON_DEMAND_REACHES_STOCK}'
               WHEN l.closing_stock - f.forecast_demand < l.safety_stock AND l.closing_stock <= l.reorder_point
                   THEN '{A.REASON_BELOW_SAFETY}; {A.REASON_AT_REORDER}'
               WHEN l.closing_stock - f.forecast_demand < l.safety_stock THEN '{A.REASON_BELOW_SAFETY}'
               WHEN l.closing_stock <= l.reorder_point THEN '{A.REASON_AT_REORDER}'
               WHEN r.average_weekly_demand = 0 AND l.closing_stock > 0 THEN '{A.REASON_NO_DEMAND}'
               WHEN r.average_weekly_demand > 0
                    AND l.closing_stock / r.average_weekly_demand >= {A.OVERSTOCK_WEEKS}
                   THEN '{A.REASON_COVER.format(weeks=A.OVERSTOCK_WEEKS)}'
               ELSE '{A.REASON_NORMAL}'
           END AS risk_reason
    FROM fc f
    JOIN latest l USING (store_id, product_id)
    JOIN recent r USING (store_id, product_id)
    LEFT JOIN stores s ON s.store_id = l.store_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN suppliers u ON u.supplier_id = p.supplier_id
)"""

_A = f"WITH {ALERT_CTES}"

RECENT_AVERAGE_DEMAND_SQL = f"{_A} SELECT * FROM recent"

INVENTORY_ALERTS_SQL = f"{_A} SELECT * FROM alerts ORDER BY forecast_date, store_id, product_id"

ALERT_DISTRIBUTION_SQL = f"""{_A},
c AS (
    SELECT s.risk_status, (SELECT count(*) FROM alerts a WHERE a.risk_status = s.risk_status)::BIGINT AS alerts,
           (SELECT count(*) FROM alerts) AS n, s.pos
    FROM (VALUES ('STOCKOUT_RISK', 1), ('LOW_STOCK', 2), ('OVERSTOCK', 3), ('NORMAL', 4)) AS s(risk_status, pos)
),
p AS (SELECT *, round(alerts::DECIMAL(20,0) * 100 / nullif(n, 0)::DECIMAL(20,0), 2)::DOUBLE AS pct FROM c)
SELECT risk_status, alerts, pct, coalesce((SELECT max(pct) FROM p) >= 90, false) AS dominant_warning
FROM p ORDER BY pos"""

HIGH_RISK_ITEMS_SQL = f"""{_A}
SELECT store_id, store_name, product_id, product_name, current_stock, forecast_demand, safety_stock,
       reorder_point, risk_status
FROM alerts WHERE risk_status IN ('STOCKOUT_RISK', 'LOW_STOCK')
ORDER BY CASE WHEN risk_status = 'STOCKOUT_RISK' THEN 0 ELSE 1 END, store_id, product_id"""

TOP_FORECAST_VS_STOCK_SQL = f"""{_A}
SELECT a.product_id, p.product_name, sum(a.forecast_demand) AS forecast_demand,
       sum(a.current_stock)::BIGINT AS current_stock
FROM alerts a LEFT JOIN products p ON p.product_id = a.product_id
GROUP BY a.product_id, p.product_name ORDER BY forecast_demand DESC, a.product_id LIMIT 10"""

ALERT_MEASURES_SQL = f"""{_A}
SELECT a.region, a.category, sum(a.current_stock)::BIGINT AS current_inventory,
       sum(a.current_stock * p.unit_cost)::DECIMAL(18,2) AS inventory_value,
       max(a.inventory_week_start) AS snapshot_week, max(a.forecast_date) AS forecast_week,
       sum(a.forecast_demand) AS forecast_demand, count(*)::BIGINT AS alert_count,
       count(*) FILTER (WHERE risk_status = 'STOCKOUT_RISK')::BIGINT AS stockout_risk_count,
       count(*) FILTER (WHERE risk_status = 'LOW_STOCK')::BIGINT AS low_stock_count,
       count(*) FILTER (WHERE risk_status = 'OVERSTOCK')::BIGINT AS overstock_count,
       count(*) FILTER (WHERE risk_status = 'NORMAL')::BIGINT AS normal_count
FROM alerts a LEFT JOIN products p ON p.product_id = a.product_id
GROUP BY a.region, a.category ORDER BY a.region, a.category"""

CHECK_ALERTS_SQL = f"""WITH {ALERT_CTES}
SELECT 'snapshot_without_alert' AS rule, count(*) AS violations FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM alerts a WHERE a.store_id = l.store_id AND a.product_id = l.product_id)
UNION ALL SELECT 'alert_without_snapshot', count(*) FROM alerts a WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE a.store_id = l.store_id AND a.product_id = l.product_id)
UNION ALL SELECT 'snapshot_week_stale', count(*) FROM latest WHERE week_start <> (SELECT max(date) FROM panel)
UNION ALL SELECT 'forecast_week_wrong', count(*) FROM alerts WHERE forecast_date <> inventory_week_start + 7
UNION ALL SELECT 'key_repeated', count(*) - count(DISTINCT (forecast_date, store_id, product_id)) FROM alerts
UNION ALL SELECT 'value_missing', count(*) FROM (SELECT * EXCLUDE (weeks_of_supply) FROM alerts) a WHERE NOT (a IS NOT NULL)
UNION ALL SELECT 'value_invalid', count(*) FROM alerts
    WHERE least(current_stock, forecast_demand, safety_stock, reorder_point, average_weekly_demand) < 0
UNION ALL SELECT 'status_invalid', count(*) FROM alerts WHERE risk_status NOT IN ('STOCKOUT_RISK', 'LOW_STOCK', 'OVERSTOCK', 'NORMAL')
UNION ALL SELECT 'reason_blank', count(*) FROM alerts WHERE trim(risk_reason) = ''
UNION ALL SELECT 'cover_without_demand', count(*) FROM alerts WHERE weeks_of_supply IS NOT NULL AND average_weekly_demand = 0
UNION ALL SELECT 'single_status', CASE WHEN count(DISTINCT risk_status) = 1 THEN count(*) ELSE 0 END FROM alerts"""
