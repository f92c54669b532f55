"""Reference SQL (DuckDB dialect) for the lenient-ledger queries, used to test them."""

from shelfwise.operators.cleaning_sql import LENIENT_LEDGER_CTES

_L = f"WITH {LENIENT_LEDGER_CTES}"


def _pct(num: str, den: str) -> str:
    """100 x num / den rounded half away from zero to 2 decimals, exactly."""
    return f"round(({num})::DECIMAL(20,0) * 100 / nullif({den}, 0)::DECIMAL(20,0), 2)::DOUBLE"


FILL_AND_STOCKOUT_RATE_SQL = f"""{_L}
SELECT {_pct('count(stockout_flag) - sum(stockout_flag)', 'count(stockout_flag)')} AS fill_rate_pct,
       {_pct('sum(stockout_flag)', 'count(stockout_flag)')} AS stockout_rate_pct
FROM lenient"""

STOCKOUT_BY_CATEGORY_SQL = f"""{_L}
SELECT category, count(*)::BIGINT AS total_weeks, sum(stockout_flag)::BIGINT AS stockout_weeks,
       {_pct('sum(stockout_flag)', 'count(stockout_flag)')} AS stockout_rate_pct
FROM lenient GROUP BY category ORDER BY stockout_rate_pct DESC NULLS LAST, category NULLS FIRST"""

STOCKOUT_BY_REGION_SQL = f"""{_L}
SELECT s.region, {_pct('sum(l.stockout_flag)', 'count(l.stockout_flag)')} AS stockout_rate_pct
FROM lenient l JOIN stores s ON s.store_id = l.store_id
GROUP BY s.region ORDER BY stockout_rate_pct DESC NULLS LAST, s.region"""

TOP_LOST_SALES_PRODUCTS_SQL = f"""{_L}
SELECT p.product_name, l.category, sum(l.lost_sales_units)::BIGINT AS total_lost_units,
       sum(l.lost_sales_units * p.unit_price)::DECIMAL(18,2) AS total_lost_sales_value
FROM lenient l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_name, l.category
ORDER BY total_lost_sales_value DESC NULLS LAST, p.product_name NULLS FIRST, l.category NULLS FIRST
LIMIT 10"""

SUPPLIER_SCORECARD_SQL = f"""{_L}
SELECT u.supplier_id, u.supplier_name, u.avg_lead_time_days, u.reliability_score,
       {_pct('sum(l.stockout_flag)', 'count(l.stockout_flag)')} AS stockout_rate_pct
FROM lenient l JOIN suppliers u ON u.supplier_id = l.supplier_id
GROUP BY u.supplier_id, u.supplier_name, u.avg_lead_time_days, u.reliability_score
ORDER BY stockout_rate_pct DESC NULLS LAST, u.supplier_id"""

SAFETY_STOCK_EARLY_WARNING_SQL = f"""{_L}
SELECT store_id, product_id, week_start, closing_stock, safety_stock FROM lenient
WHERE closing_stock < safety_stock AND stockout_flag = 0
ORDER BY week_start DESC NULLS LAST, store_id NULLS FIRST, product_id NULLS FIRST LIMIT 20"""

SPOILAGE_BY_CATEGORY_SQL = f"""{_L}
SELECT l.category, sum(l.spoilage_units)::BIGINT AS total_spoiled_units,
       sum(l.spoilage_units * p.unit_cost)::DECIMAL(18,2) AS total_spoilage_cost
FROM lenient l JOIN products p ON p.product_id = l.product_id
GROUP BY l.category ORDER BY total_spoilage_cost DESC NULLS LAST, l.category NULLS FIRST"""

MONTHLY_STOCKOUT_TREND_SQL = f"""{_L}
SELECT strftime(week_start, '%Y-%m') AS month,
       {_pct('sum(stockout_flag)', 'count(stockout_flag)')} AS stockout_rate_pct
FROM lenient GROUP BY 1 ORDER BY 1 NULLS FIRST"""

STORE_TYPE_PERFORMANCE_SQL = f"""{_L}
SELECT s.store_type,
       {_pct('count(l.stockout_flag) - sum(l.stockout_flag)', 'count(l.stockout_flag)')} AS fill_rate_pct,
       round(sum(l.closing_stock * p.unit_cost) / nullif(count(l.closing_stock * p.unit_cost), 0)::DECIMAL(20,0), 2)::DOUBLE
           AS avg_inventory_value
FROM lenient l JOIN stores s ON s.store_id = l.store_id JOIN products p ON p.product_id = l.product_id
GROUP BY s.store_type ORDER BY fill_rate_pct DESC NULLS LAST, s.store_type"""

TOP_REORDER_FREQUENCY_SQL = f"""{_L}
SELECT p.product_name, l.category, count(*)::BIGINT AS weeks_below_reorder_point
FROM lenient l JOIN products p ON p.product_id = l.product_id
WHERE l.closing_stock < l.reorder_point
GROUP BY p.product_name, l.category
ORDER BY weeks_below_reorder_point DESC, p.product_name NULLS FIRST, l.category NULLS FIRST LIMIT 10"""
