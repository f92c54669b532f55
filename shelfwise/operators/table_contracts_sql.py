"""Reference SQL (DuckDB dialect) for the table contracts of the base tables, used to test them."""

_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _values(table: str, columns: str, case: str) -> str:
    """One row for each value of the listed columns, with the first rule that it breaks."""
    return f"""SELECT '{table}' AS table_name, c AS column_name, {case} AS rule
    FROM (UNPIVOT (SELECT {', '.join(f"coalesce({c.strip()}::VARCHAR, '~null') AS {c.strip()}" for c in columns.split(','))} FROM {table})
          ON * INTO NAME c VALUE v)"""


def _number(low: str, last: str) -> str:
    return f"""CASE WHEN v = '~null' THEN CASE WHEN c <> 'units_received' THEN 'missing' END
        WHEN NOT regexp_full_match(v, '{_NUMBER}') THEN 'not_number' WHEN {low} {last} END"""


_TEXT = "CASE WHEN v = '~null' THEN 'missing' END"
_WHOLE = "WHEN trim(v)::DOUBLE % 1 <> 0 THEN 'fractional'"
_CENTS = "WHEN trim(v)::DECIMAL(38,9) <> round(trim(v)::DECIMAL(38,9), 2) THEN 'not_cents'"
_LOW, _NOT_POSITIVE = "trim(v)::DOUBLE < 0 THEN 'negative'", "trim(v)::DOUBLE <= 0 THEN 'not_positive'"
_DATE = """CASE WHEN v <> '~null' AND (NOT regexp_full_match(v, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        OR try_strptime(v, '%Y-%m-%d') IS NULL) THEN 'not_date' END"""


def _keys(table: str, *key: str) -> str:
    blank = " OR ".join(f"coalesce(trim({k}::VARCHAR), '') = ''" for k in key)
    return f"""SELECT '{table}', '{",".join(key)}', 'blank_key', count(*) FROM {table} WHERE {blank}
    UNION ALL SELECT '{table}', '{",".join(key)}', 'repeated_key', (SELECT count(*) FROM {table})
        - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {table}))"""


CHECK_TABLE_CONTRACT_SQL = "WITH broken AS (" + "\nUNION ALL ".join([
    _values("stores", "store_name, region, store_type", _TEXT),
    _values("suppliers", "supplier_name, category", _TEXT),
    _values("suppliers", "avg_lead_time_days", _number(_LOW, _WHOLE)),
    _values("suppliers", "reliability_score", _number(_LOW, "")),
    _values("products", "product_name, category, supplier_id", _TEXT),
    _values("products", "unit_cost", _number(_LOW, _CENTS)),
    _values("products", "unit_price", _number(_NOT_POSITIVE, _CENTS)),
    _values("inventory_ledger", "category, supplier_id", _TEXT),
    _values("inventory_ledger", "week_start", _DATE),
    _values("inventory_ledger", "opening_stock, units_received, spoilage_units, units_sold, closing_stock, stockout_flag, "
            "lost_sales_units, reorder_point, safety_stock", _number(_LOW, _WHOLE)),
    _values("order_lines", "store_id, product_id, order_date, week_start, ingested_at", _TEXT),
    _values("order_lines", "quantity", _number(_NOT_POSITIVE, _WHOLE)),
    _values("order_lines", "synthetic_flag", _number(_LOW, _WHOLE)),
    _values("order_lines", "catalog_unit_price, transaction_unit_price, revenue", _number(_NOT_POSITIVE, _CENTS)),
]) + """), counted AS (
SELECT table_name, column_name, rule, count(*) AS violations FROM broken WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL """ + "\nUNION ALL ".join([
    _keys("stores", "store_id"), _keys("suppliers", "supplier_id"), _keys("products", "product_id"),
    _keys("inventory_ledger", "store_id", "product_id", "week_start"), _keys("order_lines", "order_id"),
]) + "\n) SELECT * FROM counted WHERE violations > 0"
