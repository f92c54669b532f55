"""Deliveries and stock planning on small tables; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from shelfwise import schemas
from shelfwise.operators import lead_time_forecast, replenishment

MONDAY = dt.date(2023, 5, 1)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def orders_table(spark, rows):
    """(po, supplier, ordered, promised, units), all for store A and product X."""
    return spark.createDataFrame([(po, s, "A", "X", day(a), day(b), n) for po, s, a, b, n in rows], schemas.PURCHASE_ORDERS)


def receipts_table(spark, rows):
    """(receipt, po, day, units), all for store A and product X."""
    return spark.createDataFrame([(r, po, "A", "X", day(d), n) for r, po, d, n in rows], schemas.GOODS_RECEIPTS)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_late_open_and_missing_deliveries(spark):
    orders = orders_table(spark, [
        (1, "early", 0, 7, 10), (2, "early", 0, 7, 10),  # the second comes in two parts, the last one late
        (3, "lost", 0, 10, 5),  # due, never delivered
        (4, "open", 0, 90, 5),  # not due yet
        (5, "void", 0, 3, 5),  # its only booking has no units
    ])
    receipts = receipts_table(spark, [(1, 1, 5, 10), (2, 2, 6, 4), (3, 2, 9, 6), (3, 2, 9, 6), (4, 5, 2, 0), (5, None, 20, 8), (6, 77, 21, 8)])
    suppliers = spark.createDataFrame([(s, s.title(), "", 1, 1.0) for s in ("early", "lost", "open", "void", "none")], schemas.SUPPLIERS)
    got = by_key(replenishment.supplier_delivery_performance(orders, receipts, suppliers), "supplier_id")
    columns = ("orders", "delivered_orders", "due_orders", "measured_lead_time_days", "measured_reliability")
    assert {k[0]: tuple(r[c] for c in columns) for k, r in got.items()} == {
        "early": (2, 2, 2, 7.0, 0.5), "lost": (1, 0, 1, None, 0.0), "open": (1, 0, 0, None, None),
        "void": (1, 0, 1, None, 0.0), "none": (0, 0, 0, None, None)}


def test_receipt_statuses(spark):
    weeks = [(0, None), (7, None), (14, 12), (21, 0), (28, 9)]
    clean = spark.createDataFrame([("A", "X", day(d), u) for d, u in weeks],
                                  "store_id string, product_id string, week_start date, units_received_raw bigint")
    receipts = receipts_table(spark, [(1, None, 0, 3), (2, 5, 6, 4), (2, 5, 6, 4), (3, 5, 14, 12), (4, 5, 30, 8), (5, 5, 35, 1)])
    got = by_key(replenishment.recover_missing_receipts(clean, receipts), "week_start")
    assert [(r["booked_units"], r["units_received_clean"], r["receipt_status"]) for _, r in sorted(got.items())] == [
        (7, 7, "recovered"), (None, None, "unknown"), (12, 12, "agrees"), (None, 0, "agrees"), (8, 9, "differs")]


def plan(spark, average, stock, orders=(), receipts=((0, None, 50, 1),), lead=10):
    recent = spark.createDataFrame([("A", "X", average)], "store_id string, product_id string, average_weekly_demand double")
    snapshot = spark.createDataFrame([("A", "X", stock, 3)], "store_id string, product_id string, closing_stock bigint, safety_stock bigint")
    products = spark.createDataFrame([("X", "S", 2.5)], "product_id string, supplier_id string, unit_cost double")
    suppliers = spark.createDataFrame([("S", lead)], "supplier_id string, avg_lead_time_days bigint")
    return replenishment.replenishment_plan(recent, snapshot, products.withColumn("unit_cost", products.unit_cost.cast("decimal(18,2)")),
                                            suppliers, orders_table(spark, orders), receipts_table(spark, receipts)).first()


def test_orders_are_netted_against_partial_and_repeated_receipts(spark):
    orders = [(1, "S", 40, 60, 10), (2, "S", 40, 60, 10), (3, "S", 40, 60, 10), (4, "S", 40, 50, 99)]  # the last one is past
    receipts = [(1, 1, 50, 4), (1, 1, 50, 4), (2, 2, 49, 25)]  # one in part and sent twice, one over-delivered
    row = plan(spark, 20.0, 5, orders, receipts)
    assert row.on_order_units == 6 + 0 + 10
    assert row.order_units == math.ceil(20 * 10 / 7 + 3 + 20 - 5 - 16) and float(row.order_cost) == 2.5 * row.order_units


def test_order_units_round_up_exactly(spark):
    assert plan(spark, 7.0, 0, lead=14).order_units == 14 + 7 + 3  # whole: not rounded up further
    assert plan(spark, 0.25, 0, lead=7).order_units == 1 + 3
    assert plan(spark, 0.25, 400, lead=7).order_units == 0


def test_safety_stock_equals_a_plain_calculation(spark):
    demand = {"A": [4, 9, 2, 7], "B": [5], "C": [3, 3]}
    lead = {"S": [7, 14, 9], "T": [8]}
    of = {"A": "S", "B": "S", "C": "T"}
    clean = spark.createDataFrame([("A", p, u - 1, 1) for p, weeks in demand.items() for u in weeks],
                                  "store_id string, product_id string, units_sold bigint, lost_sales_units bigint")
    snapshot = spark.createDataFrame([("A", p, 5) for p in demand], "store_id string, product_id string, safety_stock bigint")
    products = spark.createDataFrame(list(of.items()), "product_id string, supplier_id string")
    flat = [(10 * i + k, s, d) for i, (s, days) in enumerate(lead.items()) for k, d in enumerate(days)]
    orders = orders_table(spark, [(po, s, 0, 7, 1) for po, s, _ in flat] + [(99, "T", 0, 7, 1)])
    receipts = receipts_table(spark, [(po, po, d, 1) for po, _, d in flat])
    got = by_key(replenishment.optimize_safety_stock(clean, snapshot, products, orders, receipts), "product_id")
    weeks = [d / 7 for d in lead["S"]]
    expected = 1.645 * math.sqrt(statistics.mean(weeks) * statistics.variance(demand["A"])
                                 + statistics.mean(demand["A"]) ** 2 * statistics.variance(weeks))
    assert math.isclose(got["A",]["proposed_safety_stock"], expected) and math.isclose(got["A",]["change"], expected - 5)
    assert got["B",]["proposed_safety_stock"] is None and got["C",]["proposed_safety_stock"] is None


def lead_time_forecasts(spark, change=0):
    start = dt.date(2022, 1, 3)
    rows = [(start + dt.timedelta(weeks=w), "A", p, (w * 7 + k * 5) % 11 + k + (change if w >= 17 else 0))
            for k, p in enumerate("XYZ") for w in range(20)]
    panel = spark.createDataFrame(rows, "date date, store_id string, product_id string, units_sold bigint").repartition(3)
    products = spark.createDataFrame([("X", "S"), ("Y", "S"), ("Z", "T")], "product_id string, supplier_id string")
    suppliers = spark.createDataFrame([("S", 15), ("T", 0)], "supplier_id string, avg_lead_time_days bigint")
    return by_key(lead_time_forecast.forecast_lead_time_demand(panel, products, suppliers), "product_id")


def test_lead_time_forecast_ignores_the_holdout_weeks(spark):
    plain, changed = lead_time_forecasts(spark), lead_time_forecasts(spark, change=50)
    assert [plain[p,]["horizon_weeks"] for p in "XYZ"] == [3, 3, 1]
    units = [(w * 7) % 11 for w in range(20)]
    assert plain["X",]["holdout_demand"] == sum(units[17:]) and changed["X",]["holdout_demand"] == sum(units[17:]) + 150
    assert math.isclose(plain["X",]["holdout_forecast"], 3 * statistics.mean(units[9:17]))
    for p in "XY":
        for c in ("holdout_forecast", "holdout_lower", "holdout_upper"):
            assert plain[p,][c] == changed[p,][c]
        assert 0 <= plain[p,]["lower_demand"] <= plain[p,]["forecast_demand"] <= plain[p,]["upper_demand"]
