"""Replayed order policies against a plain replay of each series; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from shelfwise.operators.order_policies import replay_order_policies

LEDGER = ("store_id string, product_id string, week_start date, opening_stock bigint, spoilage_units bigint, "
          "units_sold bigint, lost_sales_units bigint, reorder_point bigint")
LEAD_DAYS = {"slow": 23, "fast": 2, "instant": 0}


def plain_replay(weeks, delay, order_weeks):
    """`weeks` in order: opening stock, spoilage, sold, lost, reorder point."""
    opened, spoiled = sum(w[0] for w in weeks), sum(w[1] for w in weeks)
    lift = math.ceil(order_weeks * sum(w[2] + w[3] for w in weeks) / len(weeks))
    stock, coming, ends, orders, stockouts, lost_units, waste = weeks[0][0], {}, [], 0, 0, 0, 0
    for i, (_, _, sold, lost, point) in enumerate(weeks):
        stock += coming.pop(i, 0)
        gone = min(stock, stock * spoiled // opened) if opened else 0
        missing = max(0, sold + lost - (stock - gone))
        stock = max(0, stock - gone - sold - lost)
        waste, lost_units, stockouts = waste + gone, lost_units + missing, stockouts + (missing > 0)
        held = stock + sum(coming.values())
        if held <= point and point + lift > held:
            coming[i + delay] = point + lift - held
            orders += 1
        ends.append(stock)
    return orders, stockouts, lost_units, waste, sum(ends) / len(ends)


def test_equals_plain_replay(spark):
    rng, series = random.Random(8), {}
    for i in range(60):
        product = rng.choice([*LEAD_DAYS, "orphan"])
        n = rng.choice([1, 2, 9, 30])  # some series miss weeks, which do not count
        days = sorted(rng.sample(range(40), n))
        high = rng.choice([0, 1, 30])
        series[f"S{i}", product] = [(d, (rng.randrange(60) * (i % 7 > 0), rng.randrange(5), rng.randint(0, high), rng.randint(0, high) // 3, rng.randrange(25)))
                                    for d in days]
    rows = [(*key, dt.date(2022, 1, 3) + dt.timedelta(weeks=d), *w) for key, weeks in series.items() for d, w in weeks]
    rng.shuffle(rows)
    products = spark.createDataFrame([(p, p) for p in LEAD_DAYS], "product_id string, supplier_id string")
    suppliers = spark.createDataFrame(list(LEAD_DAYS.items()), "supplier_id string, avg_lead_time_days bigint")
    found = replay_order_policies(spark.createDataFrame(rows, LEDGER), products, suppliers).collect()
    assert len(found) == 3 * len(series)
    for r in found:
        delay = max(1, math.ceil(LEAD_DAYS.get(r.product_id, 0) / 7))
        assert tuple(r[3:]) == plain_replay([w for _, w in series[r.store_id, r.product_id]], delay, r.order_weeks)


def test_late_order_costs_sales(spark):
    weeks = [("A", "slow", dt.date(2022, 1, 3) + dt.timedelta(weeks=i), 10, 0, 10, 0, 5) for i in range(6)]
    products = spark.createDataFrame([("slow", "slow")], "product_id string, supplier_id string")
    suppliers = spark.createDataFrame([("slow", 14)], "supplier_id string, avg_lead_time_days bigint")
    row = replay_order_policies(spark.createDataFrame(weeks, LEDGER), products, suppliers, [2]).first()
    # 25 units are ordered in the first week and arrive in the third, so the second sells nothing.
    # They last until the fifth week, and the order made at 5 units in the fourth week comes in the sixth.
    assert (row.orders, row.stockout_weeks, row.lost_units, row.average_stock) == (2, 2, 15, (0 + 0 + 15 + 5 + 0 + 10) / 6)
    assert replay_order_policies(spark.createDataFrame([], LEDGER), products, suppliers).count() == 0
