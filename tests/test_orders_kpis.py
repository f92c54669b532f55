"""Order disaggregation, month completeness, no fan-out between facts, ranks and diffs."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.columns import pct_rounded
from shelfwise.operators import cleaning, kpis, orders, quality
from tests.helpers import SPRING, D, chain, order_line, simulated_ledger


def test_disaggregation_conserves_units_and_repeats(spark):
    t = chain(spark, simulated_ledger(weeks=6, seed=4))
    clean = cleaning.clean_inventory(t)
    lines, again = (orders.disaggregate_weekly_sales(clean, t.products, seed=42) for _ in range(2))
    got = lines.collect()
    assert sorted(got) == sorted(again.collect()) and len({r.order_id for r in got}) == len(got)
    sold = collections.Counter()
    for r in got:
        sold[r.store_id, r.product_id, r.week_start] += r.quantity
        assert 1 <= r.quantity <= 10 and 0 <= (r.order_date - r.week_start).days < 7
        assert r.revenue == r.transaction_unit_price * r.quantity
        assert round(r.catalog_unit_price * D("0.95"), 2) <= r.transaction_unit_price <= r.catalog_unit_price
    assert sold == {(r.store_id, r.product_id, r.week_start): r.units_sold for r in clean.collect() if r.units_sold}


def sales_table(spark, lines):
    return spark.createDataFrame(lines, schemas.ORDER_LINES).select(*schemas.SALES_COLUMNS)


def test_growth_needs_two_whole_months_in_a_row(spark):
    # The ledger runs from 1 March to 1 August: July is its last whole month, and nothing sold in May.
    units = {2: 3, 3: 4, 4: 10, 6: 5, 7: 2, 8: 9}
    sales = sales_table(spark, [order_line(m, dt.date(2021, m, 20 - m), n) for m, n in units.items()])
    clean = cleaning.clean_inventory(chain(spark, simulated_ledger(weeks=22)))
    got = {int(r.month[-2:]): (r.is_complete_month, r.mom_units_growth) for r in kpis.monthly_kpis(sales, clean).collect()}
    assert got == {2: (False, None), 3: (True, None), 4: (True, 1.5), 6: (True, None), 7: (True, -0.6), 8: (False, None)}


def test_product_kpis_equal_a_plain_calculation(spark):
    ledger, rng = simulated_ledger(weeks=5, seed=9), random.Random(9)
    lines = [order_line(i, SPRING + dt.timedelta(days=rng.randrange(35)), rng.randrange(1, 9), rng.choice(["HILL", "MILLS"]),
                        rng.choice(["RYE", "PEAR"])) for i in range(60)]
    t = chain(spark, ledger)
    fact = kpis.inventory_fact(cleaning.clean_inventory(t), t.stores, t.products)
    sales = kpis.sales_enriched(sales_table(spark, lines), t.stores, t.products)
    got = {r.product_id: r for r in kpis.product_kpis(sales, fact, t.products).collect()}
    assert set(got) == {"KALE", "PEAR", "RYE"}
    for product, r in got.items():
        own, rows = [x for x in lines if x[4] == product], [x for x in ledger if x["product_id"] == product]
        assert (r.synthetic_revenue or 0, r.synthetic_orders or 0) == (sum(x[8] for x in own), len(own))
        total = lambda column, rows=rows: sum(int(x[column]) for x in rows)
        assert math.isclose(r.stockout_rate, total("stockout_flag") / len(rows))
        # Turnover: cost of the units sold over the mean weekly stock at cost, so the unit cost cancels out.
        assert math.isclose(r.approx_inventory_turnover, total("units_sold") / (total("closing_stock") / 5))


def test_dataset_diff_reports_copies(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "a int, b string")
    got = {(r.side, r.copies, r.row_json) for r in quality.dataset_diff(a, b).collect()}
    assert got == {("stored_only", 1, '{"a":1,"b":"x"}'), ("recomputed_only", 1, '{"a":3,"b":"y"}')}
    assert quality.dataset_diff(a, a).count() == 0


def test_sales_rules_name_each_broken_line(spark):
    day = dt.date(2021, 3, 10)
    good = order_line(1, day, 4, price=D("2.90"))
    cent_off = (*order_line(2, day, 4)[:8], D("12.01"), 1, None)
    next_week = (order_line(3, day, 1)[0], day + dt.timedelta(days=7), *order_line(3, day, 1)[2:])
    lines = spark.createDataFrame([good, good, good, cent_off, next_week], schemas.ORDER_LINES)
    t = chain(spark, simulated_ledger(weeks=3))
    got = {r.order_id[-1]: r.reason for r in orders.screen_order_lines(t, lines).collect()}
    assert got == {"1": None, "2": "revenue_mismatch", "3": "date_outside_week"}
    assert orders.load_order_lines(t, lines).count() == 1


def test_disaggregation_conserves_every_ledger_week(spark, sf001):
    from shelfwise.plans import queries as Q

    lines = Q.disaggregate_weekly_sales(spark, sf001)
    clean = Q.clean_inventory(spark, sf001)
    rec = orders.reconcile_sales_to_inventory(clean, lines).first()
    assert rec.unmatched_keys == 0 and rec.orphan_keys == 0
    assert rec.inventory_units == rec.order_units
    assert lines.select("order_id").distinct().count() == lines.count()


def test_price_on_the_lower_bound_is_valid(spark):
    cat, txn = D("3.20"), D("3.03")  # 3.20 * 0.95 - 0.01
    line = ("ORD00000000007", dt.date(2025, 1, 7), dt.date(2025, 1, 6), "S1", "P1", 1, cat, txn, txn, 1, None)
    df = spark.createDataFrame([line], schemas.ORDER_LINES).withColumn("_unit_price", F.lit(cat))
    assert not df.select(orders.sales_rule_columns(df)["price_out_of_range"]).first()[0]


def test_percent_is_rounded_once(spark):
    rows = spark.createDataFrame([(1, 20001), (1, 8), (-1, 16), (1, 0), (2, 3)], "n long, d long")
    assert [r[0] for r in rows.select(pct_rounded(F.col("n"), F.col("d"))).collect()] == [0.0, 12.5, -6.25, None, 66.67]
