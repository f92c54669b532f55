"""Ledger cleaning: a simulated ledger passes whole, and faults put into it are found one by one."""

from __future__ import annotations

import random

import pytest

from shelfwise.operators import cleaning, quality
from tests.helpers import chain, simulated_ledger

SPELLINGS = [str.upper, str.lower, str.title, "  {}".format, "{}\t".format, " {} ".format]

#: Column, value as exported, and the reason for which the row is rejected.
FAULTS = [
    ("week_start", "2021-02-30", "invalid_date"), ("week_start", "spring", "invalid_date"), ("week_start", None, "invalid_date"),
    ("week_start", "2021-03-07", "not_monday"),
    ("category", "Bread & Fruit", "unknown_category"),
    ("closing_stock", "12 pcs", "invalid_count"), ("spoilage_units", "0.5", "invalid_count"), ("reorder_point", "-20", "invalid_count"),
    ("safety_stock", None, "invalid_count"), ("lost_sales_units", "1" * 25, "invalid_count"), ("units_received", "?", "invalid_count"),
    ("stockout_flag", "3", "invalid_flag"),
    ("store_id", "KIOSK", "unknown_store"), ("product_id", "TEA", "unknown_product"), ("supplier_id", "oven", "unknown_supplier"),
]


@pytest.fixture(scope="module")
def ledger():
    return simulated_ledger(weeks=8)


def test_spellings_and_unpadded_dates_are_tidied(spark, ledger):
    rng = random.Random(2)
    rows = [r | {"category": rng.choice(SPELLINGS)(r["category"]), "week_start": r["week_start"].replace("-0", "-")} for r in ledger]
    clean = cleaning.clean_inventory(chain(spark, rows)).collect()
    number = lambda r: (r["store_id"], r["product_id"], str(r["week_start"]), r["category"], int(r["opening_stock"]), int(r["closing_stock"]))
    assert sorted(map(number, ledger)) == sorted(number(r.asDict()) for r in clean)


def test_every_fault_is_named_and_nothing_else_is_rejected(spark, ledger):
    at = random.Random(3).sample(range(len(ledger)), len(FAULTS))
    rows = [dict(r) for r in ledger]
    for i, (column, value, _) in zip(at, FAULTS, strict=True):
        rows[i][column] = value
    found = cleaning.quarantined_ledger_rows(chain(spark, rows)).collect()
    key = lambda r: tuple(r[c] for c in ("store_id", "product_id", "week_start", "opening_stock"))
    assert {key(r.asDict()): r.reason for r in found} == {key(rows[i]): f[2] for i, f in zip(at, FAULTS, strict=True)}
    assert cleaning.clean_inventory(chain(spark, rows)).count() == len(rows) - len(FAULTS)


def test_summary_counts_copies_restatements_and_gaps(spark, ledger):
    rows = [r | {"units_received": None} if i % 9 == 4 else r for i, r in enumerate(ledger)]
    copies = rows[:7] + rows[2:5]
    restated = [r | {"safety_stock": "11"} for r in rows[20:22]]
    t = chain(spark, rows + copies + restated)
    got = {r.metric: r.value for r in cleaning.cleaning_summary(t).collect()}
    gaps = [i for i in range(len(rows)) if i % 9 == 4]
    assert got == {
        "raw_rows": len(rows) + 12, "raw_duplicate_rows": 10,
        "raw_units_received_missing": len(gaps) + sum(r["units_received"] is None for r in copies + restated),
        "clean_rows": len(rows) - 2, "clean_duplicate_rows": 0,
        "clean_units_received_missing": len(set(gaps) - {20, 21}), "raw_category_count": 2, "canonical_category_count": 2,
        "quarantined_rows": 4}


def test_audits_of_a_consistent_ledger(spark, ledger):
    rows = [r | {"units_received": None} if r["week_start"] == "2021-03-15" else r for r in ledger if r["week_start"] != "2021-04-05"]
    clean = cleaning.clean_inventory(chain(spark, rows))
    series = len(ledger) // 8
    balance = {r.check: r.rows for r in quality.audit_stock_balance(clean).collect()}
    assert balance == {"rule_a_known_rows": 6 * series, "rule_a_known_match": 0, "rule_b_match": 7 * series}
    moves = {r.check: r.rows for r in quality.audit_week_transitions(clean).collect()}
    assert moves["transition_rows"] == 6 * series and moves["transition_seven_day_gaps"] == 5 * series
    assert moves["transition_missing_receipts"] == moves["transition_missing_positive_difference"] == series
    assert 4 * series <= moves["transition_known_match"] < 5 * series  # after the gap only by chance


def test_lenient_ledger_keeps_what_it_cannot_parse(spark, ledger):
    rows = [r | {"units_sold": "n/a", "units_received": None, "category": "new range "} for r in ledger[:5]] + ledger[5:]
    lenient = cleaning.clean_inventory_lenient(chain(spark, rows + rows[:3]).ledger).collect()
    assert len(lenient) == len(ledger)
    odd = [r for r in lenient if r.category == "New Range"]
    assert [(r.units_sold, r.units_received) for r in odd] == [(None, 0)] * 5
