"""Tables as delivered: declared rules and text exports, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from shelfwise.functions.checks import CheckFailed
from shelfwise.operators.table_contracts import Rule, TableContract, check_table_contract

VISITS = TableContract(("shop", "day"), (
    Rule("shop"), Rule("day", "date"), Rule("visitors", "whole"), Rule("spend", "money", positive=True),
    Rule("note", optional=True), Rule("weather")))


def broken(df, **more):
    return {(r.column_name, r.rule): r.violations for r in check_table_contract({"visits": df}, {"visits": VISITS}, **more).collect()}


def test_only_the_first_broken_rule_of_a_value_counts(spark):
    rows = [
        ("a", "2020-5-1", "12", "3.10", None), ("a", "2020-05-01", " 12.0 ", "1e2", None),  # other text, so another key
        ("a", "2020-5-1", "-1.5", "0", ""),  # negative before fractional; a key twice
        (" ", "2020-02-30", "1.5", "0.125", "x"), (None, "", "NaN", "-0.001", None),
        ("b", None, None, None, None), ("b", None, "many", "9" * 400, "x"),
    ]
    found = broken(spark.createDataFrame(rows, "shop string, day string, visitors string, spend string, note string"))
    assert found == {
        ("shop,day", "blank_key"): 4, ("shop,day", "repeated_key"): 2, ("day", "not_date"): 2, ("weather", "missing_column"): 1,
        ("visitors", "missing"): 1, ("visitors", "negative"): 1, ("visitors", "fractional"): 1, ("visitors", "not_number"): 2,
        ("spend", "missing"): 1, ("spend", "not_positive"): 2, ("spend", "not_cents"): 1, ("spend", "not_number"): 1}


def test_typed_and_empty_tables(spark):
    schema = "shop int, day date, visitors double, spend decimal(9,3), note string, weather string"
    rows = [(1, dt.date(2020, 5, 1), 2.0, Decimal("1.100"), None, "dry"), (2, dt.date(2020, 5, 1), float("inf"), Decimal("1.001"), None, "dry")]
    assert broken(spark.createDataFrame(rows[:1], schema), strict=True) == {}
    assert broken(spark.createDataFrame(rows, schema)) == {("visitors", "not_number"): 1, ("spend", "not_cents"): 1}
    assert broken(spark.createDataFrame([], schema)) == {("", "empty_table"): 1}
    with pytest.raises(CheckFailed, match="visits.spend not_cents=1"):
        broken(spark.createDataFrame(rows, schema), strict=True)


NAMES = ['Käse, "mild"', "two\nlines", "win\r\ndows", "  padded\t", "", None, '"', "\\", "a\\\"b", "'", ",,", "#1"]
