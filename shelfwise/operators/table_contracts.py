"""Column rules declared as data, and the check that holds a delivered table to them.

A contract names a table's key and the kind of each column.  The check reads the table as
delivered, text or typed, and lists every broken rule with its number of rows.  Each table is
aggregated twice: once for all column rules together, once for its keys.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.checks import CheckFailed
from shelfwise.functions.columns import is_blank, parse_ymd

#: A number as text: digits with an optional point, sign and exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class Rule(NamedTuple):
    """What a column must hold; numbers are at least 0, or above 0 if `positive`."""

    column: str
    kind: str = "any"  # any, date, number, whole or money
    positive: bool = False
    optional: bool = False


class TableContract(NamedTuple):
    key: tuple[str, ...]
    rules: tuple[Rule, ...]


def any_value(*columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(c) for c in columns)


#: The base tables as they are delivered.
BASE_TABLES = {
    "stores": TableContract(("store_id",), any_value("store_id", "store_name", "region", "store_type")),
    "suppliers": TableContract(("supplier_id",), (
        *any_value("supplier_id", "supplier_name", "category"), Rule("avg_lead_time_days", "whole"),
        Rule("reliability_score", "number"))),
    "products": TableContract(("product_id",), (
        *any_value("product_id", "product_name", "category", "supplier_id"), Rule("unit_cost", "money"),
        Rule("unit_price", "money", positive=True))),
    "inventory_ledger": TableContract(("store_id", "product_id", "week_start"), (
        *any_value("store_id", "product_id", "category", "supplier_id"), Rule("week_start", "date"),
        *(Rule(c, "whole", optional=c == "units_received") for c in schemas.LEDGER_COUNTS))),
    "order_lines": TableContract(("order_id",), (
        *any_value("order_id", "store_id", "product_id", "ingested_at"), Rule("order_date", "date"), Rule("week_start", "date"),
        Rule("quantity", "whole", positive=True), Rule("synthetic_flag", "whole"),
        *(Rule(c, "money", positive=True) for c in ("catalog_unit_price", "transaction_unit_price", "revenue")))),
}


def first_broken(rule: Rule, key: tuple[str, ...]) -> Column:
    """The first rule that a value of the column breaks, or NULL."""
    value = F.col(rule.column)
    text = value.cast("string")
    checks = [] if rule.optional or rule.column in key else [("missing", value.isNull())]
    if rule.kind == "date":
        checks.append(("not_date", parse_ymd(text).isNull()))
    elif rule.kind != "any":
        number = text.try_cast("double")
        exact = F.coalesce(text.try_cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)"))  # NULL: too large to have a fraction
        checks.append(("not_number", ~text.rlike(NUMBER) | number.isNull() | (F.abs(number) == float("inf"))))
        checks.append(("not_positive", number <= 0) if rule.positive else ("negative", number < 0))
        if rule.kind == "whole":
            checks.append(("fractional", exact != F.floor(exact)))
        elif rule.kind == "money":
            checks.append(("not_cents", exact != F.round(exact, 2)))
    broken = F.lit(None).cast("string")
    for name, fails in reversed(checks):
        unknown = value.isNull() if name != "missing" else F.lit(False)
        broken = F.when(~unknown & fails, name).otherwise(broken)
    return broken


def check_table(df: DataFrame, name: str, contract: TableContract) -> DataFrame:
    """(table_name, column_name, rule, violations) for each broken rule of one table.

    A missing column counts 1 and its other rules are skipped; an empty table counts 1 under the column name ''.
    """
    there = [r for r in contract.rules if r.column in df.columns]
    found = F.array(*(F.struct(F.lit(r.column).alias("column_name"), first_broken(r, contract.key).alias("rule")) for r in there))
    broken = F.filter(found, lambda r: r["rule"].isNotNull())
    parts = [df.select(F.explode(broken).alias("r")).groupBy("r.column_name", "r.rule").count()]
    spark, columns = df.sparkSession, "column_name string, rule string, count bigint"
    missing = [(r.column, "missing_column", 1) for r in contract.rules if r.column not in df.columns]
    parts.append(spark.createDataFrame(missing, columns))
    parts.append(df.limit(1).agg(F.count("*").alias("n")).where("n = 0").selectExpr("'' as column_name", "'empty_table' as rule", "1L as count"))
    if all(k in df.columns for k in contract.key):
        blank = reduce(Column.__or__, (is_blank(F.col(k).cast("string")) for k in contract.key))
        keys = df.groupBy(*contract.key).count().agg(
            F.sum(F.when(blank, F.col("count"))).alias("blank_key"), F.sum(F.col("count") - 1).alias("repeated_key"))
        each = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("count")) for r in ("blank_key", "repeated_key")))
        parts.append(keys.select(F.explode(each).alias("r")).where("r.count > 0")
                     .select(F.lit(",".join(contract.key)).alias("column_name"), "r.rule", "r.count"))
    return reduce(DataFrame.union, parts).select(
        F.lit(name).alias("table_name"), "column_name", "rule", F.col("count").alias("violations"))


def check_table_contract(tables: dict[str, DataFrame], contracts: dict[str, TableContract] = BASE_TABLES,
                         strict: bool = False) -> DataFrame:
    """Every broken rule of the tables; in strict mode any of them raises CheckFailed.

    Further tables are checked by passing their own contracts.
    """
    found = reduce(DataFrame.union, (check_table(df, name, contracts[name]) for name, df in tables.items()))
    if strict and (broken := found.collect()):  # at most one row for each column and rule
        raise CheckFailed("; ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in broken))
    return found
