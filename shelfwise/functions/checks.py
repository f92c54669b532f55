"""Rule checks: count violations of many rules in one pass.

A check result is a small DataFrame ``(check, violations)``.  All rules of a
table are evaluated in a single aggregate, so one scan answers every rule; the
result is unpivoted into rows.  ``require`` runs the action and raises on the
first failing rule, in rule order, which is how strict mode stops a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import count_if


class CheckFailed(ValueError):
    """A strict check found violations."""


def rule_counts(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    name_col: str = "check",
    value_col: str = "violations",
) -> DataFrame:
    """One row per rule with the number of rows where its predicate is true.

    A NULL predicate counts as no violation, so rules must say what NULL means.
    """
    aggs = [count_if(pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)]
    wide = df.agg(*aggs)
    return unpivot_row(wide, [(name, f"r{i}") for i, (name, _) in enumerate(rules)],
                       name_col, value_col)


def unpivot_row(
    wide: DataFrame,
    pairs: Sequence[tuple[str, str]],
    name_col: str = "check",
    value_col: str = "violations",
    value_type: str = "bigint",
) -> DataFrame:
    """Turn named columns of a (usually one-row) frame into (name, value) rows, in order."""
    structs = [
        F.struct(F.lit(name).alias(name_col), F.col(c).cast(value_type).alias(value_col),
                 F.lit(i).alias("_pos"))
        for i, (name, c) in enumerate(pairs)
    ]
    return (
        wide.select(F.explode(F.array(*structs)).alias("_r"))
        .select("_r.*")
        .orderBy("_pos")
        .drop("_pos")
    )


def require(checks: DataFrame, what: str, name_col: str = "check",
            value_col: str = "violations") -> DataFrame:
    """Raise CheckFailed naming the first rule with violations; return the checks otherwise."""
    rows = checks.collect()
    bad = [(r[name_col], r[value_col]) for r in rows if r[value_col]]
    if bad:
        raise CheckFailed(f"{what}: " + ", ".join(f"{n}={v}" for n, v in bad))
    return checks


def require_passed(checks: DataFrame, what: str) -> DataFrame:
    """Raise if any row of a (check, passed, violations) frame has passed = false."""
    rows = checks.collect()
    bad = [(r["check"], r["violations"]) for r in rows if not r["passed"]]
    if bad:
        raise CheckFailed(f"{what}: " + ", ".join(f"{n}={v}" for n, v in bad))
    return checks
