"""Reusable column expressions.

Everything here builds JVM-side expressions (no Python UDFs), so it stays
inside whole-stage code generation.  Spark runs in ANSI mode, so parsing and
division go through the ``try_`` variants: a bad value becomes NULL instead of
failing the whole job, and the callers decide what NULL means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Characters Python's str.strip() treats as white space beyond ASCII blanks:
# the C0 separators, NEL, no-break space, Ogham space, the en/em space block,
# line and paragraph separators, narrow no-break space, math space, ideographic space.
_WS = (
    r"\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(col(c), rf"^[{_WS}]+|[{_WS}]+$", "")


def casefold(c: str | Column) -> Column:
    """Lower-case with the one common full case folding (sharp s to ss)."""
    return F.replace(F.lower(col(c)), F.lit("ß"), F.lit("ss"))


def category_key(c: str | Column) -> Column:
    """Matching key of a category spelling: stripped and case-folded."""
    return casefold(strip_unicode(c))


def is_blank(c: str | Column) -> Column:
    """NULL or empty once white space is removed."""
    return col(c).isNull() | (strip_unicode(c) == "")


def parse_decimal(c: str | Column) -> Column:
    """Parse text as an exact number; NULL when it is not numeric."""
    return col(c).try_cast("decimal(38,9)")


def parse_whole(c: str | Column) -> Column:
    """Parse text as a whole number: '5', ' 5 ' and '5.0' give 5; '5.5', 'n/a' give NULL."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_ymd(c: str | Column) -> Column:
    """Parse a year-month-day date whose month and day may lack zero padding."""
    s = col(c)
    return F.when(
        s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(s, "yyyy-M-d")
    )


def is_monday(d: str | Column) -> Column:
    return F.dayofweek(col(d)) == 2


def month_label(d: str | Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(col(d), "yyyy-MM")


def money(c: Column) -> Column:
    """Cast an exact decimal amount to the money type (2 decimals)."""
    return c.cast(MONEY)


def cents(c: Column) -> Column:
    """Amount in whole cents as a long (exact, from a decimal amount)."""
    return (c * 100).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def quotient_rounded(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den of whole numbers rounded half away from zero once; NULL when den is 0 or NULL, den >= 0 otherwise."""
    n = F.abs(num.cast("decimal(20,0)")) * F.lit(2 * 10 ** scale).cast("decimal(10,0)")
    d = den.cast("decimal(20,0)")
    steps = F.call_function("div", n + d, d * F.lit(2).cast("decimal(1,0)"))
    return F.when(d > 0, F.signum(num.cast("double")) * steps / float(10 ** scale))


def pct_rounded(num: Column, den: Column, scale: int = 2) -> Column:
    """100 * num / den of whole numbers rounded half away from zero, in whole-number arithmetic."""
    return quotient_rounded(num.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)"), den, scale)


def round_half_away(c: Column, scale: int) -> Column:
    """Round a double half away from zero at `scale` decimals via its decimal form."""
    return F.round(c.cast("decimal(38,18)"), scale).cast("double")


def mean_pct_rounded(flag: Column, scale: int = 2) -> Column:
    """100 * mean(flag) over non-NULL flags, rounded half away from zero (aggregate)."""
    return pct_rounded(F.sum(flag), F.count(flag), scale)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
