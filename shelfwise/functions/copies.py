"""Removing equal rows from tables in which few rows have a copy.

A plain ``distinct`` shuffles every column of every row.  Here only a hash of
each row is shuffled first; rows whose hash is unique stay where they are, and
only the others are compared as a whole.  A bitmap of the repeated hashes is
broadcast.  Its size is fixed: when it fills up, more rows are compared, and
the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24  # the bitmap has 2 ** BITS bits, 64 to a row


def _place(h: Column) -> tuple[Column, Column]:
    """The bitmap's row for a hash, and the hash's bit in it."""
    at = h.bitwiseAND(F.lit((1 << BITS) - 1))
    return F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The same rows as `rows.distinct()`.  They are read three times, so reading them should be cheap."""
    own = F.xxhash64(*rows.columns)
    repeated = rows.select(own.alias("_hash")).groupBy("_hash").count().where("count > 1")
    word, bit = _place(F.col("_hash"))
    bitmap = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    word, bit = _place(own)
    marked = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    copied = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    alone, others = (marked.where(c).select(rows.columns) for c in (~copied, copied))
    return alone.union(others.distinct())
