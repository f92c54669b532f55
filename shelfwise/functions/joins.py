"""Join helpers: how lookup sides are broadcast.

Broadcasting is decided by Spark against a size bound: at planning time from
table statistics (``spark.sql.autoBroadcastJoinThreshold``) and again at run
time by adaptive execution from the exact size of the materialised side.  A
side over the bound falls back to a sort-merge join, so a lookup table that
grows with the data never overloads executors, and no extra job is spent
counting rows before the query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_side(df: DataFrame) -> DataFrame:
    """A small lookup side of a join, left to Spark's size-checked broadcast."""
    return df
