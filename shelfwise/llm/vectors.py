"""Embedding columns made fit for whole-number arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components are held within this range, so that sums of squares stay whole 64-bit numbers.
LARGEST = 1 << 25


def whole_vectors(rows: DataFrame, column: str, scale: int) -> DataFrame:
    """The rows with `column` as floor(scale * component), an array of bigint.

    Rows whose vector is null, or holds a null, infinite or not-a-number component, are
    dropped.  So are empty vectors and those shorter than the longest one: they lack components.
    """
    def unusable(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    kept = rows.where(F.size(column) > 0).where(~F.exists(column, lambda c: unusable(c.cast("double"))))
    longest = kept.agg(F.max(F.size(column))).first()[0] or 0
    limit = lambda c: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c))
    return (kept.where(F.size(column) == longest)
            .withColumn(column, F.transform(column, lambda c: F.floor(limit(c.cast("double") * scale)).cast("bigint"))))
