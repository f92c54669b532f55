"""Whitening of embeddings with MLlib's distributed block matrices.

The centred vectors are indexed into blocks of rows.  The transposed matrix times
itself is the scatter; its eigenvectors (a matrix as wide as a vector, solved on the
driver) stretch the main directions to variance 1, and a second block
multiplication projects every vector on them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import whole_vectors

BLOCK = 1024  # vectors in a block
#: Directions with a smaller share of the largest variance hold nothing but rounding errors.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What was measured over all vectors: their number, and each component's share of the variance."""

    n: int
    explained: np.ndarray
    identity_error: float


def numbered(rows: DataFrame) -> DataFrame:
    """The rows, stored, with `place`: 0, 1, 2 and so on without gaps.

    Each task numbers its own rows; only one offset for each task is broadcast.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("place", 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.min("place").alias("least"))
    earlier = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    moved = sizes.select(F.col("task").alias("_task"), (F.col("least") - F.coalesce(earlier, F.lit(0))).alias("_moved"))
    return (rows.join(F.broadcast(moved), task == F.col("_task"))
            .withColumn("place", F.col("place") - F.col("_moved")).drop("_task", "_moved"))


def block_matrix(rows: DataFrame, column: str, width: int) -> BlockMatrix:
    """The arrays of `column` as the rows of a matrix, each at its `place`.

    A multiplication reads the blocks several times, so executors keep them; lost ones are built anew.
    """
    vectors = rows.select("place", array_to_vector(column).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(BLOCK, width)
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The transposed matrix times itself.

    The products of row blocks are summed in groups: all of them meet in one cell of
    the result, which a plain multiplication would compute in one task.
    """
    groups = n // (8 * BLOCK) + 1
    turned, plain = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    product = turned.call("multiply", plain._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, column: str = "embedding", components: int = 32, scale: int = 64,
           shift: int = 1_000_000) -> tuple[DataFrame, Whitening]:
    """The rows with `whitened` (array of double) and `deviation` for `column`; and the measurements.

    Components become the whole numbers x = floor(scale * component) + shift.  `whitened` holds the centred x on
    at most `components` main directions, by falling variance, each with variance 1 over all
    rows.  `deviation` is the sum of (n * x - sum of x) ** 2 over the vector, exact, or null where
    it exceeds a bigint.  Vectors that are null or hold null or non-finite components are
    left out, as in `whole_vectors`; repeated rows count each time.  Directions without
    variance have no whitened form, so one vector, or many equal ones, give empty arrays.
    Other columns are kept, except `place`, `whitened` and `deviation`.
    """
    whole = whole_vectors(rows.drop("place", "whitened", "deviation"), column, scale)
    whole = stored(numbered(whole.withColumn(column, F.transform(column, lambda c: c + shift))), "whole-vectors")
    sums = whole.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n"))
    sums = sorted(tuple(r) for r in sums.collect())  # one row for each component of a vector
    if not sums:
        empty = whole.drop(column, "place").selectExpr("*", "array(0D) as whitened", "0L as deviation")
        return empty, Whitening(0, np.zeros(0), 0.0)
    n, width = sums[0][2], len(sums)
    total = F.array(*(F.lit(s).cast("bigint") for _, s, _ in sums))
    apart = F.zip_with(column, total, lambda x, s: x * n - s)
    centred = whole.select("place", F.transform(apart, lambda c: c / F.lit(float(n))).alias("centred"))

    matrix = block_matrix(centred, "centred", width)
    variance, directions = np.linalg.eigh(scatter(matrix, n) / n)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > LEAST_VARIANCE * variance.max()]
    explained = variance[order] / variance.sum() if len(order) else np.zeros(0)
    square = lambda c: c.cast("decimal(19,0)") * c.cast("decimal(19,0)")
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, c: (a + square(c)).cast("decimal(38,0)"))
    found = whole.withColumn("deviation", deviation.try_cast("bigint")).drop(column)
    if not len(order):
        return found.drop("place").withColumn("whitened", F.array().cast("array<double>")), Whitening(n, explained, 0.0)

    stretch = directions[:, order] / np.sqrt(variance[order])
    block = Matrices.dense(width, len(order), stretch.ravel(order="F"))
    right = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), block)], 1), width, len(order))
    projected = matrix.multiply(right).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    projected = stored(rows.sparkSession.createDataFrame(projected, "place bigint, whitened array<double>"), "whitened")
    identity = scatter(block_matrix(projected, "whitened", len(order)), n) / n
    error = float(np.abs(identity - np.eye(len(order))).max())
    return found.join(projected, "place").drop("place"), Whitening(n, explained, error)
