"""Short codes for embeddings: product quantisation with Orchard's nearest-entry search.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  All arithmetic is in whole numbers, so
codebooks and codes do not depend on how the rows are partitioned.

To find the nearest entry, every entry has a list of the others by distance.
The search walks the list of the best entry so far, jumps to the list of any
better one, marks the entries it has measured, and ends when the next entry
lies beyond twice the current distance: by the triangle inequality no later one
can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import whole_vectors

FAR = np.iinfo(np.int64).max
ROWS = 4096  # vectors searched together


class Codebooks(NamedTuple):
    """Entries by part, number and component, and each entry's neighbours from near to far."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray  # squared distances to the neighbours, and a last one that ends every search


def with_neighbours(entries: np.ndarray) -> Codebooks:
    parts, size, _ = entries.shape
    apart = ((entries[:, :, None, :] - entries[:, None, :, :]) ** 2).sum(-1)
    apart[:, np.arange(size), np.arange(size)] = FAR  # an entry is the last of its own list
    order = np.argsort(apart, axis=2, kind="stable")
    return Codebooks(entries, order, np.take_along_axis(apart, order, 2))


def nearest(vectors: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the nearest entry (the lowest of equals) and its squared distance.

    `vectors` has the shape rows x parts x components.  All searches advance together,
    one neighbour a step, and leave the working set when they end.
    """
    rows, parts, width = vectors.shape
    points = vectors.reshape(rows * parts, width)
    part = np.tile(np.arange(parts), rows)
    best = np.zeros(rows * parts, np.int64)
    distance = ((points - books.entries[part, best]) ** 2).sum(1)
    step = np.zeros(rows * parts, np.int64)
    marked = np.zeros((rows * parts, books.entries.shape[1]), bool)
    marked[:, 0] = True
    live = np.arange(rows * parts)
    while len(live):
        gap = books.gaps[part[live], best[live], step[live]]
        live = live[(gap != FAR) & (gap <= 4 * distance[live])]
        entry = books.neighbours[part[live], best[live], step[live]]
        step[live] += 1
        new = ~marked[live, entry]
        at, entry = live[new], entry[new]
        marked[at, entry] = True
        found = ((points[at] - books.entries[part[at], entry]) ** 2).sum(1)
        better = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
        at = at[better]
        best[at], distance[at], step[at] = entry[better], found[better], 0
    return best.reshape(rows, parts), distance.reshape(rows, parts)


def blocks(batch: pa.RecordBatch, column: str, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors as rows x parts x components, filled up with zeros."""
    for i in range(0, batch.num_rows, ROWS):
        part = batch.slice(i, ROWS)
        flat = part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)
        yield part, np.pad(flat, ((0, 0), (0, -flat.shape[1] % parts))).reshape(part.num_rows, parts, -1)


def improved(vectors: DataFrame, column: str, books: Codebooks) -> np.ndarray:
    """The entries moved to the floor of the mean of the parts nearest to them; unused ones stay.

    Each task returns one sum for each entry, so only these are shuffled, and the driver gets one
    row for each entry.
    """
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            for _, x in blocks(batch, column, parts):
                entry = (nearest(x, books)[0] + np.arange(parts) * size).ravel()
                total[:, width] += np.bincount(entry, minlength=parts * size)
                for k in range(width):  # sums of ROWS small whole numbers are exact as doubles
                    total[:, k] += np.bincount(entry, x[:, :, k].ravel(), parts * size).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts * size)), *map(pa.array, total.T.copy())], names=names)

    names = ["entry", *(f"s{k}" for k in range(width)), "n"]
    rows = (vectors.select(column).mapInArrow(sums, ", ".join(f"{n} bigint" for n in names))
            .groupBy("entry").agg(*(F.sum(n).alias(n) for n in names[1:])).where("n > 0").collect())
    entries = books.entries.reshape(parts * size, width).copy()
    for row in rows:
        entries[row["entry"]] = np.array(row[1:-1], np.int64) // row["n"]
    return entries.reshape(parts, size, width)


def compress(rows: DataFrame, key: str = "vec_id", column: str = "embedding", parts: int = 8, size: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """The rows with `codes` (an entry number for each part) and `error` for `column`; and the codebooks.

    The codebooks start as the parts of the `size` vectors with the smallest keys and are fitted
    to all vectors in `rounds` rounds.  `error` is the squared distance between a vector and
    its entries, in units of 1 / scale.  Vectors that are null or hold null or non-finite
    components are left out, as in `whole_vectors`.  Repeated rows are coded again; equal keys
    start in the order of their vectors, and null keys come last.  With fewer vectors than
    `size` the codebooks are smaller, and without any they are empty.  Lengths that `parts` does
    not divide are filled up with zeros.  Other columns are kept, whatever their names, except
    that `codes` and `error` replace columns of these names.
    """
    vectors = stored(whole_vectors(rows.drop("codes", "error"), column, scale), "vectors")
    first = vectors.orderBy(F.col(key).asc_nulls_last(), column).limit(size).select(column).collect()
    if not first:
        nothing = with_neighbours(np.zeros((parts, 0, 0), np.int64))
        return vectors.where("false").drop(column).selectExpr("*", "array(0) as codes", "0L as error"), nothing
    start = np.array([r[0] for r in first], np.int64)
    start = np.pad(start, ((0, 0), (0, -start.shape[1] % parts))).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = with_neighbours(start)
    for _ in range(rounds):
        books = with_neighbours(improved(vectors, column, books))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, x in blocks(batch, column, parts):
                entry, distance = nearest(x, books)
                flat = pa.array(entry.ravel().astype(np.int32))
                codes = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, parts, dtype=np.int32)), flat)
                kept = [own.column(i) for i, name in enumerate(own.schema.names) if name != column]
                yield pa.RecordBatch.from_arrays([*kept, codes, pa.array(distance.sum(1))], names=[
                    *(n for n in own.schema.names if n != column), "codes", "error"])

    schema = StructType([*vectors.drop(column).schema, StructField("codes", ArrayType(IntegerType())),
                         StructField("error", LongType())])
    return stored(vectors.mapInArrow(code, schema), "codes"), books


def decoded(codes: DataFrame, books: Codebooks, scale: int = 4096) -> DataFrame:
    """The rows with `vector`: the entries that `codes` names, as approximate components."""
    parts, size, width = books.entries.shape
    flat = F.array(*(F.array(*(F.lit(float(c) / scale) for c in e)) for e in books.entries.reshape(-1, width)))
    entry = lambda code, part: F.element_at(flat, part * size + code + 1)
    return codes.withColumn("vector", F.flatten(F.transform("codes", entry)))
