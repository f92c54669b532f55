"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence with the least room that
holds it.  Where none does, a sequence of the length that costs least per word it can
expect to hold is opened.  At the end each sequence shrinks to the least permitted length
that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.llm.storage import stored

LENGTHS = (256, 512, 1024, 2048, 4096)
OVERHEAD = 16  # cost of one more sequence, in words


def opened(size: int, left: int, lengths: Sequence[int]) -> int:
    """The permitted length to open for a piece, when `left` words of smaller pieces are still to come.

    Room that those cannot fill is lost; cost is what is lost and the overhead, per word held.
    """
    cost = lambda c: ((OVERHEAD + max(0, c - size - left)) / min(c, size + left), c)
    return min((c for c in lengths if c >= size), key=cost)


def pack(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and its offset there; then each sequence's length.  No piece exceeds max(lengths)."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room, held = [[] for _ in range(max(lengths) + 1)], 0  # open sequences by room; bit r of `held`: some have room r
    used: list[int] = []
    left = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        left -= size
        above = held >> size
        if above:
            r = size + (above & -above).bit_length() - 1
            s = room[r].pop()
            if not room[r]:
                held ^= 1 << r
        else:
            s, r = len(used), opened(size, left, lengths)
            used.append(0)
        sequence[i], offset[i] = s, used[s]
        used[s] += size
        if r > size:
            room[r - size].append(s)
            held |= 1 << (r - size)
    fit = np.sort(np.array(lengths))
    return sequence, offset, fit[np.searchsorted(fit, used)] if used else np.zeros(0, np.int64)


def pieces(docs: DataFrame, longest: int) -> DataFrame:
    """(doc_id, first_word, n_words) of each document, cut where it exceeds `longest` words."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.chunks(batches):
            data, offsets = W.buffer_of(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(W.spans(data, offsets, W.NOT_SPACE).first))], names=["doc_id", "n"])

    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(longest).cast("bigint"))).alias("first_word")
    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n bigint").where("n > 0").select("doc_id", "n", first)
            .select("doc_id", "first_word", F.least(F.lit(longest), F.col("n") - F.col("first_word")).alias("n_words")))


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, per_task: int = 100_000) -> DataFrame:
    """Where each piece of each document goes: sequence_id, sequence_length, offset, doc_id, first_word, n_words.

    Words are parted by white space.  Documents without a word take no place; longer ones than the
    longest sequence are cut.  Pieces are dealt evenly to tasks of about `per_task`, each of which
    packs its own, so memory is bounded and room is lost in a few sequences of each task only.
    Repeated rows are packed again, null ids are kept, and other columns are ignored.
    """
    cut = stored(pieces(docs, max(lengths)), "pieces")
    tasks = max(1, -(-cut.count() // per_task))
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        table = pa.Table.from_batches(own).combine_chunks()
        sequence, offset, length = pack(table.column("n_words").to_numpy(), lengths)
        task = TaskContext.get().partitionId() << 32
        out = pa.table([pa.array(sequence + task), pa.array(length[sequence]), pa.array(offset), *table.columns],
                       names=["sequence_id", "sequence_length", "offset", *table.schema.names])
        yield from out.to_batches(max_chunksize=10_000)

    return cut.repartition(tasks).mapInArrow(
        run, f"sequence_id bigint, sequence_length bigint, offset bigint, doc_id {key}, first_word bigint, n_words bigint")
