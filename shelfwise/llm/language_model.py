"""Text log-probabilities from a hashed maximum-entropy model.

Words are hashed to slots, and slots are grouped into classes.  A word's probability is that
of its class, times that of its slot in the class, both softmaxes over hashed features of the
words before it (the last, the last but one, and both), times its smoothed share of its slot.
Tasks train on their own documents by gradient steps; their weights are averaged, each feature by how
often a task saw it.  Word counts cover every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.llm.storage import stored

SIDE = 32  # classes, and slots of each class
NEAR = 2048  # hashed features of each of the three kinds that predict the class
INNER = 256  # hashed last words that predict the slot, for each class
ROWS = 3 * NEAR + SIDE * INNER + SIDE + 1  # weight rows of SIDE entries: features, then biases
END = W.mix(np.array([1], np.uint64))[0]  # the token that ends each text
FREQUENT = 1 << 18  # at most so many words are broadcast with their counts


class Tokens(NamedTuple):
    """Hashes of all tokens, ends included, and each text's first token (one more entry)."""

    hashes: np.ndarray
    first: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    data, offsets = W.buffer_of(texts)
    words = W.spans(data, offsets, W.NOT_SPACE)
    first = words.first + np.arange(len(texts) + 1)
    hashes = np.full(first[-1], END, np.uint64)
    hashes[np.arange(len(words.text)) + words.text] = W.span_hashes(data, words.start, words.end)
    return Tokens(hashes, first)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> W.U(40)).astype(np.int64) % (SIDE * SIDE)


def features(t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: rows of its class features, row of its slot feature, and its slot."""
    gap = W.U(0)
    last, skip = np.append(gap, t.hashes[:-1]), np.concatenate([[gap, gap], t.hashes[:-2]])[:len(t.hashes)]
    starts = t.first[:-1]
    last[starts] = skip[starts] = gap
    second = starts + 1
    skip[second[second < t.first[1:]]] = gap
    slot = slots(t.hashes)
    place = lambda h, n: (W.mix(h + W.U(7)) >> W.U(32)).astype(np.int64) % n
    near = np.stack([place(last, NEAR), NEAR + place(skip, NEAR), 2 * NEAR + place(last * W.U(W.PRIME) + skip, NEAR)])
    return near, 3 * NEAR + (slot // SIDE) * INNER + place(last, INNER), slot


def softmaxes(table: np.ndarray, near: np.ndarray, inner: np.ndarray, slot: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For all classes, then for all slots of the token's class: exponents, their powers of e, and the sums of these."""
    of_class = table[near[0]] + table[near[1]] + table[near[2]] + table[ROWS - 1]
    of_slot = table[inner] + table[ROWS - 1 - SIDE + slot // SIDE]
    for x in (of_class, of_slot):
        x -= x.max(1, keepdims=True)
        power = np.exp(x)
        yield x, power, power @ np.ones(SIDE, np.float32)


def grouped(rows: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, the sum of each one's slopes, and how many it has."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # short integers are sorted by counting
    rows = rows[order]
    heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[heads], np.add.reduceat(slope[order], heads), np.diff(np.append(heads, len(rows)))


def train(table: np.ndarray, seen: np.ndarray, t: Tokens, batch: int = 2048, rate: float = 0.5) -> None:
    """Gradient steps on mini-batches, in place; `seen` counts the tokens that met each row."""
    near, inner, slot = features(t)
    for a in range(0, len(slot), batch):
        part = slice(a, a + batch)
        own = slot[part]
        at = np.arange(len(own))
        of_class, of_slot = (power / total[:, None] for _, power, total in softmaxes(table, near[:, part], inner[part], own))
        of_class[at, own // SIDE] -= 1
        of_slot[at, own % SIDE] -= 1
        sides = [grouped(rows, of_class) for rows in near[:, part]]
        rows, slope, count = grouped(inner[part], of_slot)
        kinds, heads = np.unique((rows - 3 * NEAR) // INNER, return_index=True)  # rows of a class lie together
        sides += [(rows, slope, count), (ROWS - 1 - SIDE + kinds, np.add.reduceat(slope, heads), np.add.reduceat(count, heads)),
                  (np.array([ROWS - 1]), of_class.sum(0)[None], np.array([len(own)]))]
        for rows, slope, count in sides:
            table[rows] -= (rate / 4 / np.sqrt(count * (1 + seen[rows] / 50))).astype(np.float32)[:, None] * slope
            seen[rows] += count


def fit(docs: DataFrame, start: np.ndarray) -> np.ndarray:
    """Weights after each task's gradient steps from `start` over all its documents, averaged."""
    shared = docs.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = shared.value.copy(), np.zeros(ROWS, np.float32)
        for part in W.chunks(batches):
            train(table, seen, tokens_of(part.column("text")))
        rows = np.flatnonzero(seen)
        moved = (table[rows] * seen[rows, None]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *(pa.array(c) for c in moved.T)],
                                         names=["row", "seen", *(f"w{i}" for i in range(SIDE))])

    names = [f"w{i}" for i in range(SIDE)]
    found = (docs.select("text").mapInArrow(run, "row bigint, seen float, " + ", ".join(f"{n} float" for n in names))
             .groupBy("row").agg(F.sum("seen").alias("seen"), *(F.sum(n).alias(n) for n in names)).toPandas())  # ROWS at most
    table = start.copy()
    table[found["row"]] = found[names].to_numpy() / found[["seen"]].to_numpy()
    return table


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for the hash of every token of the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.chunks(batches, limit=4 * W.CHUNK):
            words, n = np.unique(tokens_of(part.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> Column:
    """Condition on `n` that holds for as many of the most frequent words as FREQUENT allows, ties whole."""
    step = F.floor(F.log2("n") * 8)  # a few hundred steps at most, whatever the counts
    sizes = dict(counts.groupBy(step).count().collect())
    held, least = 0, max(sizes, default=0) + 1
    for s in sorted(sizes, reverse=True):
        held += sizes[s]
        if held > FREQUENT:
            break
        least = s
    return step >= least


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    `base_score` is the log10 probability by add-one word counts, `score` by the model.  Counts of frequent
    words are broadcast, at most FREQUENT of them; the other words are joined with theirs.  Null and
    empty texts are one end token.  Repeated rows are scored each; other columns are ignored.
    With no training document all counts are 0.
    """
    counts = stored(word_counts(training), "word-counts")
    place = F.shiftrightunsigned("word", 40) % (SIDE * SIDE)
    by_slot = counts.groupBy(place.alias("slot")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()  # a row a slot
    total, distinct = int(by_slot["n"].sum()), int(by_slot["v"].sum())
    room = np.ones(SIDE * SIDE)
    room[by_slot["slot"].astype(int)] += by_slot["n"].to_numpy(float) + by_slot["v"].to_numpy(float)
    start = np.zeros((ROWS, SIDE), np.float32)
    share = room.reshape(SIDE, SIDE)
    start[ROWS - 1 - SIDE:ROWS - 1], start[ROWS - 1] = np.log(share), np.log(share.sum(1))
    table = fit(training, start)
    frequent = most_frequent(counts)
    common = counts.where(frequent).orderBy("word").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (table, np.log10(room), common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, room, known, n = shared.value
        row = TaskContext.get().partitionId() << 40
        for part in W.chunks(batches, limit=W.CHUNK // 2):
            t = tokens_of(part.column("text"))
            near, inner, slot = features(t)
            context = np.empty(len(slot))
            for a in range(0, len(slot), 1 << 12):
                b = slice(a, a + (1 << 12))
                parts = zip(softmaxes(table, near[:, b], inner[b], slot[b]), (slot[b] // SIDE, slot[b] % SIDE), strict=True)
                context[b] = sum(x[np.arange(len(x)), own] - np.log(total) for (x, _, total), own in parts) / np.log(10)
            words = t.hashes.view(np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[at] == words
                logs = np.where(hit, np.log10(n[at] + 1.0), 0)
            else:
                hit, logs = np.zeros(len(words), bool), np.zeros(len(words))
            rare = np.concatenate([[0], np.cumsum(W.per_text(~hit, t.first))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(row + np.arange(part.num_rows)), pa.array(np.diff(t.first)),
                 pa.array(W.per_text(hit, t.first)), pa.array(W.per_text(logs, t.first)), pa.array(W.per_text(context - room[slot], t.first)),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~hit]))],
                names=["doc_id", "row", "n_tokens", "n_common", "logs", "context", "rare"])
            row += part.num_rows

    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, row bigint, n_tokens bigint, n_common bigint, logs double, context double, rare array<bigint>")
    # The entry at place 0 keeps documents whose words are all common; it stands for no word.
    words = scored.select("doc_id", "row", "n_tokens", "n_common", "logs", "context",
                          F.posexplode(F.concat(F.array("row"), "rare")).alias("i", "word"))
    found = F.when(F.col("i") > 0, F.col("n"))
    own = ["doc_id", "row", "n_tokens", "n_common", "logs", "context"]
    sums = (words.join(counts.where(~frequent), "word", "left").groupBy(*own)
            .agg(F.coalesce(F.sum(F.log10(found + 1)), F.lit(0.0)).alias("rest"), F.count(found).alias("n_rare")))
    logs = F.col("logs") + F.col("rest")
    return sums.select("doc_id", "n_tokens", (F.col("n_common") + F.col("n_rare")).alias("n_known"),
                       F.lit(total).cast("bigint").alias("train_tokens"),
                       (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                       (logs + F.col("context")).alias("score"))
