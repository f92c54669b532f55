"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is the bag of the character n-grams of its distinct words.  Their embeddings are
averaged and passed to a linear softmax; embeddings and softmax are trained
together.  A misspelt word shares most n-grams with the word it stands for, so
it scores alike without having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm import words as W
from shelfwise.llm.samples import labelled_texts

SIZES = (3, 4, 5, 6)  # characters (UTF-8 bytes) of an n-gram, with the blank beside the word
BITS = 17  # 2 ** BITS embeddings, shared by hash
NEUTRAL = 60  # n-grams of no meaning added to each average, so that a few words alone decide little


class Model(NamedTuple):
    """A fitted model folded for scoring: each n-gram's share in the log-odds, and the bias."""

    weight: np.ndarray
    bias: float


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: embedding numbers by position, whether an n-gram stands there, and where each text starts.

    An n-gram lies in one word, or takes in the blank before or after it.
    """
    data, offsets = W.buffer_of(texts)
    n = len(offsets) - 1
    stream = np.full(len(data) + n + 1, 32, np.uint8)  # texts parted by one blank
    held = np.ones(len(stream), bool)
    starts = offsets + np.arange(n + 1)
    held[starts] = False
    stream[held] = LETTERS[data]
    # Keep the first of equal words, with the blank before it, and the blank that ends each text.
    words = W.spans(stream, starts, LETTERS != 32)
    keys = W.span_hashes(stream, words.start, words.end, W.SAME) ^ W.mix(words.text.astype(np.uint64))
    new = np.unique(keys, return_index=True)[1]
    edges = np.zeros(len(stream) + 1, np.int8)
    np.add.at(edges, words.start[new] - 1, 1)
    np.add.at(edges, words.end[new], -1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) > 0
    kept[starts] = True
    starts, stream = np.cumsum(kept)[starts] - 1, stream[kept]
    blank = stream == 32
    packed = stream.astype(np.uint64)
    whole = ~blank  # no blank but at the ends
    for size in range(2, max(SIZES) + 1):
        last = len(stream) - size + 1
        if last <= 0:
            return
        packed = (packed[:last] << W.U(8)) | stream[size - 1:]
        if size >= 3:
            whole = whole[:last] & ~blank[size - 2:size - 2 + last] if size > 3 else ~blank[1:last + 1]
        if size in SIZES:
            yield ((packed * W.U(W.PRIME)) >> W.U(64 - BITS)).astype(np.int32), whole, starts


LETTERS = np.where(W.ALNUM, W.LOWER, 32).astype(np.uint8)


def fit(texts: pa.Array, labels: np.ndarray, dims: int = 8, epochs: int = 6, batch: int = 32,
        rate: float = 0.1, seed: int = 7) -> Model:
    """Train embeddings and softmax jointly by AdaGrad on mini-batches.

    Without a text of each class there is nothing to tell apart: every score is then
    the smoothed share of toxic texts.
    """
    toxic = int(labels.sum())
    if toxic in (0, len(labels)):
        return Model(np.zeros(1 << BITS, np.float32), float(np.log((toxic + 1) / (len(labels) - toxic + 1))))
    random = np.random.default_rng(seed)
    bags = []
    for i in range(len(texts)):
        grams = [ids[whole] for ids, whole, _ in subwords(texts.slice(i, 1))]
        ids, counts = np.unique(np.concatenate([np.zeros(0, np.int32), *grams]), return_counts=True)
        bags.append((ids, (counts / (counts.sum() + NEUTRAL)).astype(np.float32)))
    table = random.normal(0, 0.1, (1 << BITS, dims)).astype(np.float32)
    softmax = random.normal(0, 0.1, (dims, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full(1 << BITS, 1e-8, np.float32), np.full((dims, 2), 1e-8, np.float32), np.full(2, 1e-8, np.float32)]
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for a in range(0, len(order), batch):
            rows = order[a:a + batch]
            ids = np.concatenate([bags[r][0] for r in rows])
            share = np.concatenate([bags[r][1] for r in rows])
            cuts = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            embedded = table[ids]
            means = np.stack([np.bincount(cuts, share * embedded[:, k], len(rows)) for k in range(dims)], 1)
            logits = SCALE * means @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            wrong = odds
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            toward = SCALE * (wrong @ softmax.T)
            slot, place = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(place, share * toward[cuts, k], len(slot)) for k in range(dims)], 1)
            seen[0][slot] += (step ** 2).mean(1)
            table[slot] -= (rate * step / np.sqrt(seen[0][slot])[:, None]).astype(np.float32)
            for value, slope, past in ((softmax, SCALE * means.T @ wrong, seen[1]), (bias, wrong.sum(0), seen[2])):
                past += slope ** 2
                value -= (rate * slope / np.sqrt(past)).astype(np.float32)
    toward = softmax[:, 1] - softmax[:, 0]
    return Model(SCALE * (table @ toward), float(bias[1] - bias[0]))


SCALE = np.float32(10)  # means of many embeddings are small


def log_odds(texts: pa.Array, model: Model) -> np.ndarray:
    """Log-odds of each text; one without an n-gram gets the bias alone."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for ids, whole, starts in subwords(texts):
        ends = np.minimum(starts, len(ids))
        total += W.per_text(np.where(whole, model.weight[ids], 0).astype(np.float64), ends)
        count += W.per_text(whole, ends)
    return total / (count + NEUTRAL) + model.bias


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and `score` (0 to 1, higher: likelier toxic) of every whole text.

    Null and empty texts are scored by the bias alone; repeated rows get equal scores,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # 2 ** BITS weights, whatever the corpus
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.chunks(batches, limit=W.CHUNK // 4):
            score = 1 / (1 + np.exp(-np.clip(log_odds(part.column("text"), shared.value), -50, 50)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double")


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 3000, longest: int = 20_000) -> Model:
    """A model fitted on at most `limit` labelled documents of each class, each of up to `longest` characters."""
    return fit(*labelled_texts(docs, labels, "toxic", limit, longest))
