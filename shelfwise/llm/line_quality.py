"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's features are its own measures and
those of the lines beside it; neighbouring labels are tied by transition weights.
Forward-backward gives each line's marginal probability of being good, and the
marginals, weighted by line length, make up the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm import words as W
from shelfwise.llm.rules import LETTER, NOT_NEWLINE, SYMBOL, UPPER
from shelfwise.llm.samples import labelled_texts

DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
MARK = np.zeros(256, bool)
MARK[list(b"!?")] = True


class Lines(NamedTuple):
    """Lines with a word: features, byte lengths, and each text's first line (one more entry)."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


class Field(NamedTuple):
    """Weights of the good state per feature, of staying in a state, and of the step from marginals to quality."""

    weight: np.ndarray
    stay: float
    slope: float
    bias: float


def lines_of(texts: pa.Array) -> Lines:
    """Measures of each line that has a word, next to those of the lines before and after it."""
    data, offsets = W.buffer_of(texts)
    lines = W.spans(data, offsets, NOT_NEWLINE)
    words = W.spans(data, offsets, W.NOT_SPACE)
    upto = np.searchsorted(words.start, np.append(lines.start, len(data)))
    count = np.searchsorted(words.start, lines.end) - upto[:-1]
    told = count > 0
    start, end, text, count, at = lines.start[told], lines.end[told], lines.text[told], count[told], upto[:-1][told]

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (sums[end] - sums[start]) / np.maximum(of, 1)

    size = end - start
    letters = share(LETTER[data], np.ones(len(size)))
    # Words that stand elsewhere in the same line, within eight words or anywhere as a pair.
    hashes = W.span_hashes(data, words.start, words.end)
    line = np.repeat(np.arange(len(at)), count)
    keys = hashes ^ W.mix(line.astype(np.uint64))
    pairs = keys[:-1] * W.U(W.PRIME) + keys[1:]
    fresh = lambda k, of: np.bincount(of[np.unique(k, return_index=True)[1]], minlength=len(at))
    whole = W.span_hashes(data, start, end) ^ W.mix(text.astype(np.uint64))
    _, place, times = np.unique(whole, return_inverse=True, return_counts=True)
    own = np.stack([
        np.ones(len(size)),
        np.minimum(share(SYMBOL[data], count), 2),
        share(UPPER[data], letters),
        np.minimum(share(MARK[data], count), 2),
        share(DIGIT[data], size),
        1 - fresh(keys, line) / np.maximum(count, 1),
        1 - fresh(pairs, line[:-1]) / np.maximum(count, 1) if len(line) else np.zeros(0),
        (times[place] > 1).astype(float) if len(place) else np.zeros(0),
        np.log1p(count) / 5,
        np.minimum(letters / np.maximum(count, 1), 20) / 10,
    ], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = text[1:] == text[:-1]
    before[1:][joined] = own[:-1][joined]
    after[:-1][joined] = own[1:][joined]
    return Lines(np.hstack([own, before, after]), size.astype(float), np.searchsorted(text, np.arange(len(texts) + 1)))


def marginals(emit: np.ndarray, stay: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of having the same label as the next line.

    Only differences of scores matter with two labels: `emit` is good minus bad.
    Messages run through all texts at once, one line position at a time.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    starts, depth = first[:-1][order], count[order]
    alive = np.searchsorted(-depth, -np.arange(1, (depth[0] if len(depth) else 0) + 1), "right")
    fore, back = np.zeros(len(emit)), np.zeros(len(emit))
    pass_on = lambda x: np.logaddexp(stay + x, 0) - np.logaddexp(x, stay)
    for t in range(1, len(alive)):
        at = starts[:alive[t]] + t
        fore[at] = pass_on(fore[at - 1] + emit[at - 1])
    ends = starts + depth - 1
    for t in range(1, len(alive)):
        at = ends[:alive[t]] - t
        back[at] = pass_on(back[at + 1] + emit[at + 1])
    good = 1 / (1 + np.exp(-np.clip(fore + emit + back, -50, 50)))
    same = np.zeros(len(emit))
    if len(emit) > 1:
        a, b = fore[:-1] + emit[:-1], back[1:] + emit[1:]
        alike = np.logaddexp(stay + a + b, stay)
        same[:-1] = np.exp(alike - np.logaddexp(alike, np.logaddexp(a, b)))
    return good, same


def inner(first: np.ndarray, n: int) -> np.ndarray:
    """Lines that have a next line in the same text."""
    out = np.ones(n, bool)
    out[first[1:][np.diff(first) > 0] - 1] = False
    return out


def fit(texts: pa.Array, quality: np.ndarray, rounds: int = 2, steps: int = 80) -> Field:
    """Fit the field to document labels.

    At first all lines carry their document's label; then lines of bad documents that the
    field finds good are relabelled, unless that left a document without a bad line, and the
    field is fitted again by gradient steps on the conditional likelihood.  A logistic step from
    length-weighted marginals to document labels comes last.  Without documents of both
    kinds every score is the smoothed share of good ones.
    """
    good = int(quality.sum())
    width = lines_of(pa.array([""])).features.shape[1]
    if good in (0, len(quality)):
        return Field(np.zeros(width), 0.0, 0.0, float(np.log((good + 1) / (len(quality) - good + 1))))
    lines = lines_of(texts)
    x, linked = lines.features, inner(lines.first, len(lines.features))
    label = np.repeat(quality, np.diff(lines.first)).astype(float)
    bad = label == 0
    weight, stay = np.zeros(width), 0.0
    for _ in range(rounds):
        agree = np.append(label[1:] == label[:-1], False)
        pace, past, held, late = 0.3, np.zeros(width), 0.0, 0.0
        for step in range(steps):
            p, same = marginals(x @ weight, stay, lines.first)
            slope = x.T @ (label - p) / len(x) - 1e-4 * weight
            tie = ((agree - same) * linked).mean() - 1e-4 * stay
            past, late = 0.9 * past + 0.1 * slope ** 2, 0.9 * late + 0.1 * tie ** 2
            weight = weight + pace * slope / np.sqrt(past + 1e-8)
            stay += pace * tie / np.sqrt(late + 1e-8)
            pace = 0.3 * (1 - step / steps)
        p, _ = marginals(x @ weight, stay, lines.first)
        label[bad] = p[bad] > 0.5
        text = np.repeat(np.arange(len(quality)), np.diff(lines.first))
        none = (np.bincount(text, label == 0, len(quality)) == 0) & (quality == 0)
        label[none[text]] = 0
    mean = document_means(lines, weight, stay)
    slope = bias = 0.0
    for _ in range(25):  # Newton steps of a logistic regression with one input
        p = 1 / (1 + np.exp(-(slope * mean + bias)))
        design = np.stack([mean, np.ones(len(mean))], 1)
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-2])
        step = np.linalg.solve(curve, design.T @ (quality - p) - 1e-2 * np.array([slope, bias]))
        slope, bias = slope + step[0], bias + step[1]
    return Field(weight, float(stay), float(slope), float(bias))


def document_means(lines: Lines, weight: np.ndarray, stay: float) -> np.ndarray:
    """Length-weighted mean of the lines' marginals; 1 for a text without a line, which has no bad one."""
    good, _ = marginals(lines.features @ weight, stay, lines.first)
    size = W.per_text(lines.length, lines.first)
    return np.where(size > 0, W.per_text(good * lines.length, lines.first) / np.maximum(size, 1), 1.0)


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = 1500, longest: int = 20_000) -> Field:
    """A field fitted on at most `limit` labelled documents of each kind, each of up to `longest` characters."""
    return fit(*labelled_texts(docs, labels, "quality", limit, longest))


def score_quality(docs: DataFrame, field: Field, out: str = "quality_score") -> DataFrame:
    """Every column of `docs` and `out` (0 to 1, higher: likelier good), over whole texts.

    Null and empty texts have no bad line and are scored as such; rows are independent.
    An existing column `out` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a few dozen weights
    kept = docs.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = shared.value
        for part in W.chunks(batches):
            odds = f.slope * document_means(lines_of(part.column("text")), f.weight, f.stay) + f.bias
            score = pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
            yield pa.RecordBatch.from_arrays([*part.columns, score], names=[*part.schema.names, out])

    schema = StructType([*kept.schema, StructField(out, DoubleType())])
    return kept.mapInArrow(run, schema)
