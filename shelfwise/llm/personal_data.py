"""Personal data in texts: known formats, and identifiers that stand where those do.

E-mail and IP addresses, card and phone numbers in their usual formats are the seeds.
The words before them are lexical patterns ("phone number", "mail").  Patterns and the items
that follow them form a graph, on which confidence passes back and forth: a pattern is
as good as its followers, and an item of unknown format as good as the patterns it
follows elsewhere.  The trusted patterns then find identifiers that no format describes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as W
from shelfwise.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]

DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = re.compile(rb"[A-Za-z0-9._%+-]*+")
ADDRESS = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

#: An item of unknown format: characters without white space, then groups of digits.
ITEM = re.compile(rb"[^\x09-\x0D ]++(?: [0-9(][0-9().-]*+)*+")
SHORTEST, LONGEST = 6, 64  # its length in bytes
MARK = np.zeros(256, bool)
MARK[[*b"0123456789@"]] = True

#: What follows a pattern, after the numbers of KINDS: an item of unknown format, or a plain word.
UNKNOWN, PLAIN = len(KINDS), len(KINDS) + 1


class Pattern(NamedTuple):
    """One or two lower-case words before an item, the kind of item they announce, and how surely."""

    words: str
    key: int
    kind: str
    confidence: float


def luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * (d - 48), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(d - 48 for d in digits[::-2])) % 10 == 0


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Each @ with a domain, and the run of name characters before it that no earlier address took."""
    free = 0
    for m in DOMAIN.finditer(text):
        name = LOCAL.match(text[free:m.start()][::-1]).end()
        free = m.end() if name else m.start() + 1
        if name:
            yield m.start() - name, m.end()


def known_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of all items in a known format, in order."""
    only = lambda m: bytes(c for c in m[0] if 48 <= c <= 57)
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
              if all(len(p := part.lstrip(b"0")) < 4 and int(p or b"0") < 256 for part in m[0].split(b"."))]
    found += [(m.start(), 2, m.end()) for m in DIGITS.finditer(text)
              if m.end() - m.start() < 38 and 12 <= len(d := only(m)) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(only(m)) <= 15]
    return sorted(found)


def item_key(item: bytes) -> int:
    """A hash of an item that does not depend on case, spaces and punctuation within it."""
    plain = item.lower().translate(None, b" ()-.")
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)


class Texts:
    """The texts of a batch as bytes, with their words, word contexts and known items."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = W.buffer_of(texts)
        self.words = words = W.spans(self.data, self.offsets, W.ALNUM)
        self.hashes = h = W.span_hashes(self.data, words.start, words.end)
        #: Keys of the one and the two words before each word; 0 if its text has fewer.
        self.before = np.zeros((2, len(h)), np.int64)
        if len(h) > 1:
            self.before[0, 1:] = np.where(W.within(words, 2), W.mix(h[:-1] + W.U(1)), 0).astype(np.int64)
        if len(h) > 2:
            self.before[1, 2:] = np.where(W.within(words, 3), W.gram_hashes(h[:-1], 2), 0).astype(np.int64)
        self.known = []  # (text, start, kind, end), with places in the buffer
        for i, (a, b) in enumerate(zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True)):
            self.known += [(i, a + s, k, a + e) for s, k, e in known_spans(self.data[a:b].tobytes())]

    def bytes(self, start: int, end: int) -> bytes:
        return self.data[start:end].tobytes()

    def first_words(self) -> np.ndarray:
        """The number of the first word in each known item."""
        return np.searchsorted(self.words.start, [s for _, s, _, _ in self.known])

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that follow one of the patterns, and the pattern's place in the sorted `keys`."""
        found = [np.searchsorted(keys, b).clip(max=len(keys) - 1) for b in self.before]
        hits = [np.flatnonzero(keys[f] == b) for f, b in zip(found, self.before, strict=True)]
        return np.concatenate(hits), np.concatenate([f[h] for f, h in zip(found, hits, strict=True)])

    def unknown_items(self, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(place in `at`, start, end) of the items of unknown format that start with one of the words `at`."""
        marks = np.concatenate([[0], np.cumsum(MARK[self.data], dtype=np.int64)])
        blanks = np.append(np.flatnonzero(~W.NOT_SPACE[self.data]), len(self.data))
        end = np.minimum(blanks[np.searchsorted(blanks, self.words.start[at])], self.offsets[self.words.text[at] + 1])
        known = np.array([(s, e) for _, s, _, e in self.known], np.int64).reshape(-1, 2)
        for i in np.flatnonzero(marks[end] > marks[self.words.start[at]]).tolist():
            start = int(self.words.start[at[i]])
            stop = min(int(self.offsets[self.words.text[at[i]] + 1]), start + 2 * LONGEST)
            item = ITEM.match(self.bytes(start, stop))[0].rstrip(b" !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
            near = slice(*np.searchsorted(known[:, 0], [start - 4096, start + len(item)]))
            if SHORTEST <= len(item) <= LONGEST and MARK[[*item]].any() and not (known[near, 1] > start).any():
                yield i, start, start + len(item)


def seed_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before each known item: kind, item key, context key and the words themselves."""
    for batch in W.chunks(batches):
        texts = Texts(batch.column("text"))
        rows = []
        for (_, start, kind, end), word in zip(texts.known, texts.first_words().tolist(), strict=True):
            item = item_key(texts.bytes(start, end))
            for n in (1, 2):
                if word < len(texts.words.start) and (key := int(texts.before[n - 1, word])):
                    said = [texts.bytes(*s) for s in zip(texts.words.start[word - n:word], texts.words.end[word - n:word], strict=True)]
                    rows.append((kind, item, key, b" ".join(said).decode(errors="replace").lower()[:200]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.string()))],
            names=["kind", "item", "key", "words"])


def followers(keys: np.ndarray):
    """For mapInArrow: each pattern with the items that follow it, once for each chunk of text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            texts = Texts(batch.column("text"))
            word, pattern = texts.matches(keys)
            item = texts.hashes[word].astype(np.int64)
            kind = np.full(len(word), PLAIN)
            for i, start, end in texts.unknown_items(word):
                kind[i], item[i] = UNKNOWN, item_key(texts.bytes(start, end))
            first = texts.first_words()
            by_word = {w: k for k, w in reversed([*enumerate(first.tolist())])}
            for i in np.flatnonzero(np.isin(word, first)).tolist():
                _, start, k, end = texts.known[by_word[int(word[i])]]
                kind[i], item[i] = k, item_key(texts.bytes(start, end))
            found = np.unique(np.stack([pattern, kind, item]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["pattern", "kind", "item"])
    return rows


def learned_patterns(docs: DataFrame, support: int = 3, share: float = 0.001, rounds: int = 4,
                     trusted: float = 0.5) -> list[Pattern]:
    """The patterns whose followers are personal data with a confidence of `trusted` or more.

    A pattern is considered if it stands before at least `support` different known items of a kind and before a
    `share` of all of them, so there are at most 2 / share patterns a kind at any corpus
    size.  Copies of a text add nothing: only different followers count.
    """
    seeds = stored(docs.select("text").mapInArrow(seed_contexts, "kind int, item bigint, key bigint, words string").distinct(), "seeds")
    total = seeds.groupBy("kind").agg(F.count_distinct("item").alias("total"))
    frequent = (seeds.groupBy("kind", "key").agg(F.count_distinct("item").alias("n"), F.min("words").alias("words"))
                .join(F.broadcast(total), "kind")  # one row for each kind
                .where((F.col("n") >= support) & (F.col("n") >= share * F.col("total"))))
    words = {r["key"]: r["words"] for r in frequent.collect()}
    if not words:
        return []
    keys = np.array(sorted(words), np.int64)

    found = stored(docs.select("text").mapInArrow(followers(keys), "pattern bigint, kind bigint, item bigint").distinct(), "followers")
    known = np.zeros((len(keys), len(KINDS) + 2))
    for r in found.groupBy("pattern", "kind").count().collect():
        known[r["pattern"], r["kind"]] = r["count"]
    size = known.sum(1, keepdims=True) + 1
    known = known[:, :len(KINDS)]
    confidence = known / size
    edges = found.where(F.col("kind") == UNKNOWN).select("pattern", "item")
    for _ in range(rounds):
        gained = known.copy()
        for r in support_of_unknown(edges, confidence).collect():
            gained[r["pattern"], r["kind"]] += r["gain"]
        confidence = gained / size
    return [Pattern(words[int(keys[p])], int(keys[p]), KINDS[k], float(confidence[p, k]))
            for p, k in enumerate(confidence.argmax(1)) if confidence[p, k] >= trusted]


def support_of_unknown(edges: DataFrame, confidence: np.ndarray) -> DataFrame:
    """For each pattern and kind the summed belief in its unknown followers, each judged by its other patterns."""
    doubt = [(p, k, float(np.log1p(-min(c, 0.999)))) for p, row in enumerate(confidence) for k, c in enumerate(row) if c]
    doubts = F.broadcast(edges.sparkSession.createDataFrame(doubt, "pattern bigint, kind int, doubt double"))
    each = edges.join(doubts, "pattern")
    items = each.groupBy("item", "kind").agg(F.sum("doubt").alias("all"))
    return (each.join(items, ["item", "kind"]).groupBy("pattern", "kind")
            .agg(F.sum(1 - F.exp(F.least(F.lit(0.0), F.col("all") - F.col("doubt")))).alias("gain")))


def personal_data(docs: DataFrame, patterns: list[Pattern] | None = None) -> DataFrame:
    """One row per document: doc_id, and `spans` of personal data (kind, start, end, known) in order.

    Places count code points from 0, and `end` is exclusive.  `known` spans have a known format; those of
    different kinds may overlap.  The others follow one of the `patterns`, learned from `docs` if not
    given, and overlap nothing.  Null and empty texts have no spans; texts of any length are
    searched whole, in time that grows with their length.  Repeated documents and null ids are searched
    like any other, and further columns are ignored.
    """
    patterns = sorted(learned_patterns(docs) if patterns is None else patterns, key=lambda p: p.key)
    keys = np.array([p.key for p in patterns], np.int64)
    kinds = [KINDS.index(p.kind) for p in patterns]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches):
            texts = Texts(batch.column("text"))
            found = [(i, s, k, e, True) for i, s, k, e in texts.known]
            if patterns:
                word, pattern = texts.matches(keys)
                order = np.argsort(word, kind="stable")
                word, pattern, last = word[order], pattern[order], 0
                for i, start, end in texts.unknown_items(word):
                    if start >= last:
                        found.append((int(texts.words.text[word[i]]), start, kinds[pattern[i]], end, False))
                        last = end
            found.sort()
            points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)])
            text, start, kind, end, known = np.array(found, np.int64).reshape(-1, 5).T
            first = points[texts.offsets[text]]
            structs = pa.StructArray.from_arrays(
                [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(points[start] - first),
                 pa.array(points[end] - first), pa.array(known.astype(bool))], names=["kind", "start", "end", "known"])
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), structs)], names=["doc_id", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        spans, f"doc_id {key}, spans array<struct<kind: string, start: bigint, end: bigint, known: boolean>>")
