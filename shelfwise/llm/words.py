"""Vectorised words, lines and hashes of Arrow text columns.

Texts are UTF-8 bytes in one buffer, and every separator used here is an ASCII
byte, so words are found with byte lookups over whole batches and hashed with
prefix sums; no Python loop runs over words.  Work arrays cover one block of
text at a time: memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18  # bytes hashed at a time
CHUNK = 1 << 21  # bytes of text handled at a time
PRIME = 0x9E3779B97F4A7C15 | 1
U = np.uint64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

#: Bytes of words parted by white space: all but space, \t, \n, \v, \f and \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of words of letters and digits: ASCII letters and digits, and all beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True


class Spans(NamedTuple):
    """Byte ranges [start, end) of a buffer, the text that each lies in, and each text's first span."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray  # one more entry than there are texts


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix finaliser)."""
    h = h ^ (h >> U(30))
    h = h * U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> U(27))
    h = h * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about `limit` bytes of `column`, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's offset in them (one more entry); null texts are empty."""
    texts = pc.fill_null(texts, "")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Longest runs of bytes for which `inside` holds; none crosses from one text to the next."""
    n = len(data)
    held = inside[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    joined = np.zeros(n + 1, bool)  # position i continues the run of i - 1
    if n > 1:
        joined[1:n] = held[1:] & held[:-1]
    joined &= ~edge
    start = np.flatnonzero(held & ~joined[:n])
    end = np.flatnonzero(held & ~joined[1:]) + 1
    first = np.searchsorted(start, offsets)
    return Spans(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWER = [powers(BLOCK, PRIME), powers(BLOCK, pow(PRIME, -1, 1 << 64))]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, after mapping them by `fold`."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK - 1, "right")))
        a, b = int(start[i]), int(end[j - 1])
        if b - a > len(POWER[0]):
            POWER[:] = [powers(b - a + 1, PRIME), powers(b - a + 1, pow(PRIME, -1, 1 << 64))]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((fold[data[a:b]].astype(np.uint64) + U(1)) * POWER[0][:b - a], out=sums[1:])
        out[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * POWER[1][start[i:j] - a]
        i = j
    return mix(out)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive entries; empty if there are fewer."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = out * U(PRIME) + words[k:len(words) - n + 1 + k]
    return mix(out)


def within(spans: Spans, n: int) -> np.ndarray:
    """For each run of n consecutive words, whether all lie in one text."""
    if len(spans.text) < n:
        return np.zeros(0, bool)
    return spans.text[n - 1:] == spans.text[:len(spans.text) - n + 1]


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` over each text's entries, from first[i] to first[i + 1]."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
