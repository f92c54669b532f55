"""Personal data on made-up texts: every name, address and number here is invented for the test."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import personal_data as P

FORMATS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    places = [int(d) for d in reversed(digits)]
    return sum(places[::2] + [d * 2 - 9 * (d > 4) for d in places[1::2]]) % 10 == 0


def plain_spans(text):
    for kind, pattern in enumerate(FORMATS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                yield m.start(), kind, m.end()


@pytest.mark.parametrize("alphabet", ["ab@.-_ ", "0125. ", "0123456789 -", "+01(). -", "a0@.+é -"])
def test_known_formats_equal_the_plain_patterns(alphabet):
    rng = random.Random(alphabet)
    found = 0
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
        got = [(len(text.encode()[:a].decode()), k, len(text.encode()[:b].decode())) for a, k, b in P.known_spans(text.encode())]
        assert got == sorted(plain_spans(text)), text
        found += len(got)
    assert found


def corpus(rng):
    """Numbers in a known format and in a local one stand after the same words; other numbers stand elsewhere."""
    word = lambda: "".join(rng.choice("aeioubcdfg") for _ in range(rng.randrange(3, 8)))
    text = lambda *middle: " ".join([*(word() for _ in range(9)), *middle, *(word() for _ in range(9))])
    docs = [text("Telephone:", f"+49 30 {rng.randrange(10**6, 10**7)}") for _ in range(40)]
    docs += [text("telephone", f"030-{rng.randrange(10**6, 10**7)},") for _ in range(10)]
    docs += [text("article", str(rng.randrange(10**6, 10**7))) for _ in range(60)]
    docs += [text("article", f"+49 30 {rng.randrange(10**6, 10**7)}") for _ in range(3)]
    copies = [text("article", "+49 30 1234567")] * 300  # copies make no pattern
    return [*docs, *copies, None, "", "é" * 100_000 + " telephone 030-7654321"]


def test_patterns_find_unseen_identifiers(spark):
    texts = corpus(random.Random(5))
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, texts[0], None), (0, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string").repartition(7)
    patterns = P.learned_patterns(docs)
    assert {(p.words, p.kind) for p in patterns} == {("telephone", "phone")}
    got = P.personal_data(docs, patterns).collect()
    assert len(got) == len(rows)
    unseen = {r.doc_id: texts[r.doc_id][s.start:s.end] for r in got if r.doc_id for s in r.spans if not s.known}
    assert unseen == {i: re.search(r"030-\d+", t)[0] for i, t in enumerate(texts) if t and "030-" in t}
    known = {r.doc_id for r in got if any(s.known for s in r.spans)}
    assert known == {None} | {i for i, t in enumerate(texts) if t and "+49" in t}


def test_followers_of_overlapping_patterns_in_a_large_batch():
    text = "please call 030-1234567 now " * 20_000
    batch = pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])
    one, two = P.Texts(batch.column("text")).before[:, 2]
    keys = np.array(sorted([one, two]))
    found = [r for b in P.followers(keys)([batch]) for r in b.to_pylist()]
    assert {(r["pattern"], r["kind"]) for r in found} == {(0, P.UNKNOWN), (1, P.UNKNOWN)} and len(found) == 2


def test_no_rows(spark):
    assert P.personal_data(spark.createDataFrame([], "doc_id string, text string")).collect() == []
