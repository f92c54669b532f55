"""Similarity join against a comparison of all pairs, on rows built here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed):
    """Made-up texts: groups of edited copies, a passage in many texts, very short texts, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = " ".join(word() for _ in range(30))
    texts = ["", None, " \t\n", "one", "One", "a b c", "a b c d", "é É", "x " * 500]
    for size in (6, 9, 10, 12, 25, 60, 150):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy[:size - rng.randrange(2)]))
        texts.append(" ".join(base))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randrange(3, 60)))}" for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent", "limit"), [(4, 85, None), (4, 85, 30), (5, 80, 30), (2, 60, 12)])
def test_components_equal_comparison_of_all_pairs(spark, monkeypatch, width, percent, limit):
    if limit is not None:  # force the path by pairs of tokens
        monkeypatch.setattr(jaccard_join, "boundary", lambda *keys: limit)
    rows = corpus(width * percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).repartition(3)
    found = jaccard_join.similar_documents(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(rows, width, percent)


def test_cost_prefers_pairs_where_lists_are_long(spark):
    token = [(d, 10, k) for d in range(50) for k in range(2)]
    pair = [(d, 10, d) for d in range(50)]
    schema = "doc long, n int, key long"
    assert jaccard_join.boundary(spark.createDataFrame(token, schema), spark.createDataFrame(pair, schema)) == 10
    assert jaccard_join.boundary(spark.createDataFrame(pair, schema), spark.createDataFrame(token, schema)) == 0


def test_repeated_and_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "a b c d e"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(jaccard_join.similar_documents(docs).collect(), key=str)
    assert [tuple(r) for r in found] == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (2, 2, 1), (3, 0, 3)],
                                               key=lambda r: f"Row(doc_id={r[0]}, n_shingles={r[1]}, component_id={r[2]})")
    assert sorted(r.doc_id for r in jaccard_join.keep_one(docs).where("doc_id is not null").collect()) == [1, 1, 3]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0
