"""Benchmark windows against a plain search, on rows built here."""

import hashlib
import random
import re

from shelfwise.llm import decontamination, queries


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    out = {}
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    found |= own
                    hit |= set(range(k, k + size))
        ids = ",".join(sorted(map(str, found)))
        out[d] = (len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def made_up(short):
    rng = random.Random(5)
    word = lambda: rng.choice(["ab", "Cd", "é", "x1", "qq", "the", "of", "zz", "m", "Ärger"])
    run = lambda n: [word() for _ in range(n)]
    items = [(i, " ".join(run(rng.randrange(10, 40)))) for i in range(12)] + [(90, None), (91, "?!"), (92, "ab " * 30)]
    items += [(100, "unique phrase"), (101, "lonely"), (102, "nine words " * 4 + "end")] if short else []
    docs = [(0, None), (1, ""), (2, "lonely"), (3, "a unique, Phrase; here"), (4, "ab " * 2000)]
    for d in range(5, 60):
        text = run(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            w = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(w) + 1)
            text += w[a:a + rng.randrange(6, 30)] + run(rng.randrange(4))
        docs.append((d, ", ".join(text)))
    return docs, items


def check(spark, tmp_path, short):
    docs, items = made_up(short)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_contamination(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain(docs, items)


def test_equals_plain_search(spark, tmp_path):
    check(spark, tmp_path, short=False)


def test_short_items_and_shuffled_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    check(spark, tmp_path, short=True)


def test_only_clean_documents_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"x {text}", "a"), (2, "w1 w2 w3", "b"), (None, None, "c")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, text)], "item_id long, text string")
    assert {r.item_id for r in decontamination.drop_contaminated(docs, items).collect()} == {"b", "c"}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 3


def test_passage_at_the_end_of_a_very_long_text(spark):
    item = " ".join(f"item{i}" for i in range(25))
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(500_000)) + " " + item)], "doc_id long, text string")
    row = decontamination.contaminated_words(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert (row.n_words, row.items) == (500_025, [7])
    assert {k for s in row.spans for k in range(s.start, s.end)} == set(range(500_000, 500_025))
