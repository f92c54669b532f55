"""License phrases against a plain search, on rows built here."""

import random
import re

from shelfwise.llm import queries

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def test_phrases_equal_plain_search(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["cc", "by", "CC-BY", "general", "public", "License", "all\nrights", "reserved.", "é", "other", "rights"]
    docs = [(0, None), (1, ""), (2, "cc by cc by"), (3, "x " * 3000 + "All rights reserved")]
    docs += [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(120)))) for i in range(4, 80)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.license_scan(spark, str(tmp_path)).collect()}
    assert len(found) == len(docs)
    for i, text in docs:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(k, label) for p, label in PHRASES.items() for k in range(len(w)) if tuple(w[k:k + len(p)]) == p]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(at), ",".join(sorted({x for _, x in at}))), i
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(","))


def test_reworded_statement_is_found(spark):
    from shelfwise.llm.licenses import license_statements

    rows = [(1, "foo bar released today under an MIT style license foo"), (2, "a license to release fish")]
    found = {r.doc_id: {f.label for f in r.found} for r in license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: {"mit"}, 2: set()}


def test_long_statements_are_found_wherever_they_stand(spark):
    from shelfwise.llm.licenses import TEMPLATES, Template, license_statements

    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    templates = [*TEMPLATES, Template("house", " ".join(words))]
    rows = []
    for i in range(40):
        told = words if i % 2 else rng.sample(words, 40)  # whole, or two thirds of it
        rows.append((i, " ".join(["other"] * rng.randrange(200) + told + ["text"] * rng.randrange(200))))
    mit = next(t.text for t in TEMPLATES if t.label == "mit" and len(t.text) > 100)
    rows.append((100, "x " * 77 + mit.replace("copies", "duplicates").capitalize()))
    found = license_statements(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()
    assert {r.doc_id: {f.label for f in r.found} for r in found} == {i: {"house"} if i % 2 else set() for i in range(40)} | {100: {"mit"}}
