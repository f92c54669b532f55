"""Base scores against plain counting, and a proper, better model on held-out texts."""

import collections
import math
import random
import re

from shelfwise.llm.language_model import score_texts


def test_counts_and_held_out_likelihood(spark, monkeypatch):
    from shelfwise.llm import language_model

    monkeypatch.setattr(language_model, "FREQUENT", 50)  # so that both joins are used
    rng = random.Random(6)
    languages = [[f"{c}{i}" for i in range(40)] for c in "abcd"]  # made-up languages: words predict the next ones
    rows = [(i, " ".join(rng.choices(languages[i % 4], k=1500)).upper()) for i in range(400)] + [(500, None), (501, ""), (502, "unseen é b7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 300")).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in rows}
    count = collections.Counter(w for i, t in tokens.items() if i < 300 for w in t)
    n, v = sum(count.values()), len(count)
    for i, t in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(count[w] > 0 for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    held_out = [found[i] for i in range(300, 400)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.2 * sum(r.n_tokens for r in held_out)


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
