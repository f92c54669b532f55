"""The corpus pipeline on made-up documents, with columns named like its own helper columns."""

import random

import corpus_pipeline


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    vocabulary = [word() for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)).capitalize() + "." for _ in range(n // 12))
    junk = lambda: "\n".join("".join(rng.choice("#$%&*<>|=0123") for _ in range(40)) for _ in range(10))
    question, notice = prose(36), prose(96)
    texts = {i: prose(240) for i in range(60)} | {i: junk() for i in range(60, 120)}
    texts[200] = texts[3]  # an exact copy
    texts[201] = texts[4].replace(".", "!", 1)  # a near copy
    texts[202] = prose(120) + "\n" + question + "\n" + prose(120)  # holds a benchmark item
    texts[203], texts[204] = notice + "\n" + prose(120), prose(120) + "\n" + notice  # share a passage
    texts[205] = None
    columns = ["_likely", "_spans", "_word", "_bits", "quality_score"]
    rows = [(i, t, len(t or ""), *columns) for i, t in texts.items()]
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in columns), "documents")
    save([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int", "labels")
    save([("q", question)], "item_id string, text string", "benchmark")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "n_chars", *columns]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good, distinct, cut, clean = kept.values()
    assert set(texts) - set(good) == set(range(60, 120))
    assert set(good) - set(distinct) == {200, 201}
    assert set(cut) - {205} == set(distinct) - {205}
    assert notice in cut[203].text and len(cut[204].text.split()) < 140 and cut[204].n_chars == len(cut[204].text)
    assert set(cut) - set(clean) == {202}
    assert all(r.quality_score == "quality_score" for r in clean.values())
