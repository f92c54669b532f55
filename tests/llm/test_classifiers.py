"""Held-out accuracy of the text classifiers on made-up texts, and line labels against all labelings."""

import itertools
import random

import numpy as np

from shelfwise.llm import line_quality, toxicity


def invented(rng, n):
    return ["".join(rng.choice(["ba", "do", "ki", "lu", "me", "ra", "so", "ti"]) for _ in range(rng.randint(2, 4))) for _ in range(n)]


def misspelt(rng, word):
    i = rng.randrange(1, len(word) - 1)
    return rng.choice([word[:i] + word[i + 1:], word[:i] + word[i] + word[i:], word[:i] + rng.choice("xyz013") + word[i + 1:]])


def test_unseen_misspellings_of_toxic_words(spark):
    rng = random.Random(21)
    common, rude = invented(rng, 400), ["grumpfwit", "snazzlehog", "vexnurgle", "plonkfrizz"]  # made-up insults
    texts = {}
    for i in range(800):
        words = rng.choices(common, k=rng.randint(20, 80))
        if i % 2:
            for k in rng.sample(range(len(words)), 4):
                insult = rng.choice(rude)
                words[k] = insult if i < 600 else misspelt(rng, insult)
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([*texts.items(), (900, None), (901, "")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id < 600"), labels)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(score) == 802 and all(0 <= s <= 1 for s in score.values()) and score[900] == score[901]
    assert np.mean([(score[i] >= 0.5) == i % 2 for i in range(600, 800)]) >= 0.95


def test_quality_of_held_out_texts(spark):
    rng = random.Random(22)
    words = invented(rng, 300)
    good = lambda: " ".join(rng.choices(words, k=rng.randint(12, 30))).capitalize() + "."
    bad = lambda: rng.choice(["home | login | cart", "$$$ 50% OFF $$$", "click >> here <<", "1 2 3 4 5 6 7"]) + " |" * rng.randrange(3)
    texts = {i: "\n".join((good if rng.random() < (0.9, 0.1)[i % 2] else bad)() for _ in range(rng.randint(5, 25))) for i in range(500)}
    docs = spark.createDataFrame([*texts.items(), (900, None), (901, "\n \n")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    field = line_quality.train_quality(docs.where("doc_id < 300"), labels)
    score = {r.doc_id: r.quality_score for r in line_quality.score_quality(docs, field).collect()}
    assert len(score) == 502 and all(0 <= s <= 1 for s in score.values()) and score[900] == score[901]
    assert np.mean([(score[i] >= 0.5) == 1 - i % 2 for i in range(300, 500)]) >= 0.95


def test_line_marginals_equal_sums_over_all_labelings():
    rng, first, stay = np.random.default_rng(3), np.array([0, 1, 1, 6, 9]), 0.8
    emit = rng.normal(0, 2, 9)
    good, same = line_quality.marginals(emit, stay, first)
    for a, b in itertools.pairwise(first):
        labelings = np.array(list(itertools.product([0, 1], repeat=b - a)))
        alike = labelings[:, 1:] == labelings[:, :-1]
        weight = np.exp(labelings @ emit[a:b] + stay * alike.sum(axis=1))
        assert np.allclose(good[a:b], weight @ labelings / weight.sum())
        assert np.allclose(same[a:max(a, b - 1)], weight @ alike / weight.sum())
