"""Quality measurements, failure bits and verdicts against plain Python."""

import random
import re
from collections import Counter

from shelfwise.llm import rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
    letter = lambda c: c > "\x7f" or c.isalpha()
    size = lambda chars: len("".join(chars).encode())
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
        "n_letters": sum(map(letter, text)), "n_upper": len(re.findall("[A-Z]", text)),
        "n_plain_words": sum(2 * size(filter(letter, w)) >= size(w) for w in words)}


def failed(m):
    n = m["n_words"]
    return {name for name, fails in {
        "too_few_words": n < 50, "repeated_words": m["n_repeat_words"] > n / 2, "many_symbols": m["n_symbols"] > n / 5,
        "repeated_lines": m["n_dup_lines"] > 0.6 * m["n_lines"], "word_length": not 2 * n <= m["word_chars"] <= 15 * n,
        "mostly_upper_case": m["n_upper"] > m["n_letters"] / 2, "few_plain_words": m["n_plain_words"] < 0.6 * n}.items() if fails}


def made_up_texts():
    rng = random.Random(12)
    kinds = [["über", "plain", "Word", "naïve", "日本"], ["LOUD", "NOISE"], ["a", "b7", "1234", "$$", "<p>|"], ["x" * 25, "é ü"], ["7.5", "3#", "ok"]]
    texts = {0: None, 1: "", 2: " \n\t\n", 3: "same line here\n" * 40, 4: "word " * 20_000}
    for i in range(5, 200):
        words = [w + str(rng.randrange(9)) * (i % 3) for w in rng.choices(sum(rng.sample(kinds, rng.randint(1, 3)), []), k=rng.randrange(1, 160))]
        texts[i] = "".join(w + rng.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\x0b"]) for w in words)
    return texts


def test_ledger_verdicts_and_ablation(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts.items()], "doc_id long, text string, n_words int").repartition(3)
    failures = {}
    for r in rules.quality_verdicts(docs).collect():
        expected = plain_measures(texts[r.doc_id] or "")
        assert {name: r[name] for name in rules.MEASURES} == expected
        failures[r.doc_id] = {rule.name for i, rule in enumerate(rules.RULES) if r.failed_bits >> i & 1}
        assert failures[r.doc_id] == failed(expected)
        assert r.kept == (not failures[r.doc_id])
        assert r.base_failed == bool(failures[r.doc_id] & {"too_few_words", "repeated_words"})
    assert len(failures) == len(texts) and any(not f for f in failures.values())
    table = rules.ablation(rules.rule_ledger(docs), ("prose", 1)).collect()
    assert {r.rule: (r.failed, r.removed_by_it_alone) for r in table} == {
        rule.name: (sum(rule.name in f for f in failures.values()), sum(f == {rule.name} for f in failures.values())) for rule in rules.RULES}
