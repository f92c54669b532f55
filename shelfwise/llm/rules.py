"""Quality rules kept as a ledger of failure bits.

Each text is measured once and every rule is evaluated once; the ledger stores
the measurements and one bit per failed rule.  Policies are versioned sets of
rules: applying one, or asking what a rule alone removes, is a bitwise test on
the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words as W

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters",
            "n_upper", "n_plain_words"]

#: Symbols that mark-up, tables and noise are full of.
SYMBOLS = "#*$%&|<>"

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = UPPER.copy()
LETTER[97:123] = LETTER[128:] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(SYMBOLS.encode())] = True
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[10] = False


class Rule(NamedTuple):
    """A rule's name and the condition, on the measurements, under which a text fails it."""

    name: str
    fails: str


#: The position of a rule is its bit in the ledger: append new rules, never reorder them.
RULES = [
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "n_symbols > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.6 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("mostly_upper_case", "n_upper > 0.5 * n_letters"),
    Rule("few_plain_words", "n_plain_words < 0.6 * n_words"),
]

#: Policies by name and version; a published version never changes.
POLICIES = {
    ("base", 1): ["too_few_words", "repeated_words"],
    ("prose", 1): [rule.name for rule in RULES],
}


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.chunks(batches):
        data, offsets = W.buffer_of(batch.column("text"))
        words = W.spans(data, offsets, W.NOT_SPACE)
        counts = np.diff(words.first)
        by_byte = lambda flags: W.per_text(flags.astype(np.int64), offsets)
        letters = np.concatenate([[0], np.cumsum(LETTER[data], dtype=np.int64)])
        plain = 2 * (letters[words.end] - letters[words.start]) >= words.end - words.start
        lines = W.spans(data, offsets, NOT_NEWLINE)
        filled = np.concatenate([[0], np.cumsum(W.NOT_SPACE[data], dtype=np.int64)])
        told = filled[lines.end] > filled[lines.start]
        start, end, text = lines.start[told], lines.end[told], lines.text[told]
        n_lines = np.bincount(text, minlength=batch.num_rows)
        values = [
            counts,
            by_byte(W.NOT_SPACE[data] & ((data & 0xC0) != 0x80)),
            by_byte(SYMBOL[data]),
            n_lines - distinct_per_text(W.span_hashes(data, start, end, W.SAME), text, batch.num_rows),
            repeated_words(W.span_hashes(data, words.start, words.end, W.SAME), words),
            n_lines,
            by_byte(LETTER[data] & ((data & 0xC0) != 0x80)),
            by_byte(UPPER[data]),
            W.per_text(plain.astype(np.int64), words.first),
        ]
        kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*kept, *(pa.array(v, pa.int64()) for v in values)], names=[*names, *MEASURES])


def distinct_per_text(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=n)


def repeated_words(hashes: np.ndarray, words: W.Spans, n: int = 3) -> np.ndarray:
    """Words of each text in runs of n words that the text has twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= n:
        inside = np.flatnonzero(W.within(words, n))
        keys = W.gram_hashes(hashes, n)[inside] ^ W.mix(words.text[inside].astype(np.uint64) + W.U(1))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            hit = inside[twice[at] == keys]
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + n, -1)
    return W.per_text((np.cumsum(covered[:-1]) > 0).astype(np.int64), words.first)


def rule_ledger(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id, the measurements, and `failed_bits` with bit i set if it fails rules[i].

    Null and empty texts measure 0 everywhere.  Rows are independent, so repeated
    documents and null ids are simply measured again; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {key}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = F.lit(0).cast("bigint")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return measured.withColumn("failed_bits", bits)


def policy_mask(policy: tuple[str, int], rules: list[Rule] = RULES) -> int:
    """The bits of the rules that a policy version applies."""
    wanted = set(POLICIES[policy])
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in wanted)


def fails_policy(policy: tuple[str, int], rules: list[Rule] = RULES) -> Column:
    """Whether a ledger row fails any rule of the policy version."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("bigint")) != 0


def ablation(ledger: DataFrame, policy: tuple[str, int], rules: list[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule removes.

    Documents are first counted by their failure bits, at most one row for each
    combination of rules, so the second step handles few rows at any scale.
    """
    mask = policy_mask(policy, rules)
    combos = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")).agg(
        F.count("*").alias("n"))
    chosen = [(i, r) for i, r in enumerate(rules) if mask >> i & 1]
    table = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                                for i, r in chosen)))
    failing = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (combos.select("bits", "n", table.alias("r"))
            .groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(failing, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0))
                 .alias("removed_by_it_alone")))


def quality_verdicts(docs: DataFrame, policy: tuple[str, int] = ("prose", 1)) -> DataFrame:
    """The ledger with `base_failed` (policy base 1) and `kept`: it passes both base 1 and `policy`."""
    ledger = rule_ledger(docs)
    return (ledger.withColumn("base_failed", fails_policy(("base", 1)))
            .withColumn("kept", ~fails_policy(("base", 1)) & ~fails_policy(policy)))
