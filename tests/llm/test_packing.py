"""Packing: every word is placed once, no sequence overflows, little room is lost."""

import random

import numpy as np

from shelfwise.llm.packing import pack, pack_documents


def test_every_word_has_one_place(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300, 900])) for i in range(400)] + [(900, None), (901, " \n"), (902, "w " * 1000), (None, "w w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = pack_documents(docs, (64, 128, 256), per_task=300).collect()
    size, sequences = {}, {}
    for r in placed:
        size[r.doc_id] = size.get(r.doc_id, 0) + r.n_words
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.n_words))
    assert size == {i: len(t.split()) for i, t in rows if t and t.split()}
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, length), own in sequences.items():
        ends = 0
        for offset, n in sorted(own):
            assert offset == ends
            ends += n
        assert length == min(c for c in (64, 128, 256) if c >= ends)
    one_length = {r.sequence_id for r in pack_documents(docs, (256,), per_task=300).collect()}
    assert sum(size.values()) <= sum(length for _, length in sequences) <= 256 * len(one_length)
    assert pack_documents(docs.limit(0)).count() == 0


def test_sequences_shrink_to_their_contents():
    sequence, offset, length = pack(np.array([250, 100, 6, 20]), (64, 128, 256))
    assert sequence.tolist() == [0, 1, 0, 1] and offset.tolist() == [0, 0, 250, 100] and length.tolist() == [256, 128]
    assert pack(np.array([60]), (64, 128, 256))[2].tolist() == [64]
