import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import vector_codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, codes string, place string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, "own", "own") for i, v in zip(ids, vectors, strict=True)], SCHEMA).repartition(5)


def made_up(n, width, seed=7):
    near = np.random.default_rng(seed).normal(size=(6, width))
    noise = np.random.default_rng(seed + 1).normal(size=(n, width)) * 0.2
    return (near[np.arange(n) % 6] + noise).astype(np.float32)


@pytest.mark.parametrize("spread", [3, 1000])
def test_search_finds_the_lowest_of_the_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (4, 16, 3))
    entries[:, 9] = entries[:, 2]  # equal entries
    points = rng.integers(-spread, spread, (500, 4, 3))
    apart = ((points[:, :, None] - entries[None]) ** 2).sum(-1)
    entry, distance = vector_codes.nearest(points, vector_codes.with_neighbours(entries))
    assert (entry == apart.argmin(2)).all() and (distance == apart.min(2)).all()


def test_codes_equal_a_plain_calculation(spark):
    vectors = made_up(200, 8)
    x = np.floor(vectors.astype(float) * 4096).astype(np.int64).reshape(200, 4, 2)
    entries = x[:5].transpose(1, 0, 2).copy()
    for last in (False, False, False, True):
        code = ((x[:, :, None] - entries[None]) ** 2).sum(-1).argmin(2)
        if not last:
            for p in range(4):
                for k in set(code[:, p]):
                    own = x[code[:, p] == k, p]
                    entries[p, k] = own.sum(0) // len(own)
    rows, books = vector_codes.compress(table(spark, vectors.tolist()), parts=4, size=5, rounds=3)
    assert (books.entries == entries).all()
    got = {r["vec_id"]: r for r in rows.collect()}
    assert [got[i]["codes"] for i in range(200)] == code.tolist()
    assert got[0]["place"] == "own"
    restored = {r["vec_id"]: r["vector"] for r in vector_codes.decoded(rows, books).collect()}
    errors = [((np.array(restored[i]).reshape(4, 2) * 4096 - x[i]) ** 2).sum() for i in range(200)]
    assert errors == [got[i]["error"] for i in range(200)]


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0], [1.0, 2.0], [3e38, 0.0]]
    ids = [*range(6), None, 9, 9]
    codes, _ = vector_codes.compress(table(spark, odd, ids))
    rows, found = whitening.whiten(table(spark, odd, ids))
    assert codes.count() == rows.count() == found.n == 3
    assert {len(r["codes"]) for r in codes.collect()} == {8}


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_few_vectors(spark, vectors):
    usable = sum(bool(v) for v in vectors)
    codes, _ = vector_codes.compress(table(spark, vectors))
    rows, found = whitening.whiten(table(spark, vectors))
    assert [r["error"] for r in codes.where(F.size("codes") > 0).collect()] == [0] * usable
    assert rows.where(F.size("whitened") > 0).isEmpty() and found.identity_error == 0


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = made_up(3000, 6) * np.array([1, 5, 1, 1, 9, 1], np.float32)
    vectors[:, 5] = vectors[:, 0]  # a direction without variance
    rows, found = whitening.whiten(table(spark, vectors.tolist()), components=5)
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    apart = 3000 * x - x.sum(0)
    share, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    got = sorted(rows.collect(), key=lambda r: r["vec_id"])
    assert [r["deviation"] for r in got] == (apart ** 2).sum(1).tolist()
    plain = apart / 3000 @ directions[:, ::-1][:, :5] / np.sqrt(share[::-1][:5])
    whitened = np.array([r["whitened"] for r in got])
    assert np.allclose(np.abs(whitened), np.abs(plain), atol=1e-9)
    assert np.allclose(found.explained, share[::-1][:5] / share.sum())
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-9) and found.identity_error < 1e-9
