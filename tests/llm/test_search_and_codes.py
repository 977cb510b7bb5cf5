"""Exact search and code compression of vectors against brute force, on rows built here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from registry_lake.llm import codes, neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, query long, vector string, score double"


def table(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, 1, "x", 0.5) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(700, 16)).round(1)  # coarse, so that many scores are equal
    return np.concatenate([base, np.repeat(base[:2], 300, 0)])


ODD = [(None, [0.5] * 16, 1), (9001, None, 1), (9002, [float("nan")] * 16, 1), (9003, [None] + [0.1] * 15, 2),
       (9004, [float("inf")] + [0.0] * 15, None), (9005, [], 1)]


def best(vectors, query, count):
    x = np.floor(64 * vectors).astype(int)
    score = x @ x[query]
    order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != query][:count]
    return [(query, k + 1, i, score[i]) for k, i in enumerate(order)]


@pytest.mark.parametrize("tile", [(1024, 4096), (16, 100)])
def test_search_equals_brute_force(spark, vectors, monkeypatch, tile):
    monkeypatch.setattr(neighbours, "TILE", tile)
    monkeypatch.setattr(neighbours, "SHARD", 60)
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    monkeypatch.setattr(neighbours, "RANGE", 2)
    monkeypatch.setattr(neighbours, "FAN_IN", 2)
    order = np.random.default_rng(1).permutation(len(vectors)).tolist()
    rows = table(spark, [(i, vectors[i].tolist(), 0) for i in order] + ODD).repartition(5)
    got = neighbours.nearest(rows.where("vec_id % 20 = 0 or vec_id > 9000"), rows, count=7).collect()
    assert sorted(map(tuple, got)) == [r for q in range(0, len(vectors), 20) for r in best(vectors, q, 7)]


def test_search_of_few_repeated_and_no_candidates(spark):
    rows = table(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (2, [1.0, 1.0], 0), (3, [2.0], 0), (4, [0.0, -1.0], 0)])
    got = sorted(map(tuple, neighbours.nearest(rows.where("vec_id < 4"), rows).collect()))
    assert got == [(1, 1, 2, 4096), (1, 2, 2, 4096), (1, 3, 4, 0), (2, 1, 1, 4096), (2, 2, 4, -4096)]
    assert neighbours.nearest(rows.limit(0), rows).count() == 0 == neighbours.nearest(rows, rows.limit(0)).count()


def test_scores_are_exact_at_every_size():
    for size in (1 << 8, 1 << 20, 1 << 30, 1 << 40):
        x = np.random.default_rng(size).integers(-size, size, (5, 6)).astype(float)
        want = [[sum(int(a) * int(b) for a, b in zip(p, q)) for q in x] for p in x]
        limit = 2 ** 63 - 1
        assert neighbours.scores(x, x).astype(object).tolist() == [[max(-limit, min(limit, s)) for s in r] for r in want]


def brute_force_codes(vectors, entries, rounds):
    x = np.floor(1024 * vectors).astype(int).reshape(len(vectors), 4, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    nearest = lambda p: ((x[:, p, None] - books[p][None]) ** 2).sum(2).argmin(1)
    for _ in range(rounds):
        for p in range(4):
            found = nearest(p)
            for e in np.unique(found):
                books[p][e] = x[found == e, p].sum(0) // (found == e).sum()
    code = np.stack([nearest(p) for p in range(4)], 1)
    return books, code, sum(((x[:, p] - books[p][code[:, p]]) ** 2).sum(1) for p in range(4))


@pytest.mark.parametrize("entries, closest", [(256, 24), (30, 5), (3, 24)])
def test_codes_equal_brute_force(spark, vectors, monkeypatch, entries, closest):
    monkeypatch.setattr(codes, "CLOSEST", closest)
    rows = table(spark, [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + ODD[1:]).repartition(4)
    coded, books = codes.compress(rows, entries=entries, rounds=4)
    got = sorted(coded.select("vec_id", "code", "error").collect())
    want_books, code, error = brute_force_codes(vectors, entries, 4)
    assert (books == want_books).all()
    assert [tuple(r["code"]) for r in got] == [tuple(c) for c in code]
    assert [r["error"] for r in got] == error.tolist() and [r["vec_id"] for r in got] == list(range(len(vectors)))


def test_codes_of_a_stored_table(spark, tmp_path):
    rows = [(i, [i / 7, 0.0, 1.0, float(i % 2), 0.3], None if i % 4 else 1) for i in range(40)] + [(3, [3 / 7, 0.0, 1.0, 1.0, 0.3], None)]
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = codes.embedding_codes(spark, str(tmp_path)).toPandas()
    assert len(got) == 41 and (got["code"].str.len() == 8).all()
    assert sorted(set(got["label_error"])) == sorted({got["error"][got["vec_id"] % 4 == 0].sum(), got["error"][got["vec_id"] % 4 > 0].sum()})
    _, books = codes.compress(table(spark, rows))
    assert set(got["codebooks_sha256"]) == {hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()}
    assert codes.compress(table(spark, rows).limit(0))[0].count() == 0
