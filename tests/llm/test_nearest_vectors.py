"""Nearest vectors against a search through all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm import nearest_vectors as nv


def _brute_force(queries, candidates, k):
    wanted = {}
    for q, x in queries:
        scored = [(-float((np.asarray(x, float) * y).sum()), c) for c, y in candidates if c != q and len(y) == len(x)]
        wanted[q] = [c for _, c in sorted(scored)[:k]]
    return wanted


@pytest.mark.parametrize("kind", ["float", "double"])
def test_neighbours_equal_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(nv, "CANDIDATE_ROWS", 64)  # many blocks in one task
    monkeypatch.setattr(nv, "QUERY_ROWS", 16)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(700, 24)) * rng.choice([1e-3, 1, 50], (700, 1))).astype(np.float32)
    vectors[200:500] = vectors[3]  # one vector in many copies
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rng.normal(size=5).astype(np.float32).tolist(), "x", 1) for i in range(4)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [1.0] * 23 + [None]), (None, [1.0] * 24),
           (2080, [float("inf")] + [0.0] * 23), (2100, [])]
    table = spark.createDataFrame([*rows, *((i, v, "x", 1) for i, v in odd)], f"vec_id long, embedding array<{kind}>, score string, rank int")
    found = nv.nearest_vectors(table.where("vec_id % 20 = 0"), table, k=7).collect()
    wanted = _brute_force([r[:2] for r in rows if r[0] % 20 == 0], [r[:2] for r in rows], 7)
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(got[r.query_id])
    assert got == {q: c for q, c in wanted.items() if c}
    exact = {r[0]: np.asarray(r[1], float) for r in rows}
    assert all(r.score == pytest.approx(exact[r.query_id] @ exact[r.vec_id], rel=1e-12, abs=1e-12) for r in found)


def test_repeated_keys_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0, 5.0])], schema)
    found = nv.nearest_vectors(table.where("vec_id = 1"), table).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 3, 5.0), (2, 2, 1.0), (3, 2, 1.0)]
    assert nv.nearest_vectors(table.limit(0), table).count() == 0
    assert nv.nearest_vectors(table, table.limit(0)).count() == 0


def test_codes_bound_the_error():
    rng = np.random.default_rng(2)
    a, b = (nv.quantise(np.arange(50), rng.normal(size=(50, 1500))) for _ in range(2))
    near = nv.code_products(a, b) * a.scale[:, None] * b.scale
    bound = a.length[:, None] * b.error + a.error[:, None] * (b.length + b.error)
    assert (np.abs(near - a.vectors @ b.vectors.T) <= bound).all() and bound.max() < 0.02 * (a.length[:, None] * b.length).max()
