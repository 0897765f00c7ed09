"""Vector links against all cosines, on generated vectors."""

import numpy as np
import pytest

from viewcube.llm import vector_dedup


def brute_force(ids, vectors, threshold):
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= threshold
    root = np.array(ids)
    for _ in ids:
        root = np.where(near, root[None], max(ids)).min(axis=1)
    return {i: (int(n) - 1, int(r)) for i, n, r in zip(ids, near.sum(axis=1), root, strict=True)}


@pytest.mark.parametrize("list_size", [60, 10_000])
def test_links_equal_all_cosines(spark, monkeypatch, list_size):
    monkeypatch.setattr(vector_dedup, "LIST_SIZE", list_size)
    monkeypatch.setattr(vector_dedup, "MEMBERS", 50)
    monkeypatch.setattr(vector_dedup, "QUERIES", 70)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(300, 32))
    copies = base[draw.integers(0, 40, 300)] + draw.normal(size=(300, 32)) * draw.choice([0, 0.15, 0.25], (300, 1))
    vectors = np.concatenate([base, copies]) * draw.choice([1e-3, 1, 50], (600, 1))
    ids = draw.permutation(600).tolist()
    odd = [(600, None), (601, [0.0] * 32), (602, [float("nan")] * 32), (603, [None] + [1.0] * 31), (604, [1.0]), (605, [])]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as node", "2 as home")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.similar_vectors(table).collect()}
    wanted = brute_force(ids, vectors, 0.95) | {i: (0, i) for i, _ in odd}
    assert len(got) == 606 and sum(n for n, _ in wanted.values()) > 1000
    assert got == wanted


def test_no_vectors_give_no_rows(spark):
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
