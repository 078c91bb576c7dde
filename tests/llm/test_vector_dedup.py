"""Near-duplicate vectors against all pairs of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm import vector_dedup
from farebox.llm.vector_dedup import near_vectors
from farebox.operators.components import linked
from farebox.sources.scratch import Scratch


@pytest.mark.parametrize("block", [4096, 40])
def test_finds_nearly_all_links_and_no_others(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", block)
    r = np.random.default_rng(2)
    base = r.standard_normal((60, 16))
    rows = np.repeat(base, 12, axis=0) + 0.22 * r.standard_normal((720, 16))
    rows = np.vstack([rows, np.repeat(base[:1], 90, axis=0), 3 * rows[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    data = [(i, v.tolist(), i) for i, v in enumerate(rows)]
    data += [(5000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, copies int")
    got = {x.vec_id: x for x in near_vectors(df, Scratch(spark, "test")).collect()}
    assert len(got) == len(data)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    n = np.array([got[i].n_links for i in range(len(rows))])
    assert (n <= alike.sum(axis=1)).all() and n.sum() >= 0.97 * alike.sum()
    to = linked(zip(*map(np.ndarray.tolist, np.nonzero(alike))))
    same = sum(got[i].component_id == to.get(i, i) for i in range(len(rows)))
    assert same >= 0.97 * len(rows)
    for i in range(5000, 5000 + len(odd)):
        assert tuple(got[i]) == (i, 0, i, True)


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(x) for x in near_vectors(df, Scratch(spark, "test")).collect()] == [(1, 0, 1, True)]
    assert near_vectors(df.limit(0), Scratch(spark, "test")).collect() == []


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 0.01, 0.0]),
            (4, [0.5, 0.5]), (5, [0.5, 0.5]), (6, [0.5, 0.51]), (7, [-1.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df, Scratch(spark, "lengths")).collect()}
    assert got == {1: (1, 1), 2: (0, 2), 3: (1, 1), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}


def test_links_near_the_bound_count_at_both_ends(spark):
    draw = np.random.default_rng(12)
    first = draw.standard_normal((1_500, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away = draw.standard_normal(first.shape)
    away -= (away * first).sum(axis=1, keepdims=True) * first
    second = 0.951 * first + np.sqrt(1 - 0.951 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), Scratch(spark, "test")).collect()}
    pairs = [(got[i], got[i + 1_500]) for i in range(1_500)]
    assert all(a == b == (1, i) or (a, b) == ((0, i), (0, i + 1_500)) for i, (a, b) in enumerate(pairs))
    assert sum(a[0] for a, _ in pairs) > 0.95 * len(pairs)


def test_equal_rows_are_one_vector(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), Scratch(spark, "test"))
    assert sorted((r.vec_id, r.n_links) for r in got.collect()) == [(1, 1), (1, 1), (2, 1)]
