"""Source mixing: targets against repeated resharing, budgets against the sums taken."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from farebox.llm.mixing import fit_lengths, mix_sources


def targets_by_resharing(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total, rest = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= 3 * sizes[s]:
                rest += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.remove(s)
        left = rest
    return target


@pytest.mark.parametrize("seed", range(6))
def test_fit_reaches_the_nearest_sum(seed):
    r = random.Random(seed)
    lengths = np.array(sorted(r.sample(range(3, 60), 5)))
    counts = np.array([r.randint(1, 3) for _ in lengths])
    sums = {sum(n * x for n, x in zip(lengths, c))
            for c in itertools.product(*(range(n + 1) for n in counts))}
    for budget in range(0, int((lengths * counts).sum()), 7):
        taken = fit_lengths(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all()
        assert abs(int((taken * lengths).sum()) - budget) == min(abs(x - budget) for x in sums)


def test_large_budget_is_met_exactly():
    lengths = np.array([1, 40, 900, 2_000_000])
    taken = fit_lengths(lengths, np.array([500, 9000, 3000, 3]), 4_321_987)
    assert int((taken * lengths).sum()) == 4_321_987


def test_all_lengths_have_the_same_share():
    r = np.random.default_rng(3)
    lengths = np.sort(r.choice(np.arange(20, 900), 360, replace=False))
    counts = r.integers(1, 3, 360)
    budget = int((lengths * counts).sum() * 0.53)
    draws = [fit_lengths(lengths, counts, budget, seed) for seed in range(40)]
    assert all(int((d * lengths).sum()) == budget for d in draws)
    for part in np.array_split(np.arange(360), 6):
        shares = [d[part].sum() / counts[part].sum() for d in draws]
        assert abs(np.mean(shares) - 0.53) < 0.04, shares
    assert len({d.tobytes() for d in draws}) == 40


def test_mix_meets_targets_and_repeats(spark):
    r = random.Random(4)
    words = lambda n: " \t".join(["w"] * n)
    rows = [(i, words(r.randint(1, 90)), r.choice(["a", "b", "b", "b", "é", None]), "x")
            for i in range(900)]
    rows += [(1000 + i, words(50), "hot", "x") for i in range(700)]
    rows += [(5000, None, "a", None), (5001, "", None, None), (5002, words(4), "tiny", None),
             (5003, None, "silent", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = {x.doc_id: x for x in mix_sources(df).collect()}
    again = {x.doc_id: x for x in mix_sources(df.repartition(7)).collect()}
    assert got == again and len(got) == len(rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    sizes: dict = {}
    for i, _, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + size[i]
    want = targets_by_resharing(sizes)
    for source in sizes:
        own = [got[i] for i, _, s, _ in rows if s == source]
        assert all(x.size == size[x.doc_id] and x.source_size == sizes[source] for x in own)
        assert all(x.taken <= 3 * x.size and x.taken == x.size * x.copies for x in own)
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(x.taken for x in own) - want[source]) <= (25 if source == "hot" else 2)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(df).collect() == []
