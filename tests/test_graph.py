"""Zone network analytics against brute-force computations."""

from __future__ import annotations

import numpy as np

from farebox.operators import graph as G
from farebox.plans import cleaning_jobs


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.src], idx[e.dst]] += e.w
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = (1 - damping) / n + damping * (
            (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0) + r[out == 0].sum() / n)
        if np.abs(nr - r).max() < 1e-16:
            break
        r = nr
    return {z: r[idx[z]] for z in nodes}


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = G.zone_edges(cleaning_jobs.clean_trips(spark, small_dir))
    got = {r.zone_id: (r.score, r.rank) for r in G.rank_scores(G.pagerank(edges)).collect()}
    want = _dense_pagerank(edges.collect())
    assert set(got) == set(want)
    assert abs(sum(s for s, _ in got.values()) - 1.0) < 1e-9
    for z, s in want.items():
        assert abs(got[z][0] - s) <= 1e-4 * s
    order = sorted(want, key=lambda z: (-got[z][0], z))
    assert [got[z][1] for z in order] == list(range(1, len(order) + 1))


def test_pagerank_handles_dangling_zones(spark):
    # A made-up network: 1 -> 2 -> 3, and 3 has no outgoing trips.
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0)], "src int, dst int, w double")
    got = {r.zone_id: r.score for r in G.pagerank(edges).collect()}
    want = _dense_pagerank(edges.collect())
    for z in want:
        assert abs(got[z] - want[z]) <= 1e-6 * want[z]


def test_connected_groups_match_union_find(spark):
    # Made-up trips forming three separate groups, including a self-loop.
    pairs = [(5, 9), (9, 12), (30, 31), (31, 30), (40, 40), (12, 7), (100, 31)]
    edges = spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "src int, dst int, w double")
    got = {r.zone_id: r.group_id for r in G.connected_groups(edges).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {z: min(y for y in parent if find(y) == find(z)) for z in parent}
    assert got == want
