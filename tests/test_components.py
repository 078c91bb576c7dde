"""Connected components: long chains, stars, loops, nulls and no edges."""

from __future__ import annotations

import random

import pytest

from farebox.operators import components as module
from farebox.operators.components import connected_components
from farebox.sources.scratch import Scratch


@pytest.fixture(params=["in one task", "in rounds"])
def components(spark, request, monkeypatch):
    if request.param == "in rounds":
        monkeypatch.setattr(module, "LAST_EDGES", 3)
    return lambda rows: find(spark, rows)


def find(spark, rows):
    edges = spark.createDataFrame(rows, "a long, b long")
    return {r.node: r.component
            for r in connected_components(edges, Scratch(spark, "test")).collect()}


def test_long_chain_is_one_component(components):
    ids = list(range(150))
    random.Random(1).shuffle(ids)
    assert set(components(list(zip(ids, ids[1:]))).values()) == {0}


def test_separate_groups_loops_and_nulls(components):
    got = components([(5, 3), (3, 5), (5, 9), (7, 7), (9, 9), (None, 1), (2, None),
                             *[(100, i) for i in range(101, 140)]])
    assert {k: v for k, v in got.items() if k < 100} == {3: 3, 5: 3, 9: 3, 7: 7}
    assert {v for k, v in got.items() if k >= 100} == {100}


def test_no_edges(components):
    assert components([]) == {}
