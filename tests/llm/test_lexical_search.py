"""Rankings against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm import lexical_search as L
from farebox.sources.scratch import Scratch

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain(docs, items, size=10):
    bags = [(doc, Counter(words(text))) for doc, text in docs]
    n = sum(bool(bag) for _, bag in bags)
    total = sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in items:
        ranked = []
        for doc, bag in bags:
            m = 100 - 75 + (75 * sum(bag.values()) * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * bag[t]) // (1000 * bag[t] + 8 * m)) for t in words(text) if t in bag)
            if score > 0 and doc is not None:
                ranked.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(ranked)[:size])]
    return sorted(out)


def found(spark, docs, items, extra=""):
    docs = spark.createDataFrame(docs, "doc_id long, text string" + extra).repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in L.search_documents(docs, items, Scratch(spark, "test")).collect())


def corpus(seed, n):
    draw = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["The", "the", "ÉTÉ", "été", "x1"]
    chance = 1 / np.arange(1, len(vocabulary) + 1)
    pick = lambda k: "-".join(draw.choice(vocabulary, k, p=chance / chance.sum()))
    return ([(i, pick(draw.integers(0, 80))) for i in range(n)], [(i, pick(draw.integers(0, 30))) for i in range(25)])


@pytest.mark.parametrize("terms", [L.QUERY_TERMS, 50])
def test_matches_scoring_everything(spark, monkeypatch, terms):
    monkeypatch.setattr(L, "QUERY_TERMS", terms)
    docs, items = corpus(5, 900)
    docs += [(2_000 + i, docs[7][1]) for i in range(30)] + [(3_000, None), (3_001, ""), (3_002, "w1 " * 50_000)]
    items += [(90, None), (91, "nobody has this"), (92, docs[7][1])]
    assert found(spark, docs, items) == plain(docs, items)


def test_blocks_lose_no_document():
    draw = np.random.default_rng(2)
    impacts = (draw.integers(0, 1_000_000, (3_000, 40)) * (draw.random((3_000, 40)) < 0.2)).astype(np.float32)
    queries = [dict(zip(draw.choice(40, 6, replace=False).tolist(), draw.integers(1, 9_000, 6).tolist()))
               for _ in range(30)]
    searcher = L.Searcher(queries, 40, 10)
    for part in np.array_split(np.arange(3_000), 4):
        searcher.search(part, impacts[part])
    for query, best in zip(queries, searcher.best):
        scores = sum(impacts[:, t].astype(np.int64) * w for t, w in query.items())
        order = np.lexsort((np.arange(3_000), -scores))[:10]
        assert best.docs.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    docs = [(1, "red boat"), (1, "red boat"), (None, "red boat"), (2, "blue boat"), (3, "green tree")]
    items = [(7, "red"), (7, "red"), (8, "")]
    assert found(spark, [(*d, 1, "x") for d in docs], items, ", n int, terms string") == plain(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [(1, None)], [(1, "a")]) == []
