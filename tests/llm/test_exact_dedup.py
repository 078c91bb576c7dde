"""Exact copies against a plain grouping of the same rows; Golomb codes round trip."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from farebox.llm.exact_dedup import exact_copies, golomb_decode, golomb_encode
from farebox.sources.scratch import Scratch


@pytest.mark.parametrize("values", [[], [0], [5], [0, 1, 2, 3], [7, 2**40, 2**55 + 3],
                                    sorted(set(np.random.default_rng(1).integers(0, 2**56, 999)))])
def test_golomb_codes_round_trip(values):
    values = np.array(values, np.int64)
    k, quotients, remainders = golomb_encode(values)
    assert golomb_decode(len(values), k, quotients, remainders).tolist() == values.tolist()


def decide(spark, rows, schema="doc_id long, text string, kept string"):
    df = spark.createDataFrame(rows, schema).repartition(4)
    return sorted((tuple(r) for r in exact_copies(df, Scratch(spark, "test")).collect()),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1] is None))


def test_matches_plain_grouping(spark):
    texts = ["a b", "a b ", "A b", "", None, "long " * 40_000, "é", "é", "x\0y"]
    rows = [(i, texts[i * i % len(texts)], "other column") for i in range(60)]
    rows += [(100 + i, "hot", None) for i in range(50)] + [(999, "alone", None)]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)
    assert decide(spark, rows) == want


def test_null_ids_and_repeated_rows_share_a_decision(spark):
    got = decide(spark, [(None, "t", ""), (3, "t", ""), (3, "t", ""), (None, "u", "")])
    assert [r[:4] for r in got] == [(3, 3, 3, True), (3, 3, 3, True),
                                    (None, 3, 3, False), (None, None, 1, True)]


def test_empty_table(spark):
    assert decide(spark, []) == []
