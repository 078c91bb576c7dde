"""Near duplicates against all pairs of word-run sets."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from farebox.llm import near_dedup
from farebox.llm.near_dedup import near_duplicates
from farebox.operators.components import linked
from farebox.sources.scratch import Scratch


def runs(text: str | None, words: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))}


def by_all_pairs(rows, words, percent):
    sets = {i: runs(t, words) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    to = linked(links)
    return sorted((i, len(s), to.get(i, i), to.get(i, i) == i) for i, s in sets.items())


@pytest.mark.parametrize("block", [500_000, 900])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block)
    r = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)] + ["É", "ß", "Ab"]
    rows = []
    for _ in range(12):
        base = r.choices(vocabulary, k=r.randint(20, 120))
        for _ in range(r.randint(1, 14)):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            rows.append(r.choice([" ", "\n", "\t "]).join(copy))
    rows += ["one two", "One  two", "one two three", "", " \n", None, None, "É", "é", "same " * 5_000]
    r.shuffle(rows)
    rows = list(enumerate(rows))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bands string")
    got = sorted(map(tuple, near_duplicates(df, Scratch(spark, "test"), words=4).collect()))
    assert got == by_all_pairs(rows, 4, 80)


def test_repeated_and_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"),
                                (None, None)], "doc_id long, text string")
    got = near_duplicates(df, Scratch(spark, "test")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted([
        "(1, 2, 1, True)", "(1, 2, 1, True)", "(None, 2, 1, False)", "(None, 0, None, True)"])
    assert near_duplicates(df.limit(0), Scratch(spark, "test")).collect() == []
