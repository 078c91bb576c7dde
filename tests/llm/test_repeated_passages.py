"""Repeated passages against a search for every window; suffix arrays against sorting."""

from __future__ import annotations

import random

import pytest

from farebox.llm.repeated_passages import remove_repeats
from farebox.llm.suffix_sorting import suffix_array
from farebox.sources.scratch import Scratch


def test_suffix_arrays_match_sorted_suffixes():
    r = random.Random(1)
    for _ in range(3000):
        text = bytes(r.choices(b"\1abc"[:r.randint(1, 4)], k=r.randint(0, 50))) + b"\0"
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def by_every_window(rows):
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for a in range(len(data[i]) - 49):
            first.setdefault(data[i][a:a + 50], i)
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for a in range(len(d) - 49):
            if first[d[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        out[i] = (len(d), sum(gone), bytes(c for c, g in zip(d, gone) if not g),
                  len([x for x in bytes(gone).split(b"\0") if x]))
    return out


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_matches_search_for_every_window(spark, crowded):
    r = random.Random(5)
    line = lambda n: "".join(r.choices("abcdé \0\1z\n", k=n))
    common = [line(r.randint(30, 90)) for _ in range(6)]
    rows = []
    for i in range(150):
        text = "".join(r.choice([line(r.randint(0, 80)), r.choice(common)]) for _ in range(r.randint(0, 6)))
        rows.append(text)
        if r.random() < 0.3 and text:
            at = r.randrange(len(text))
            rows.append(text[:at] + r.choice(["", "é", line(3)]) + text[at:])
    rows += [None, "", "x" * 49, "x" * 50, "x" * 700, "ab" * 400, "y" + "ab" * 300, rows[3], rows[3]]
    r.shuffle(rows)
    rows = [(i * 3, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {x.doc_id: (x.n_bytes, x.n_removed, bytes(x.kept), len(x.spans))
           for x in remove_repeats(df.repartition(5), Scratch(spark, "test"), crowded).collect()}
    assert got == by_every_window(rows)


def test_missing_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "z" * 60), (4, "z" * 60)], "doc_id long, text string")
    assert sorted(x.n_removed for x in remove_repeats(df, Scratch(spark, "test")).collect()) == [0, 0]
    assert remove_repeats(df.limit(0), Scratch(spark, "test")).collect() == []


def test_repeated_rows_come_back_once_each(spark):
    text = " ".join(f"word{i}" for i in range(20))
    df = spark.createDataFrame([(1, text), (2, text), (2, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeats(df, Scratch(spark, "test")).collect())
    assert got == [(1, 0)] + [(2, len(text))] * 3
