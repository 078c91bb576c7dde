"""Repeated lines against a plain count of who holds which line."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from farebox.llm import perfect_hash
from farebox.llm.line_dedup import drop_repeated_lines
from farebox.llm.membership import possibly_among, surely_not_among
from farebox.sources.scratch import Scratch

BLANK = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))


def plain(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out)


def found(spark, rows, schema="doc_id long, text string"):
    df = spark.createDataFrame(rows, schema).repartition(5)
    return [tuple(r) for r in drop_repeated_lines(df, Scratch(spark, "test")).collect()]


def test_matches_plain_count(spark):
    draw = np.random.default_rng(3)
    lines = [f"line number {i}" for i in range(40)] + [
        "LINE NUMBER 3", "  line number 5\r", "short", "ñandú ñand", "ñandú ñan", "", " line number 7",
        "common to all of them"]
    rows = [(i, "\n".join(draw.choice(lines, draw.integers(0, 9)))) for i in range(200)]
    rows += [(500 + i, "common to all of them\nown line of " + str(i)) for i in range(100)]
    rows += [(900, None), (901, ""), (902, "common to all of them\n" * 30_000), (903, "é" * 300_000), (904, "é" * 300_000)]
    assert sorted(found(spark, rows)) == plain(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "a line that repeats\nanother line"
    rows = [(1, text, "x", 1), (1, text, "y", 2), (2, text, None, 3), (2, text, None, 3), (None, text, None, 4)]
    got = found(spark, rows, "doc_id long, text string, lost string, sender int")
    assert sorted(got, key=str) == sorted(
        [(1, 2, 0, text)] * 2 + [(2, 2, 2, "")] * 2 + [(None, 2, 0, text)], key=str)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_rare_repeats_can_stay(spark):
    rows = [(i, "in three documents\n" + ("in two documents" if i < 2 else "")) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_repeated_lines(df, Scratch(spark, "test"), min_documents=3).orderBy("doc_id").collect()
    assert [r["n_dropped"] for r in got] == [0, 1, 1]


@pytest.mark.parametrize("n", [0, 1, 2, 5_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 2), np.uint64)
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.indexes(levels, keys)) == list(range(n))


def test_membership_filter_loses_no_wanted_row(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    wanted = rows.where("doc_id % 97 = 0")
    near = {r[0] for r in possibly_among(rows, wanted).collect()}
    assert near >= {r[0] for r in wanted.collect()} and len(near) < 400
    assert {r[0] for r in surely_not_among(rows, wanted).collect()} == set(range(20_000)) - near
