"""Manifests against a tree that is hashed level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import manifest as M
from farebox.sources.scratch import Scratch

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root, and for each node the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += [x for j, x in enumerate(nodes[i - i % 3:i - i % 3 + 3]) if j != i % 3]
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def plain(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(r[1], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf(r) for r in by_source[s]]) for s in sources}
    root, above = tree([built[s][0] for s in sources])
    return sorted(((r[0], leaf(r), built[s][0], root, h(*path, *up)) for s, up in zip(sources, above)
                   for r, path in zip(by_source[s], built[s][1])), key=str)


def made(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema).repartition(5)


def checked(spark, rows, now=None, schema=SCHEMA):
    scratch = Scratch(spark, "test")
    manifest = M.build_manifest(made(spark, rows, schema), scratch)
    return M.check_rows(made(spark, now or rows, schema), manifest, scratch).withColumn("proof", M.proof_digest())


def rows_of(counts):
    ids = iter(np.random.default_rng(1).permutation(sum(counts.values())).tolist())
    return [(next(ids), s, "en" if i % 3 else None, i, f"text {i}\né" if i % 5 else None)
            for s, n in counts.items() for i in range(n)]


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 4, None: 2}, {"hot": 2_300, "b": 729, "ü": 28, "": 1, None: 3},
                                    {f"s{i}": 1 + i % 2 for i in range(800)}])
def test_matches_plain_tree(spark, counts):
    rows = rows_of(counts)
    got = checked(spark, rows).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=str) == plain(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_changed_and_unknown_rows_are_not_verified(spark):
    rows = rows_of({"a": 900, "b": 5})
    now = [r if r[0] % 2 else (*r[:4], "changed") for r in rows] + [(-1, "a", None, None, None)]
    for r in checked(spark, rows, now).collect():
        assert r["verified"] == (r["doc_id"] >= 0 and r["doc_id"] % 2 == 1)
        assert r["doc_id"] < 0 or r["folded_root"] is not None


def test_a_few_rows_can_be_checked(spark):
    rows = rows_of({"a": 2_000, "b": 5})
    assert [r["verified"] for r in checked(spark, rows, rows[700:702]).collect()] == [True, True]


def test_repeated_rows_null_ids_long_texts_and_clashing_columns(spark):
    rows = [(1, "a", None, 1, "t"), (1, "a", None, 1, "t"), (1, "b", None, 1, "u"), (None, None, None, None, None),
            (None, None, None, None, None), (2, "a", "en", 9, "long " * 400_000)]
    more = [(*r, "x", 5) for r in rows]
    got = checked(spark, more, schema=SCHEMA + ", tree string, position int").collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=str) == plain(rows)
    assert all(r["verified"] for r in got)


def test_empty_table(spark):
    assert checked(spark, []).collect() == []


def test_every_node_of_a_block_has_its_own_address():
    for levels in range(1, 8):
        at = np.concatenate([M.address(levels, i, np.arange(3 ** i)) for i in range(levels)])
        assert sorted(at) == list(range(M.full_size(levels)))
