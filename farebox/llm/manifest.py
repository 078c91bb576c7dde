"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves.  The leaves of one source, in order of doc_id, form a tree in
which every three neighbours are hashed together, and the roots of all sources
form another one above them.

Trees are cut into blocks of six levels.  A task hashes one block at a time,
and the roots of the blocks are the leaves of the next round, so the number of
rounds grows with the logarithm of the table.  Within a block, nodes lie in van
Emde Boas order: the upper half of the levels first, then each subtree below
it, and every part is laid out in the same way.  A walk from a leaf to the root
so stays within a few short stretches, whatever the size of a cache line, and a
node's place follows from its level and number alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import grouped
from farebox.sources.scratch import Scratch

WIDTH, BLOCK_LEVELS = 3, 6
BLOCK = WIDTH ** BLOCK_LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the roots of all sources; a source's own tree is never called so.
ABOVE_SOURCES = ""
STEP = "struct<before:string,after:string>"


class Manifest(NamedTuple):
    """Two tables that can be stored and read again.

    leaves  tree, position, doc_id, nth (among the rows of that doc_id), leaf
    blocks  tree, level, block, n (nodes of the tree on that level), nodes, top,
            and up_tree, up_level, up_block, place: where top is a leaf further up
    """
    leaves: DataFrame
    blocks: DataFrame


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or a dash for null."""
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(value, columns)), 256)


def full_size(levels: int) -> int:
    """Nodes of a complete tree with ``levels`` levels."""
    return (WIDTH ** levels - 1) // (WIDTH - 1)


def address(levels: int, level: int, number: np.ndarray) -> np.ndarray:
    """Where nodes lie in a tree of ``levels`` levels, by their level from the root and number in it."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if level < upper:
        return address(upper, level, number)
    subtree, inner = np.divmod(number, WIDTH ** (level - upper))
    return (full_size(upper) + subtree * full_size(levels - upper)
            + address(levels - upper, level - upper, inner))


def block_levels(n: int) -> int:
    """Levels of each block in a tree whose leaves number ``n``, the leaves included."""
    height = 0
    while WIDTH ** height < min(n, BLOCK):
        height += 1
    return height + 1


def on_level(present: int, levels: int, level: int) -> int:
    """How many nodes a block has on a level when it has ``present`` leaves."""
    return -(-present // WIDTH ** (levels - 1 - level))


def build_nodes(leaves: list[str], n: int) -> np.ndarray:
    """All digests of a block, in van Emde Boas order, 32 bytes each."""
    levels = block_levels(n)
    nodes = np.zeros(full_size(levels), "V32")
    digests = leaves
    for level in reversed(range(levels)):
        if level < levels - 1:
            digests = [sha256("".join(digests[i:i + WIDTH]).encode()).hexdigest()
                       for i in range(0, len(digests), WIDTH)]
        nodes[address(levels, level, np.arange(len(digests)))] = np.frombuffer(
            bytes.fromhex("".join(digests)), "V32")
    return nodes


def sibling_steps(nodes: np.ndarray, n: int, block: int, leaves: np.ndarray,
                  above: list[dict[str, str]]) -> pa.ListArray:
    """For each of the ``leaves`` of a block, the digests before and after its path, up to the root.

    ``above`` has the steps from the block's top on, which all its leaves share.
    """
    levels = block_levels(n)
    steps, chosen = [], []
    for level in reversed(range(1, levels)):
        count = on_level(min(BLOCK, n - block * BLOCK), levels, level)
        own = [x.tobytes().hex() for x in nodes[address(levels, level, np.arange(count))]]
        chosen.append(len(steps) + leaves // WIDTH ** (levels - 1 - level))
        steps += [("".join(own[i - i % WIDTH:i]), "".join(own[i + 1:i - i % WIDTH + WIDTH]))
                  for i in range(count)]
    for step in above:
        chosen.append(np.full(len(leaves), len(steps)))
        steps.append((step["before"], step["after"]))
    before, after = zip(*steps) if steps else ((), ())
    both = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                      ["before", "after"])
    order = np.stack(chosen, axis=1).ravel() if chosen else np.zeros(0, np.int64)
    ends = np.arange(len(leaves) + 1) * len(chosen)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), both.take(pa.array(order, pa.int64())))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in grouped(batches, ["tree", "block"]):
        n = rows.column("n")[0].as_py()
        nodes = build_nodes(rows.column("digest").to_pylist(), n)
        yield pa.record_batch({
            "tree": rows.column("tree")[:1].combine_chunks(), "block": rows.column("block")[:1].combine_chunks(),
            "n": pa.array([n], pa.int64()), "nodes": pa.array([nodes.tobytes()], pa.binary()),
            "top": pa.array([nodes[0].tobytes().hex()], pa.string())})


def _positions(nodes: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``nodes`` with position, from 0 within each tree, and n, the tree's number of nodes.

    Rows are sorted over many tasks, and each task's rows are shifted by what
    the tasks before it hold, so that a tree may have any share of them.
    """
    placed = scratch.store(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                           .withColumn("place", F.monotonically_increasing_id())
                           .withColumn("part", F.shiftright("place", 33)))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    shifts = parts.select("tree", "part", F.sum("size").over(tree).alias("n"),
                          (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("start")).alias("shift"))
    return (placed.join(shifts, ["tree", "part"])
            .withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def _blocks(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """All blocks of the trees whose leaves are ``nodes`` (tree, position, n, digest)."""
    built, keys = [], ["tree", "block"]
    while True:
        blocks = scratch.store(
            nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).repartition(*keys)
            .sortWithinPartitions(*keys, "position").mapInArrow(
                _build, "tree string, block long, n long, nodes binary, top string")
            .withColumn("level", F.lit(len(built))))
        built.append(blocks)
        unfinished = blocks.where(F.col("n") > BLOCK)
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, built)
        nodes = unfinished.select("tree", F.col("block").alias("position"),
                                  F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"))


def _placed(blocks: DataFrame, tree: Column, level: Column, position: Column) -> DataFrame:
    """``blocks`` with the place of their tops among the leaves of a tree."""
    return blocks.withColumns({"up_tree": tree, "up_level": level, "up_block": F.floor(position / BLOCK),
                               "place": position % BLOCK})


def _nth(rows: DataFrame, digest: str) -> DataFrame:
    """``rows`` with nth, which tells those with the same doc_id apart."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))


def build_manifest(docs: DataFrame, scratch: Scratch, columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """The manifest of ``docs`` (doc_id, source, ...), with a digest over ``columns`` of each row.

    Leaves stand in order of doc_id (null first, then by digest) within their
    source, and sources in order of their UTF-8 bytes, null first.  Repeated
    rows are leaves of their own.  Columns not named are ignored; an empty
    table has a manifest without rows.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    hashed = scratch.store(docs.select(source.alias("tree"), "doc_id", leaf_digest(columns).alias("leaf")))
    leaves = scratch.store(_nth(_positions(hashed, ["doc_id", "leaf"], scratch), "leaf"))
    own = _blocks(leaves.select("tree", "position", "n", F.col("leaf").alias("digest")), scratch)
    inner, roots = own.where(F.col("n") > BLOCK), own.where(F.col("n") <= BLOCK)
    sources = _positions(roots.select(F.lit(ABOVE_SOURCES).alias("tree"), F.col("tree").alias("source"),
                                      F.col("top").alias("digest")), ["source"], scratch)
    above = _blocks(sources.drop("source"), scratch)
    higher = (F.col("tree"), F.col("level") + 1, F.col("block"))
    # The top of the tree above all sources has no place further up.
    above = _placed(above, F.when(F.col("n") > BLOCK, F.col("tree")), *higher[1:])
    roots = _placed(roots.join(sources.select(F.col("source").alias("tree"), "position"), "tree"),
                    F.lit(ABOVE_SOURCES), F.lit(0), F.col("position")).drop("position")
    return Manifest(leaves, scratch.store(
        _placed(inner, *higher).unionByName(roots).unionByName(above)))


UP = "up_tree string, up_level int, up_block long, place long"


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps from every leaf of each block to the root."""
    for batch in batches:
        for r in batch.to_pylist():
            at = np.arange(min(BLOCK, r["n"] - r["block"] * BLOCK))
            same = lambda name, kind: pa.array([r[name]] * len(at), kind)
            yield pa.record_batch({
                "up_tree": same("tree", pa.string()), "up_level": same("level", pa.int32()),
                "up_block": same("block", pa.int64()), "place": at,
                "above": sibling_steps(np.frombuffer(r["nodes"], "V32"), r["n"], r["block"], at, r["above"]),
                "subroot": same("subroot", pa.string()), "root": same("root", pa.string())})


def _lowest_blocks(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """The blocks that hold rows, each with the steps from its top to the root.

    Every pass goes one block further down, so there are as many as rounds of
    hashing.
    """
    found = []
    known = blocks.where("up_tree IS NULL").select(
        "*", F.array().cast(f"array<{STEP}>").alias("above"), F.lit(None).cast("string").alias("subroot"),
        F.col("top").alias("root"))
    while True:
        known = scratch.store(known)
        lowest = (F.col("tree") != ABOVE_SOURCES) & (F.col("level") == 0)
        found.append(known.where(lowest))
        if known.where(~lowest).isEmpty():
            return reduce(DataFrame.unionByName, found)
        steps = known.where(~lowest).mapInArrow(_climb, f"{UP}, above array<{STEP}>, subroot string, root string")
        known = (blocks.join(steps, ["up_tree", "up_level", "up_block", "place"])
                 .withColumn("subroot", F.when(F.col("tree") != ABOVE_SOURCES, F.coalesce("subroot", "top")))
                 .select(*known.columns))


def _prove(rows: pa.Table, block: pa.Table) -> pa.Table:
    """The rows of one block, with their steps to the root."""
    b = block.to_pylist()[0]
    at = rows.column("position").to_numpy() - b["block"] * BLOCK
    rows = rows.select(["doc_id", "now", "leaf"])
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([b[name]] * len(at), pa.string()))
    return rows.append_column("path", sibling_steps(
        np.frombuffer(b["nodes"], "V32"), b["n"], b["block"], at, b["above"]))


def check_rows(docs: DataFrame, manifest: Manifest, scratch: Scratch,
               columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Hold the rows of ``docs`` against the manifest of an earlier state.

    Returns one row for each row: doc_id, leaf (its digest in the manifest),
    subroot (of its source), root, path (the siblings' digests before and after
    it, from the leaf up), folded_root (what its present values and the path
    give) and verified (whether that is the root).  Rows are found by doc_id;
    those that repeat one are held against its leaves in order of their
    digests.  A row that the manifest does not have is not verified and null in
    the other columns.  An empty table gives an empty result.
    """
    now = _nth(docs.select("doc_id", leaf_digest(columns).alias("now")), "now")
    then = manifest.leaves.select(F.col("doc_id").alias("_id"), F.col("nth").alias("_nth"),
                                  "tree", "position", "leaf")
    held = scratch.store(now.join(then, now["doc_id"].eqNullSafe(then["_id"]) & (F.col("nth") == F.col("_nth")),
                                  "left").select("doc_id", "now", "leaf", "tree", "position")
                         .withColumn("block", F.floor(F.col("position") / BLOCK)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    proven = (held.where("tree IS NOT NULL").groupBy("tree", "block")
              .cogroup(_lowest_blocks(manifest.blocks, scratch).groupBy("tree", "block"))
              .applyInArrow(_prove, f"doc_id {kind}, now string, leaf string, subroot string, root string, "
                                    f"path array<{STEP}>"))
    rows = proven.unionByName(held.where("tree IS NULL").select("doc_id", "now", "leaf"), allowMissingColumns=True)
    folded = F.aggregate("path", F.col("now"), lambda x, step: F.sha2(
        F.concat(step["before"], x, step["after"]), 256))
    return (rows.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", "path", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))


def proof_digest() -> Column:
    """One digest for a whole path, as ``check_rows`` returns it."""
    return F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256)
