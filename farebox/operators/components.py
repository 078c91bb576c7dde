"""Connected components of an undirected graph, by repeated contraction.

In every round each node moves to the best node among itself and its
neighbours, and the edges are redrawn between the nodes moved to.  Rounds
alternate between two orders: by id, which folds stars around their smallest
member at once, and by a fresh hash, which shrinks long chains by a constant
factor.  The number of rounds therefore grows with the logarithm of the
longest chain, and the loop runs until no edge is left.  Each round is one
grouped minimum and two joins on a table that shrinks; only the number of
remaining edges reaches the driver.  Once at most ``LAST_EDGES`` edges are
left, one task links them directly instead of running further rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.scratch import Scratch


# Edges that one task may link on its own.
LAST_EDGES = 10_000


def linked(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Smallest member of each node's group, for pairs that fit in memory."""
    to: dict[int, int] = {}

    def root(x: int) -> int:
        while to.setdefault(x, x) != x:
            to[x] = to[to[x]]
            x = to[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        to[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(to)}


def _link_all(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = linked((a, b) for part in parts for a, b in zip(part["a"], part["b"]))
    yield pd.DataFrame({"node": list(found), "to": list(found.values())})


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns).

    ``component`` is the smallest node reachable, itself included.  Rows with
    a null end are ignored, repeated rows and loops change nothing, and a node
    that has only a loop is its own component.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    left = scratch.store(edges.where(a.isNotNull() & b.isNotNull())
                         .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    loops = left.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("to"))
    moves, links, round_no = [], left.where("a < b"), 0
    while left_over := links.limit(LAST_EDGES + 1).count():
        if left_over <= LAST_EDGES:
            kind = links.schema["a"].dataType.simpleString()
            moves.append(scratch.store(links.select("a", "b").coalesce(1)
                                       .mapInPandas(_link_all, f"node {kind}, to {kind}")))
            break
        order = (lambda c: F.lit(0)) if round_no % 2 == 0 else (
            lambda c, r=round_no: F.xxhash64(c, F.lit(r)))
        ends = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
        moved = scratch.store(
            ends.groupBy("node")
            .agg(F.min(F.struct(order(F.col("other")).alias("o"), F.col("other").alias("to")))
                 .alias("best"))
            .select("node", F.least("best", F.struct(order(F.col("node")).alias("o"),
                                                     F.col("node").alias("to")))["to"].alias("to")))
        redrawn = (links
                   .join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                   .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                   .where("x != y")
                   .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        links = scratch.store(redrawn)
        moves.append(moved)
        round_no += 1
    roots = None
    for moved in reversed(moves):
        if roots is None:
            roots = moved
            continue
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("_root"))
        roots = scratch.store(moved.join(later, "to", "left")
                              .select("node", F.coalesce("_root", "to").alias("to")))
    nodes = loops if roots is None else roots.unionByName(loops.join(roots, "node", "left_anti"))
    smallest = nodes.groupBy("to").agg(F.min("node").alias("component"))
    return scratch.store(nodes.join(smallest, "to").select("node", "component"))
