"""Near-duplicate vectors through an inverted multi-index.

Vectors of length one are cut in half, and each half has a codebook of its
own.  The pairs of codes form a grid that is much finer than either codebook.
Every vector lies in one cell.  To find its neighbours, a vector visits cells
in order of distance (the multi-sequence traversal of two sorted lists) until
it has come far enough to meet the wanted share of neighbours, and is compared
exactly with the vectors there.  Tasks hold one block of a cell against one
block of its visitors, so a crowded cell is shared out, and only counts and
links that connect leave a task, never all pairs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import grouped
from farebox.operators.components import connected_components
from farebox.sources.scratch import Scratch

# Vectors that the codebooks are fitted on, on average.
SAMPLE_VECTORS = 10_000
# The grid grows with the table, so that cells hold about this many vectors, up to so many codes a half.
CELL_VECTORS, MOST_CODES = 64, 1_024
# Made-up neighbours that the reach is taken from, at least.
TRIALS = 4_000
TARGET_RECALL = 0.99
# Vectors in one block of a cell, or of its visitors.
BLOCK_VECTORS = 4_096


class Index(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    reach: float  # how much farther than the nearest cell a vector has to look


def unit_rows(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The batch's embeddings in double precision, scaled to length one."""
    column = batch.column("embedding")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each code."""
    return np.maximum(0, (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ book.T + (book ** 2).sum(axis=1))


def _halves(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    cut = books[0].shape[1]
    return _distances(rows[:, :cut], books[0]), _distances(rows[:, cut:], books[1])


def _codebook(rows: np.ndarray, codes: int) -> np.ndarray:
    book = rows[np.random.default_rng(5).permutation(len(rows))[:codes]]
    for _ in range(15):
        own = _distances(rows, book).argmin(axis=1)
        book = np.array([rows[own == c].mean(axis=0) if (own == c).any() else book[c]
                         for c in range(len(book))])
    return book


def fit_index(sample: np.ndarray, total: int, cosine: float, recall: float = TARGET_RECALL) -> Index:
    """Codebooks of both halves for ``total`` vectors, and how far to look for neighbours.

    For sampled vectors, neighbours at exactly ``cosine`` are made up, in random
    directions.  The reach is what the share ``recall`` of the vectors needs in
    order to visit the cell of that neighbour.
    """
    cut = sample.shape[1] // 2
    codes = min(MOST_CODES, math.ceil(math.sqrt(total / CELL_VECTORS)))
    books = _codebook(sample[:, :cut], codes), _codebook(sample[:, cut:], codes)
    sample = np.repeat(sample, -(-TRIALS // len(sample)), axis=0)
    away = np.random.default_rng(6).standard_normal(sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    length = np.linalg.norm(away, axis=1, keepdims=True)
    away = np.divide(away, length, out=np.zeros_like(away), where=length > 1e-9)
    other = cosine * sample + np.sqrt(1 - cosine ** 2) * away
    needed = sum(d[np.arange(len(d)), o.argmin(axis=1)] - d.min(axis=1)
                 for d, o in zip(_halves(sample, books), _halves(other, books)))
    return Index(books, float(np.quantile(needed, recall)))


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[int]:
    """Cells in order of distance, up to ``reach`` beyond the nearest one.

    ``first`` and ``second`` hold the distances of the halves to their codes.
    A cell enters the queue once both cells before it, in either list, are
    through or off the edge.
    """
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second = first[a].tolist(), second[b].tolist()
    limit = first[0] + second[0] + reach + 1e-12
    queue, done, cells = [(first[0] + second[0], 0, 0)], set(), []
    while queue:
        _, i, j = heapq.heappop(queue)
        cells.append(a[i] * len(b) + b[j])
        done.add((i, j))
        for x, y in ((i + 1, j), (i, j + 1)):
            if (x < len(a) and y < len(b) and first[x] + second[y] <= limit
                    and (x == 0 or (x - 1, y) in done) and (y == 0 or (x, y - 1) in done)):
                heapq.heappush(queue, (first[x] + second[y], x, y))
    return cells


def _place(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            first, second = _halves(unit_rows(batch), index.books)
            cells = first.argmin(axis=1) * len(index.books[1]) + second.argmin(axis=1)
            visits = [nearest_cells(a, b, index.reach) for a, b in zip(first, second)]
            yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names},
                                   "cell": cells.astype(np.int64),
                                   "visits": pa.array(visits, pa.list_(pa.int64()))})


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """How many links each vector has here, and the smallest vector it is connected to.

    A link counts for the visitor.  It counts for the other one, too, unless
    that one visits the visitor's cell itself and finds the link there.
    """
    for rows in grouped(batches, ["cell", "block", "visitors"]):
        units, copies = unit_rows(rows), rows.column("copies").to_numpy()
        ids, place = np.unique(rows.column("vec_id").to_numpy(), return_inverse=True)
        visiting = np.array(rows.column("visiting").to_pylist(), bool)
        here, there = np.flatnonzero(~visiting), np.flatnonzero(visiting)
        homes, home = np.unique(rows.column("home").to_numpy(), return_inverse=True)
        visits = rows.column("visits").combine_chunks()
        visits = visits.take(pa.array(here))
        visitor = np.repeat(np.arange(len(here)), pc.list_value_length(visits).to_numpy())
        to = visits.flatten().to_numpy()
        at = np.minimum(np.searchsorted(homes, to), len(homes) - 1)
        goes = np.zeros((len(here), len(homes)), bool)
        goes[visitor[homes[at] == to], at[homes[at] == to]] = True
        group, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for part in np.array_split(there, len(there) // 512 + 1):
            alike = (units[part] @ units[here].T) >= cosine
            alike &= place[part][:, None] != place[here]
            counts[place[part]] += alike @ copies[here]
            counts[place[here]] += copies[part] @ (alike & ~goes[:, home[part]].T)
            for i in np.flatnonzero(alike.any(axis=1)):
                joined = np.unique(np.append(group[place[here[alike[i]]]], group[place[part[i]]]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        yield pa.record_batch({"vec_id": ids, "n": counts, "to": ids[group]})


def _linked(distinct: DataFrame, scratch: Scratch, cosine: float, recall: float) -> DataFrame:
    """Component and number of links of each of the ``distinct`` vectors, all of one length."""
    total = distinct.count()
    draw = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit("sample")), 11) / float(1 << 53)
    sample = distinct.orderBy("vec_id") if total <= SAMPLE_VECTORS else (
        distinct.where(draw < SAMPLE_VECTORS / total).orderBy("vec_id"))
    index = fit_index(unit_rows(sample.select("embedding").toArrow()), total, cosine, recall)
    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = scratch.store(distinct.mapInArrow(
        partial(_place, index=index),
        f"embedding {kind}, vec_id long, copies long, cell long, visits array<long>"))
    # At most one row for each of the grid's cells; Spark broadcasts them while they are few.
    crowds = scratch.store(
        placed.select("cell", F.lit(1).alias("own"))
        .union(placed.select(F.explode("visits"), F.lit(0))).groupBy("cell")
        .agg(F.ceil(F.sum("own") / BLOCK_VECTORS).cast("int").alias("blocks"),
             F.ceil(F.sum(1 - F.col("own")) / BLOCK_VECTORS).cast("int").alias("crowds")))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["vec_id", "copies", "embedding", "cell", "home", "visits"]
    met = crowds.where("blocks > 0 AND crowds > 0")
    here = placed.withColumn("home", F.col("cell")).join(met, "cell").select(*columns, share("blocks").alias("block"),
                                           every("crowds").alias("visitors"),
                                           F.lit(False).alias("visiting"))
    there = (placed.select("vec_id", "copies", "embedding", F.col("cell").alias("home"),
                           F.explode("visits").alias("cell")).withColumn("visits", F.array().cast("array<long>"))
             .join(met, "cell").select(*columns, every("blocks").alias("block"),
                                       share("crowds").alias("visitors"),
                                       F.lit(True).alias("visiting")))
    keys = ["cell", "block", "visitors"]
    found = scratch.store(here.union(there).repartition(*keys).sortWithinPartitions(*keys)
                          .mapInArrow(partial(_compare, cosine=cosine), "vec_id long, n long, to long")
                          .where("n > 0"))
    groups = connected_components(found.select("vec_id", "to"), scratch)
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    return (distinct.join(links, "vec_id", "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .select(F.col("embedding").alias("_same"), F.coalesce("component", "vec_id").alias("_to"),
                    (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_n")))


def near_vectors(vectors: DataFrame, scratch: Scratch, cosine: float = 0.95,
                 recall: float = TARGET_RECALL) -> DataFrame:
    """Group the rows of ``vectors`` (vec_id, embedding, ...) by cosine similarity.

    Returns vec_id, n_links, component_id and kept, one row for each input
    row.  Vectors are linked when their cosine, in double precision, is at
    least ``cosine``; n_links counts the other vectors linked directly, copies
    included.  component_id is the smallest vec_id reachable over links,
    itself included, and that vector is kept.  A found link is always right;
    about ``recall`` of all links are found, and more of the closer ones.

    Vectors that are null, zero, or hold null or non-finite components are
    linked with nothing, and others only with vectors of the same length.
    Equal vectors are searched for once, whatever their number, and equal rows
    count as one vector.  Rows without vec_id are returned without links; other
    columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                        & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = scratch.store(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")))
    lengths = sorted(r[0] for r in distinct.select(F.size("embedding")).distinct().collect())
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    classes = reduce(DataFrame.union, [
        _linked(distinct.where(F.size("embedding") == n), scratch, cosine, recall) for n in lengths])
    component = F.coalesce("_to", "vec_id")
    return (rows.join(classes, usable & (F.col("embedding") == F.col("_same")), "left")
            .select("vec_id", F.coalesce("_n", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
