"""Ranked search for whole texts, with posting lists in geometric blocks.

Documents are read in segments.  Within a segment, each term's posting list is
cut into blocks of documents that resemble each other, and every block has a
summary: the greatest weight of each term among its documents.  A query times
the summary is a bound that no document of the block can exceed.  A block is
skipped only if that bound lies below the query's tenth best score so far; the
documents of all other blocks are scored in full, so the ranking is exact.

Segments need no shuffle.  What leaves a task are its best documents for each
query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import text_steps
from farebox.sources.scratch import Scratch

# Letters and digits make up terms, and so does everything beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32
                   for b in range(256))
# A block of queries ends with the one that reaches this many distinct terms.
QUERY_TERMS = 4_096
# Weights that a segment holds (documents times terms), and documents for each representative of a list.
SEGMENT_CELLS, LIKE_DOCUMENTS = 16_000_000, 64
# Numbers that stand for a document when posting lists are cut.
SKETCH = 16
# Above this, products are summed as integers, since doubles would no longer be exact.
EXACT = 1 << 53


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Queries(NamedTuple):
    """A block of queries: their own ids, and how often each has each of the block's terms."""
    ids: list
    vocabulary: dict[bytes, int]
    counts: list[Counter]


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The items' texts as queries, a bounded number of terms at a time."""
    vocabulary: dict[bytes, int] = {}
    ids, counts = [], []
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        counts.append(Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)))
        if len(vocabulary) >= QUERY_TERMS:
            yield Queries(ids, vocabulary, counts)
            vocabulary, ids, counts = {}, [], []
    if vocabulary:
        yield Queries(ids, vocabulary, counts)


def _count(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has those of the vocabulary."""
    asked = vocabulary.keys()
    for step in text_steps(batches):
        sizes, found, times = [], [], []
        for text in step.column("text").to_pylist():
            own = terms(text)
            counts = Counter(own)
            shared = counts.keys() & asked
            sizes.append(len(own))
            found.append([vocabulary[t] for t in shared])
            times.append([counts[t] for t in shared])
        yield pa.record_batch({"doc_id": step.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                               "terms": pa.array(found, pa.list_(pa.int32())),
                               "times": pa.array(times, pa.list_(pa.int64()))})


class Ranking:
    """The best documents of one query so far: highest score first, then smallest doc_id."""

    def __init__(self, size: int):
        self.size = size
        self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to enter, unless its doc_id is too large."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            docs, scores = np.append(self.docs, docs[good]), np.append(self.scores, scores[good])
            best = np.lexsort((docs, -scores))[:self.size]
            self.docs, self.scores = docs[best], scores[best]


def similar_first(sketches: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts similar documents side by side, and where its blocks start.

    Every document joins the most similar one of a few representatives.
    """
    if len(sketches) <= size:
        return np.arange(len(sketches)), np.zeros(1, np.int64)
    step = len(sketches) / math.ceil(len(sketches) / size)
    chosen = sketches[np.arange(0, len(sketches), step).astype(int)]
    nearest = (sketches @ chosen.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.append(True, np.diff(nearest[order]) > 0))


class Searcher:
    """Searches segment after segment for all queries of a block."""

    def __init__(self, queries: list[dict[int, int]], terms: int, size: int):
        """``queries`` give each term's weight in the score, repeats included."""
        greatest = max(sum(q.values()) for q in queries) * 1_000_000
        self.number = np.float64 if greatest < EXACT else np.int64
        self.terms = [np.array(list(q), int) for q in queries]
        self.weights = [np.array(list(q.values()), self.number) for q in queries]
        self.best = [Ranking(size) for _ in queries]
        holders: list[list[int]] = [[] for _ in range(terms)]
        for i, query in enumerate(queries):
            for t in query:
                holders[t].append(i)
        # Rare terms first: their lists are short and raise the bar for the long ones.
        heaviest = np.zeros(terms)
        for query in queries:
            for t, weight in query.items():
                heaviest[t] = max(heaviest[t], weight)
        self.lists = []
        for t in np.argsort(-heaviest, kind="stable"):
            if holders[t]:
                beside = np.unique(np.concatenate([self.terms[i] for i in holders[t]]))
                table = np.zeros((len(beside), len(holders[t])), self.number)
                for column, i in enumerate(holders[t]):
                    table[np.searchsorted(beside, self.terms[i]), column] = self.weights[i]
                self.lists.append((t, holders[t], beside, table))
        self.directions = np.random.default_rng(4).standard_normal((terms, SKETCH)).astype(np.float32)

    def search(self, docs: np.ndarray, impacts: np.ndarray) -> None:
        """Rank the documents of one segment, whose terms have these impacts (a row each)."""
        sketches = impacts @ self.directions
        length = np.linalg.norm(sketches, axis=1, keepdims=True)
        sketches /= np.where(length > 0, length, 1)
        done = np.zeros((len(self.best), len(docs)), bool)
        holding, column = np.nonzero(impacts.T)
        starts = np.searchsorted(holding, np.arange(impacts.shape[1] + 1))
        for t, queries, beside, table in self.lists:
            posted = column[starts[t]:starts[t + 1]]
            if not len(posted):
                continue
            order, blocks = similar_first(sketches[posted], LIKE_DOCUMENTS)
            posted = posted[order]
            summaries = np.maximum.reduceat(impacts[posted[:, None], beside], blocks, axis=0)
            bounds = summaries.astype(self.number) @ table
            sizes = np.diff(np.append(blocks, len(posted)))
            for bound, i in zip(bounds.T, queries):
                near = bound >= self.best[i].least
                if near.any():
                    new = posted[np.repeat(near, sizes)]
                    new = new[~done[i, new]]
                    done[i, new] = True
                    scores = impacts[new[:, None], self.terms[i]].astype(self.number) @ self.weights[i]
                    self.best[i].add(docs[new], scores.astype(np.int64))


def _impacts(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How much a term counts in a document, which grows ever more slowly with its occurrences."""
    return (1_000_000_000 * times) // (1000 * times + 8 * lengths)


def _search(batches: Iterator[pa.RecordBatch], queries: list[dict[int, int]], n_terms: int, size: int,
            n_docs: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    searcher = Searcher(queries, n_terms, size)
    rows = max(1, SEGMENT_CELLS // n_terms)

    def segment(part: pa.Table) -> None:
        held = np.diff(part.column("terms").combine_chunks().offsets.to_numpy())
        # In Python's integers, since the product can exceed 64 bits.
        relative = np.array([25 + 75 * n * n_docs // all_terms for n in part.column("n").to_pylist()], np.int64)
        impacts = np.zeros((part.num_rows, n_terms), np.float32)
        impacts[np.repeat(np.arange(part.num_rows), held),
                part.column("terms").combine_chunks().flatten().to_numpy()] = _impacts(
            part.column("times").combine_chunks().flatten().to_numpy(), np.repeat(relative, held))
        searcher.search(part.column("doc_id").to_numpy(), impacts)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            waiting.append(batch.slice(start, rows))
            if sum(len(b) for b in waiting) >= rows:
                segment(pa.Table.from_batches(waiting))
                waiting = []
    if waiting:
        segment(pa.Table.from_batches(waiting))
    yield pa.record_batch({
        "query": np.repeat(np.arange(len(queries)), [len(b.docs) for b in searcher.best]),
        "doc_id": np.concatenate([b.docs for b in searcher.best]),
        "score": np.concatenate([b.scores for b in searcher.best])})


def search_documents(docs: DataFrame, items: DataFrame, scratch: Scratch, size: int = 10) -> DataFrame:
    """The ``size`` documents of ``docs`` (doc_id, text) that suit each of ``items`` (item_id, text) best.

    Returns item_id, rank (from 1), doc_id and score.  A document's score sums,
    over the item's terms with their repeats, the term's rarity times its
    impact, which is higher in short documents; all of it in whole numbers, so
    that equal documents tie exactly.  Ties go to the smaller doc_id, and
    documents that share no term with weight are not returned.

    A null or empty text has no terms.  Every row of either table stands for
    itself, repeated ones too; rows without doc_id count in the statistics but
    are never returned.  Other columns are ignored; an empty table on either
    side gives an empty result.  Queries are taken in blocks of some thousand
    distinct terms, and each block reads the documents once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    found = [docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for queries in query_blocks(items):
        counted = scratch.store(rows.mapInArrow(partial(_count, vocabulary=queries.vocabulary),
                                                "doc_id long, n long, terms array<int>, times array<long>"))
        n_docs, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not all_terms:
            break
        # At most one row for each term of this block of queries.
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        rarity = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
        weights = [{t: times * rarity.get(t, 0) for t, times in q.items()} for q in queries.counts]
        best = (counted.where("doc_id IS NOT NULL AND size(terms) > 0")
                .mapInArrow(partial(_search, queries=weights, n_terms=len(queries.vocabulary), size=size,
                                    n_docs=n_docs, all_terms=all_terms), "query long, doc_id long, score long")
                .withColumn("rank", F.row_number().over(
                    Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= size))
        names = docs.sparkSession.createDataFrame(
            list(enumerate(queries.ids)), f"query long, item_id {kind}")
        found.append(scratch.store(best.join(names, "query").select("item_id", "rank", "doc_id", "score")))
        scratch.drop(counted)
    return reduce(DataFrame.unionByName, found)
