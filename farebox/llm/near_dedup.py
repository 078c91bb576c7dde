"""Near-duplicate documents by circulant MinHash.

A document is the set of its runs of consecutive words.  One permutation
scatters the set over a circle; a second one, shifted by one place for every
further coordinate, gives the whole signature.  Since the shifts of one place
are neighbours in memory, a signature costs little more than reading them.

Signatures are cut into bands.  Documents that share a band are possible
duplicates, and connected groups of them are gathered.  Within a group the
full sets are compared exactly, in blocks of bounded size, and every pair
that is not yet connected through others is decided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farebox.llm.corpus import grouped, release_memory, text_steps
from farebox.llm.membership import possibly_among
from farebox.operators.components import connected_components, linked
from farebox.sources.scratch import Scratch

CIRCLE = 1 << 20
BANDS, ROWS = 40, 6
# Set members that one block of a group holds.
BLOCK_MEMBERS = 200_000


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text
    with fewer words is one run; without words the set is empty.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(len(own), words)
    runs = len(own) - length + 1
    mixed = np.full(runs, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ own[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _shifts(seed: int = 7) -> np.ndarray:
    """Row p has the second permutation's values from place p on."""
    order = np.random.default_rng(seed).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([order, order[:BANDS * ROWS]]), BANDS * ROWS)


def signature(members: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a set of 64-bit hashes."""
    scattered = (members * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - CIRCLE.bit_length() + 1)
    return np.min([_shifts()[part].min(axis=0)
                   for part in np.array_split(scattered, len(scattered) // 2_000 + 1)], axis=0)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    weights = np.random.default_rng(11).integers(1, 1 << 63, ROWS, np.uint64) | np.uint64(1)
    for step in text_steps(batches):
        sets = [shingles(t, words) for t in step.column("text").to_pylist()]
        rows = np.array([signature(s) for s in sets if len(s)], np.uint64).reshape(-1, BANDS, ROWS)
        bands = (rows * weights).sum(axis=2, dtype=np.uint64)
        bands = (bands ^ np.arange(BANDS, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        bands = iter(bands.view(np.int64).tolist())
        yield pa.record_batch({
            "doc_id": step.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s)
                                else None for s in sets], pa.binary()),
            "bands": pa.array([next(bands) if len(s) else None for s in sets],
                              pa.list_(pa.int64()))})
    release_memory()


def overlap_links(ids: list[int], sides: list[int], sets: list[np.ndarray],
                  percent: int) -> dict[int, int]:
    """Connect sets that are alike, comparing only pairs not yet connected.

    Two sets are alike when 100 times their common members are at least
    ``percent`` times all their members.  With sides 0 and 1, only pairs
    across are compared; side 2 is compared with itself.  Returns the smallest
    connected id for each id that has a link.

    Alike sets always share one of their rarest members: a set of n can miss
    at most n less ``percent`` of n in the other.  So only sets that meet
    among those are compared in full.
    """
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(seen, kind="stable")] = np.arange(len(seen))
    members = [np.sort(rank[codes[a:a + n]]) for a, n in zip(starts, size)]
    rarest = [m[:len(m) - (percent * len(m) + 99) // 100 + 1] for m in members]
    holder = np.repeat(np.arange(len(ids)), [len(r) for r in rarest])
    order = np.argsort(np.concatenate(rarest), kind="stable")
    holder = holder[order]
    first = np.searchsorted(np.concatenate(rarest)[order], np.arange(len(seen) + 1))
    marked = np.zeros(len(seen), np.int32)
    group, side = np.arange(len(ids)), np.array(sides)
    links = []
    for i in range(len(ids)):
        near = np.unique(np.concatenate([holder[first[r]:first[r + 1]] for r in rarest[i]]))
        near = near[(near > i) & (group[near] != group[i]) & ((side[near] != side[i]) | (side[i] == 2))
                    & (100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i]))]
        if not len(near):
            continue
        marked[members[i]] = 1
        for j in near:
            if group[i] != group[j]:
                common = int(marked[members[j]].sum())
                if 100 * common >= percent * int(size[i] + size[j] - common):
                    group[group == group[j]] = group[i]
                    links.append((ids[i], ids[j]))
        marked[members[i]] = 0
    return linked(links)


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows in grouped(batches, ["group", "block_a", "block_b"]):
        found = overlap_links(rows.column("doc_id").to_pylist(), rows.column("side").to_pylist(),
                              [shingles(t, words) for t in rows.column("text").to_pylist()], percent)
        yield pa.record_batch({"a": pa.array(found, pa.int64()),
                               "b": pa.array(found.values(), pa.int64())})
    release_memory()


def near_duplicates(docs: DataFrame, scratch: Scratch, words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text, ...) whose texts are nearly the same.

    Returns doc_id, n_shingles, component_id and kept, one row for each input
    row.  Two documents are linked when their sets of word runs have at least
    ``percent`` of all their members in common; component_id is the smallest
    doc_id reachable over links, itself included, and that document is kept.
    Texts that are null or have no words are linked with nothing.  Rows that
    repeat a doc_id count as one document with several texts; rows without a
    doc_id lead no group and are dropped only for a document that has one.  Other columns are ignored.

    Bands find a pair at exactly 80 percent with a chance of over 0.99999.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = scratch.store(texts.mapInArrow(
        partial(_sign, words=words),
        "doc_id long, n_shingles long, set_id binary, bands array<long>"))
    # Equal sets go through the search once, as their smallest document.
    first = scratch.store(signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
                          .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    in_band = (signed.join(first, ["set_id", "doc_id"], "left_semi")
               .select("doc_id", F.explode("bands").alias("band")))
    shared = (in_band.groupBy("band").agg(F.min("doc_id").alias("leader"),
                                          F.max("doc_id").alias("last")).where("leader < last"))
    near = in_band.join(shared, "band").where("doc_id != leader").select("doc_id", "leader")
    groups = connected_components(near, scratch)
    sized = scratch.store(signed.join(groups, F.col("doc_id") == F.col("node"))
                          .select("doc_id", "n_shingles", F.col("component").alias("group")))
    blocks = sized.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_MEMBERS).cast("int").alias("n_blocks"))
    # A document meets its own block, and every other block once.
    placed = (sized.join(blocks, "group")
              .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select("doc_id", "group", F.least("own", "other").alias("block_a"),
                      F.greatest("own", "other").alias("block_b"),
                      F.when(F.col("own") == F.col("other"), 2)
                      .otherwise((F.col("own") > F.col("other")).cast("int")).alias("side")))
    keys = ["group", "block_a", "block_b"]
    links = (placed.join(possibly_among(texts, sized), "doc_id").repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(partial(_compare, words=words, percent=percent), "a long, b long"))
    component = (first.join(connected_components(links, scratch), F.col("doc_id") == F.col("node"),
                            "left")
                 .select("set_id", F.coalesce("component", "doc_id").alias("component")))
    found = F.coalesce("component", "doc_id")
    return (signed.join(component, "set_id", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"),
                    F.col("doc_id").eqNullSafe(found).alias("kept")))
