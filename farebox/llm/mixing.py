"""Mix sources to target weights by fitting budgets of words exactly.

Each source gets a budget of words.  Whole passes over the source come first;
what then remains of the budget is a subset-sum problem over document
lengths.  Documents are counted by exact length, and a bounded knapsack over
those counts corrects a seeded draw of how many documents of each length to
take.  Which ones are taken is drawn by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
# Words of a budget that the exact search may place anew.
EXACT_WORDS = 20_000
# Hash ranges that a length's documents are ranked in.
RANGES = 4096


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target) from one row of ``size`` for each document.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    Targets share the total size by weight, but stop at ``max_passes`` times
    their source's size; the excess is shared again among the others.  That
    settles at one level: a target is the lesser of its limit and its weight
    times the level.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    full = Window.partitionBy().orderBy("full_at", "weight", "source")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * float(max_passes)
    ranked = (by_source
              .withColumn("weight", ((F.row_number().over(Window.orderBy(
                  F.col("source").asc_nulls_last())) - 1) % 3 + 1).cast("double"))
              .withColumn("full_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything)
                             - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    settled = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return ranked.withColumn("settled", settled).select(
        "source", "source_size", F.least(limit, F.col("weight") * F.col("settled")).alias("target"))


def _drawn(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """A seeded draw with the same expected share of every length, at most ``budget`` in sum.

    Each length rounds its share up or down by chance.  What that adds or
    leaves changes the share of the shorter lengths, so the sum stays close.
    """
    rng = np.random.default_rng(seed % (1 << 64))
    # Of 16 neighbouring lengths, about the right number round up.
    spread = rng.permuted(np.tile(np.arange(16), (len(lengths) // 16 + 1, 1)), axis=1)
    chance = ((spread + rng.random(spread.shape)) / 16).ravel()
    taken = np.zeros(len(lengths), np.int64)
    left, total = budget, int((lengths * counts).sum())
    for i, up in zip(np.argsort(-lengths, kind="stable"), chance):
        size, n = int(lengths[i]), int(counts[i])
        taken[i] = min(n, int(n * min(1.0, left / max(total, 1)) + up), left // size)
        left -= int(taken[i]) * size
        total -= n * size
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their sum nears ``budget``.

    A seeded draw fills the budget with the same share of every length.  Some
    of its shortest documents then go back into a bounded knapsack whose
    reachable sums are the bits of an integer; the reachable sum closest to
    the budget is taken.  The search tries the drawn documents first and then
    the shortest others, so it changes few of them, and the integers stay
    short even when some documents are very long.
    """
    if budget <= 0 or not (lengths * counts).sum():
        return np.zeros_like(counts)
    taken = _drawn(lengths, counts, budget, seed)
    order = np.argsort(lengths, kind="stable")
    back, words = np.zeros_like(taken), 0
    for i in order:
        if words >= EXACT_WORDS:
            break
        back[i] = min(int(taken[i]), -((words - EXACT_WORDS) // int(lengths[i])))
        words += int(back[i] * lengths[i])
    others = counts - taken
    taken = taken - back
    left = budget - int((lengths * taken).sum())
    span = left + int(lengths.max())
    mask, sums, steps = (1 << (span + 1)) - 1, 1, []
    for i, free in [(i, int(n[i])) for n in (back, others) for i in order]:
        size, pack = int(lengths[i]), 1
        free = min(free, span // size)
        while free > 0:
            pack = min(pack, free)
            reached = (sums | sums << size * pack) & mask
            if reached != sums:
                steps.append((i, pack, sums))
                sums = reached
            free, pack = free - pack, pack * 2
        if sums >> left & 1:
            break
    below = (sums & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = sums >> left
    above = left + (above & -above).bit_length() - 1 if above else below
    at = below if left - below <= above - left else above
    for i, pack, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += pack
            at -= pack * int(lengths[i])
    return taken


def _fit_source(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    source_size = int(rows["source_size"].iloc[0])
    target = round(float(rows["target"].iloc[0]))
    passes = target // source_size if source_size else 0
    some = rows["size"].to_numpy() > 0
    more = np.zeros(len(rows), np.int64)
    if some.any():
        more[some] = fit_lengths(rows["size"].to_numpy()[some], rows["n"].to_numpy()[some],
                                 target - passes * source_size, seed)
    return rows.assign(passes=passes, more=more)[
        ["source", "size", "source_size", "target", "passes", "more"]]


def mix_sources(docs: DataFrame, max_passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source, ...) enters the mix.

    Returns doc_id, size, source_size, target, taken and copies, one row for
    each input row.  A document's size is its number of words; null or empty
    texts have size 0, and are taken as often as their source is passed over
    in full.  A null source is a source of its own.  Repeated rows are drawn
    one by one.  Other columns are ignored; an empty table gives an empty
    result.
    """
    sizes = docs.select("doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    cells = (sizes.withColumn("range", F.shiftrightunsigned("draw", 52).cast("int"))
             .groupBy("source", "size", "range").agg(F.count(F.lit(1)).alias("n")))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(lengths.select("source", (F.col("size") * F.col("n")).alias("size")),
                             max_passes)
    kind = docs.schema["source"].dataType.simpleString()
    plan = (_join(lengths, targets, ["source"])
            .groupBy("source").applyInPandas(
                lambda rows: _fit_source(rows, seed), f"source {kind}, size long, source_size long, target double, "
                             "passes long, more long"))
    earlier = (Window.partitionBy("source", "size").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = cells.select("source", "size", "range",
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    # A range whose documents are all taken or all left needs no ranking inside.
    within = Window.partitionBy("source", "size", "range").orderBy("draw", "doc_id")
    ranked = (sizes.withColumn("range", F.shiftrightunsigned("draw", 52).cast("int"))
              .withColumn("place", F.row_number().over(within)))
    chosen = _join(ranked, _join(starts, plan, ["source", "size"]), ["source", "size", "range"])
    copies = F.col("passes") + (F.col("start") + F.col("place") <= F.col("more")).cast("long")
    return chosen.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys that may be null."""
    names = {k: f"_{k}" for k in keys}
    right = right.withColumnsRenamed(names)
    same: Column = F.lit(True)
    for k, other in names.items():
        same = same & F.col(k).eqNullSafe(F.col(other))
    return left.join(right, same).drop(*names.values())
