"""Text quality from weak labels.

Several simple rules vote on each text: good, bad, or no opinion.  None is
right on its own.  Expectation-maximisation estimates how accurate each rule
is from how often the rules agree, without any true labels, and gives each
voting pattern a probability of being good.  A linear scorer over hashed
character shapes and the votes then learns from those probabilities, so that it
also judges texts on which few rules have an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import eq
from zlib import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import text_steps
from farebox.sources.scratch import Scratch

GOOD, BAD, ABSTAIN = 1, 0, 2
DIMENSIONS = 1024
# Texts that the linear scorer is fitted on, on average.
SAMPLE_TEXTS = 8_000
KEEP_FROM = 0.5
# Texts around this many characters or fewer are judged less by their shapes.
SHORT = 50

# Rules over one text's measures: bad from the first bound on, good up to the second.
SYMBOLS_PER_WORD = (0.4, 0.25)
DOUBLED_SYMBOLS_PER_WORD = (0.15, 0.02)
UPPER_CASE_SHARE = (0.4, 0.15)
REPEATED_LINE_SHARE = (0.3, 0.05)
DIGIT_SHARE = (0.3, 0.1)
UNENDED_LINE_SHARE = (0.9, 0.3)
LONE_SYMBOL_SHARE = (0.2, 0.03)
STUTTER_SHARE = (0.2, 0.05)
REPEATED_RUN_SHARE = (0.3, 0.1)
# Of the text's bytes, those that compression saves.
SAVED_SHARE = (0.75, 0.6)
RULES = 10
# Shares of fewer words than this say nothing.
LEAST_WORDS = 10

_CLASSES: list[np.ndarray] = []


def _classes() -> np.ndarray:
    """Class of each code point: 0 space, 1 lower, 2 upper, 3 digit, 4 symbol."""
    if not _CLASSES:
        _CLASSES.append(np.array(
            [0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4
             for c in map(chr, range(0x110000))], np.uint8))
    return _CLASSES[0]


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points and classes of all texts, each followed by a line end; and their starts."""
    joined = [(t or "") + "\n" for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, _classes()[codes], np.cumsum([0, *map(len, joined)])[:-1]


def _opinion(value: np.ndarray, bad_good: tuple[float, float]) -> np.ndarray:
    return np.where(value >= bad_good[0], BAD, np.where(value <= bad_good[1], GOOD, ABSTAIN))


def _repeats(words: list[str]) -> tuple[int, int]:
    """Words that repeat the one before, and runs of three words that occurred before."""
    runs = zip(words, words[1:], words[2:])
    return sum(map(eq, words, words[1:])), max(0, len(words) - 2) - len(set(runs))


def votes(texts: list[str | None]) -> np.ndarray:
    """One row for each text with the opinion of each rule."""
    codes, kind, starts = _codes(texts)
    count = lambda mask: np.add.reduceat(mask.astype(np.int64), starts)
    words = np.maximum(1, count(np.append((kind[:-1] != 0) & (kind[1:] == 0), False)))
    letters = np.maximum(1, count((kind == 1) | (kind == 2)))
    doubled = np.append((codes[:-1] == codes[1:]) & (kind[:-1] == 4), False)
    lone = np.zeros(len(codes), bool)
    lone[1:-1] = (kind[:-2] == 0) & (kind[1:-1] == 4) & (kind[2:] == 0)
    stutter, again = np.array([_repeats((t or "").split()) for t in texts]).T
    saved = np.array([1 - len(compress(b, 1)) / max(1, len(b)) for b in ((t or "").encode() for t in texts)])
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
    n_lines = np.array([max(1, len(x)) for x in lines])
    repeated = np.array([len(x) - len(set(x)) for x in lines])
    unended = np.array([sum(x.rstrip()[-1:] not in ".!?:;\"')" for x in own) for own in lines])
    opinions = np.stack([
        _opinion(count(kind == 4) / words, SYMBOLS_PER_WORD),
        _opinion(count(doubled) / words, DOUBLED_SYMBOLS_PER_WORD),
        _opinion(count(kind == 2) / letters, UPPER_CASE_SHARE),
        _opinion(repeated / n_lines, REPEATED_LINE_SHARE),
        _opinion(count(kind == 3) / (letters + count(kind == 3)), DIGIT_SHARE),
        _opinion(unended / n_lines, UNENDED_LINE_SHARE),
        _opinion(count(lone) / words, LONE_SYMBOL_SHARE),
        _opinion(stutter / words, STUTTER_SHARE),
        _opinion(again / words, REPEATED_RUN_SHARE),
        _opinion(saved, SAVED_SHARE)], axis=1)
    opinions[words < LEAST_WORDS] = ABSTAIN
    return opinions


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 200
             ) -> tuple[np.ndarray, np.ndarray]:
    """Accuracies of the rules, and each pattern's probability of being good.

    ``patterns`` has one row for each voting pattern that occurs and
    ``counts`` how often it does.  Each rule knows one kind of bad text, so the
    first guess is that a text is bad when any rule says so.
    The accuracy of a rule is estimated apart for good and for bad texts.
    """
    said = patterns != ABSTAIN
    good = np.where(said.any(axis=1), np.where((patterns == BAD).any(axis=1), 0.1, 0.9), 0.5)
    right = np.full((2, patterns.shape[1]), 0.7)
    for _ in range(steps):
        weight = np.stack([counts * (1 - good), counts * good])
        for truth in (BAD, GOOD):
            agrees = (weight[truth][:, None] * (patterns == truth)).sum(axis=0)
            right[truth] = (agrees + 7) / ((weight[truth][:, None] * said).sum(axis=0) + 10)
        prior = np.clip((weight.sum(axis=1) + 1) / (counts.sum() + 2), 0.01, 0.99)
        odds = [np.log(prior[truth]) + (np.log(np.where(patterns == truth, right[truth],
                                                        1 - right[truth])) * said).sum(axis=1)
                for truth in (BAD, GOOD)]
        good = 1 / (1 + np.exp(np.clip(odds[BAD] - odds[GOOD], -50, 50)))
    return right, good


def shapes(texts: list[str | None]) -> np.ndarray:
    """Shares of hashed character shapes in each text, and one column of ones.

    Letters count only as upper or lower case, and digits are all the same, so
    the shapes mean the same in every language.
    """
    codes, kind, starts = _codes(texts)
    shape = np.where(kind == 4, codes + np.uint32(4), kind.astype(np.uint32))
    lengths = np.diff(np.append(starts, len(codes)))
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * DIMENSIONS, lengths)
    triple = ((shape[:-2] * np.uint32(0x9E3779B1) + shape[1:-1]) * np.uint32(0x85EBCA77)
              + shape[2:]) * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - (DIMENSIONS - 1).bit_length())
    same = row[:-2] == row[2:]
    counts = np.bincount((row[:-2] + (triple >> shift))[same],
                         minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)
    out = np.sqrt(counts / (lengths[:, None] + SHORT))
    out[:, 0] = 1
    return out.astype(np.float32)


def features(texts: list[str | None]) -> np.ndarray:
    """Shapes of each text, and which rules hold it for bad or for good."""
    opinions = votes(texts)
    return np.hstack([shapes(texts), opinions == BAD, opinions == GOOD]).astype(np.float32)


def fit_scorer(points: np.ndarray, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by accelerated gradient steps."""
    weights = ahead = np.zeros(points.shape[1], np.float32)
    rate = 4 / max(1e-9, float((points ** 2).sum(axis=1).mean()))
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(points @ ahead, -30, 30))) - good
        new = ahead - rate * (points.T @ wrong / len(points) + 1e-5 * ahead).astype(np.float32)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base = 3 ** np.arange(RULES)
    for step in text_steps(batches):
        pattern = votes(step.column("text").to_pylist()) @ base
        yield pa.record_batch({"doc_id": step.column("doc_id"), "pattern": pattern.astype(np.int64)})


def _fit(good: dict[int, float]):
    """A task that fits the scorer on sampled texts; ``good`` is by voting pattern."""

    def fit(rows: pa.Table) -> pa.Table:
        points, target = [], []
        for step in text_steps(rows.sort_by("doc_id").to_batches()):
            texts = step.column("text").to_pylist()
            points.append(features(texts))
            target += [good[p] for p in (votes(texts) @ 3 ** np.arange(RULES)).tolist()]
        weights = fit_scorer(np.concatenate(points), np.array(target, np.float32))
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.float32()))})

    return fit


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for step in text_steps(batches):
        texts = step.column("text").to_pylist()
        quality = 1 / (1 + np.exp(-(features(texts) @ weights).astype(float)))
        quality[[not (t or "").strip() for t in texts]] = 0.0
        yield pa.record_batch({"doc_id": step.column("doc_id"), "quality": quality,
                               "kept": quality >= KEEP_FROM})


def score_quality(docs: DataFrame, scratch: Scratch, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, ...) from 0 (bad) to 1 (good).

    Returns doc_id, quality and kept.  Null and blank texts score 0; equal
    texts score alike; other columns are ignored and an empty table gives an
    empty result.  The rules vote on all texts.  The linear scorer is fitted
    on a seeded sample of about ``sample_texts`` of them.  Only the counts of
    the voting patterns, at most three to the power of the number of rules,
    and the weights reach the driver.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    counted = (texts.mapInArrow(_vote, f"doc_id {kind}, pattern long")
               .groupBy("pattern").count().orderBy("pattern").collect())
    if not counted:
        return texts.mapInArrow(partial(_score, weights=np.zeros(DIMENSIONS + 2 * RULES)),
                                f"doc_id {kind}, quality double, kept boolean")
    numbers, counts = np.array([(r["pattern"], r["count"]) for r in counted]).T
    patterns = numbers[:, None] // 3 ** np.arange(RULES) % 3
    good = dict(zip(numbers.tolist(), estimate(patterns, counts)[1].tolist()))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("quality")), 11) / float(1 << 53)
    sample = scratch.store(texts.where(draw < sample_texts / int(counts.sum())))
    if not sample.head(1):
        sample = texts.limit(sample_texts)
    weights = (sample.groupBy().applyInArrow(_fit(good), "weights array<float>")
               .first().weights)
    return texts.mapInArrow(partial(_score, weights=np.array(weights, np.float32)),
                            f"doc_id {kind}, quality double, kept boolean")
