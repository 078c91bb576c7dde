"""Language identification by nearest centroid.

A text becomes a vector of hashed letter pairs and triples, weighted by how
rare each is (TF-IDF) and scaled to length one.  Each language is described by
a few centroids, found by clustering its labelled texts, so that different
kinds of text in one language need not share a mean.  A text gets the language
of the centroid with the highest cosine, and is rejected when even that
centroid is farther away than labelled texts ever are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import release_memory, text_steps
from farebox.sources.scratch import Scratch

UNDETERMINED = "und"
DIMENSIONS = 4096
CENTROIDS_PER_LANGUAGE = 4
# Labelled texts of each language that the model is fitted on, on average.
SAMPLE_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 1_000
# A text is rejected below this part of the lowest cosine among the labelled texts.
REJECT_PART = 0.5
# Bytes of text judged in one step; its arrays take about a hundred times as much.
STEP_BYTES = 500_000


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # a weight for each dimension
    centroids: np.ndarray  # one row each, of length one
    owner: np.ndarray  # index of each centroid's language
    lowest: np.ndarray  # for each centroid, the cosine below which a text is rejected


_LETTER: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _LETTER[0]


def gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed letter pairs and triples, one row each, and which texts have letters.

    Upper and lower case are the same, and whatever stands between words
    counts as one kind of space.
    """
    lowered = [" " + (t or "").lower() + " " for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * DIMENSIONS, np.diff(ends, prepend=0))
    codes = np.where(letter, codes, np.uint32(32))
    shift = np.uint32(32 - (DIMENSIONS - 1).bit_length())
    pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    # A gram counts when its first two characters, or its middle one, are no gap.
    at = np.concatenate([
        (row[:-1] + ((pair * np.uint32(0x2C1B3C6D)) >> shift))[letter[:-1] | letter[1:]],
        (row[1:-1] + ((triple * np.uint32(0x297A2D39)) >> shift))[letter[1:-1]]])
    counts = np.bincount(at, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)
    has_letters = np.add.reduceat(letter, ends - np.diff(ends, prepend=0)) > 0
    return counts.astype(np.float32), has_letters


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def _vectors(texts: list[str | None], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts, has_letters = gram_counts(texts)
    return _unit(np.sqrt(counts) * rarity), has_letters


def _texts_with_gram(rows: pa.Table) -> pa.Table:
    """How many of a language's sampled texts have each gram."""
    found = np.zeros(DIMENSIONS, np.int64)
    for step in text_steps(rows.to_batches()):
        found += (gram_counts(step.column("text").to_pylist())[0] > 0).sum(axis=0)
    return pa.table({"lang": rows.column("lang")[:1], "n": [rows.num_rows],
                     "found": pa.array([found.tolist()], pa.list_(pa.int64()))})


def _cluster(rarity: np.ndarray):
    """A task that finds one language's centroids by spherical k-means."""

    def cluster(rows: pa.Table) -> pa.Table:
        points, some = zip(*(_vectors(s.column("text").to_pylist(), rarity)
                             for s in text_steps(rows.sort_by("doc_id").to_batches())))
        points = np.concatenate(points)[np.concatenate(some)]
        if not len(points):
            return pa.table({"lang": pa.array([], pa.string()), "lowest": pa.array([], pa.float64()),
                             "centroid": pa.array([], pa.list_(pa.float32()))})
        centres = _unit(points.mean(axis=0, keepdims=True))
        while len(centres) < min(CENTROIDS_PER_LANGUAGE, len(points)):
            centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
        for _ in range(10):
            nearest = (points @ centres.T).argmax(axis=1)
            centres = _unit(np.vstack([points[nearest == c].mean(axis=0) if (nearest == c).any()
                                       else centres[c] for c in range(len(centres))]))
        lowest = float((points @ centres.T).max(axis=1).min())
        return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * len(centres), pa.string()),
                         "lowest": [lowest] * len(centres),
                         "centroid": pa.array(centres.astype(np.float32).tolist(), pa.list_(pa.float32()))})

    return cluster


def fit_languages(labelled: DataFrame, scratch: Scratch,
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or lang are skipped.

    The model is fitted on a seeded sample of about ``per_language`` texts of
    each language, or on all where there are fewer.  What reaches the driver
    is one row of gram counts for each language and the centroids.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, per_language / r["count"])))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / float(1 << 53)
    sample = scratch.store((labelled.where(draw < share[F.col("lang")]) if sizes else labelled)
                           .select("lang", "doc_id", "text"))
    found = (sample.groupBy("lang")
             .applyInArrow(_texts_with_gram, "lang string, n long, found array<long>").collect())
    texts = sum(r.n for r in found)
    with_gram = sum((np.array(r.found) for r in found), np.zeros(DIMENSIONS, np.int64))
    rarity = (np.log((1 + texts) / (1 + with_gram)) + 1).astype(np.float32)
    centres = (sample.groupBy("lang")
               .applyInArrow(_cluster(rarity), "lang string, lowest double, centroid array<float>")
               .collect())
    centres.sort(key=lambda r: (r.lang, r.centroid))
    languages = sorted({r.lang for r in centres})
    return LanguageModel(languages, rarity,
                         np.array([r.centroid for r in centres], np.float32).reshape(-1, DIMENSIONS),
                         np.array([languages.index(r.lang) for r in centres], np.int64),
                         np.array([r.lowest * REJECT_PART for r in centres]))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNDETERMINED], object)
    for step in text_steps(batches, step_bytes=STEP_BYTES):
        points, known = _vectors(step.column("text").to_pylist(), model.rarity)
        if len(model.centroids):
            cosines = points @ model.centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
            rejected = ~known | (score < model.lowest[best])
            lang = np.where(known, model.owner[best], len(model.languages))
        else:
            score, rejected = np.zeros(len(points)), np.ones(len(points), bool)
            lang = np.zeros(len(points), np.int64)
        yield pa.record_batch({"doc_id": step.column("doc_id"),
                               "lang_pred": pa.array(names[lang], pa.string()),
                               "score": np.where(known, score, 0.0), "rejected": rejected})
    release_memory()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, lang_pred, score (the cosine, 0 to 1) and rejected.  Texts
    that are null or have no letters get ``und``, score 0 and are rejected.
    Other texts always get the nearest language, and are rejected when they
    are too far from it.  Equal texts get equal results; a model without
    languages gives ``und`` throughout; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict, model=model),
        f"doc_id {kind}, lang_pred string, score double, rejected boolean")
