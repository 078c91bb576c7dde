"""Remove lines that an earlier document has too, through perfect hashing.

Lines are known by a 128-bit hash.  The hashes are dealt out to shards by their
value, and each shard numbers its distinct hashes with a minimal perfect hash.
At a line's number lie a fingerprint, the number of documents that hold the
line, and the first of them, in plain arrays.

Documents probe those arrays in batches: a batch asks each shard once for each
of its distinct lines, so that a line on every page of a corpus costs one
question for a batch and not one for a document.  Only texts that lose lines
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farebox.llm import perfect_hash
from farebox.llm.corpus import text_steps
from farebox.llm.membership import possibly_among, surely_not_among
from farebox.sources.scratch import Scratch

BLANK = b" \t\n\x0b\x0c\r"
LINES_PER_SHARD = 250_000
# Documents are counted up to here.
MOST_COUNTED = 65_535
# Pairs of line and document that a task gathers before it sends them.
SENT_LINES = 1_000_000
MESSAGE = "shard long, sender long, hashes binary, firsts binary, counts binary"
INDEX = "shard long, bits binary, sizes array<long>, fingerprints binary, firsts binary, counts binary"


def line_hashes(text: bytes, min_length: int) -> list[bytes | None]:
    """The hash of each line of ``text``; None for one with under ``min_length`` characters.

    Blanks at both ends and the case of A-Z make no difference.
    """
    keys = (line.strip(BLANK).lower() for line in text.split(b"\n"))
    # No character takes more than four bytes.
    return [xxh3_128_digest(k) if len(k) >= 4 * min_length or (
        len(k) >= min_length and len(k.decode()) >= min_length) else None for k in keys]


def _hash(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for step in text_steps(batches):
        found = [b"".join({h for h in line_hashes(t.encode(), min_length) if h})
                 for t in step.column("text").to_pylist()]
        yield pa.record_batch({"doc_id": step.column("doc_id"), "lines": pa.array(found, pa.binary())})


def _hashes(column: list[bytes]) -> np.ndarray:
    """Hashes that were stored as bytes, one row of two words for each."""
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, 2)


def _pairs(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All line hashes of the rows, and the row that each is from."""
    lines = rows.column("lines").to_pylist()
    return _hashes(lines), np.repeat(np.arange(len(lines)), [len(x) // 16 for x in lines])


def _numbers(rows: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(column).to_pylist()), np.int64)


def _merged(hashes: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct hashes in order, with their smallest document and summed count."""
    if not len(hashes):
        return hashes, firsts, counts
    order = np.lexsort(hashes.T)
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1)))
    return (hashes[starts], np.minimum.reduceat(firsts[order], starts),
            np.add.reduceat(counts[order], starts))


def _send(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct lines, as one message to each shard."""
    def messages() -> Iterator[pa.RecordBatch]:
        hashes, firsts, senders = (np.concatenate(x) for x in zip(*gathered))
        for sender in np.unique(senders):
            own = senders == sender
            line, first, count = _merged(hashes[own], firsts[own], np.ones(own.sum(), np.int64))
            shard = (line[:, 0] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            to, starts = np.unique(shard[order], return_index=True)
            parts = np.split(order, starts[1:])
            yield pa.record_batch({
                "shard": to, "sender": np.full(len(to), sender),
                **{name: pa.array([values[p].tobytes() for p in parts], pa.binary())
                   for name, values in (("hashes", line), ("firsts", first), ("counts", count))}})

    gathered, n = [], 0
    for batch in batches:
        hashes, row = _pairs(batch)
        if len(hashes):
            gathered.append((hashes, *(batch.column(c).to_numpy()[row] for c in ("doc_id", "sender"))))
            n += len(hashes)
        if n > SENT_LINES:
            yield from messages()
            gathered, n = [], 0
    if n:
        yield from messages()


def _index(messages: pa.Table) -> pa.Table:
    """A shard's perfect hash and the arrays that it points into."""
    hashes, firsts, counts = _merged(_hashes(messages.column("hashes").to_pylist()),
                                     _numbers(messages, "firsts"), _numbers(messages, "counts"))
    levels = perfect_hash.build(hashes)
    order = np.argsort(perfect_hash.indexes(levels, hashes))
    binary = lambda values: pa.array([values.tobytes()], pa.binary())
    return pa.table({
        "shard": messages.column("shard")[:1],
        "bits": binary(np.packbits(np.concatenate(levels))),
        "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
        "fingerprints": binary(hashes[order, 1]), "firsts": binary(firsts[order]),
        "counts": binary(np.minimum(counts[order], MOST_COUNTED).astype(np.uint16))})


def _probe(questions: pa.Table, index: pa.Table, min_documents: int) -> pa.Table:
    """For each batch, which of its lines are repeated, and the first document of each."""
    row = index.to_pylist()[0]
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
    levels = np.split(bits, np.cumsum(row["sizes"])[:-1])
    prints, firsts, counts = (np.frombuffer(row[c], kind) for c, kind in (
        ("fingerprints", np.uint64), ("firsts", np.int64), ("counts", np.uint16)))
    senders, lines, found = [], [], []
    for sender, asked in zip(*(questions.column(c).to_pylist() for c in ("sender", "hashes"))):
        hashes = _hashes([asked])
        at = perfect_hash.indexes(levels, hashes)
        repeated = (at >= 0) & (prints[at] == hashes[:, 1]) & (counts[at] >= min_documents)
        if repeated.any():
            senders.append(sender)
            lines.append(hashes[repeated].tobytes())
            found.append(firsts[at[repeated]].tobytes())
    return pa.table({"sender": pa.array(senders, pa.int64()), "hashes": pa.array(lines, pa.binary()),
                     "firsts": pa.array(found, pa.binary())})


def _losses(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one batch that lose lines, with the hashes of those lines."""
    asked, row = _pairs(rows)
    firsts = _numbers(answers, "firsts")
    repeated, firsts, _ = _merged(_hashes(answers.column("hashes").to_pylist()), firsts, firsts)
    levels = perfect_hash.build(repeated)
    order = np.argsort(perfect_hash.indexes(levels, repeated))
    at = perfect_hash.indexes(levels, asked)
    docs = rows.column("doc_id").to_numpy()[row]
    lost: dict[int, list[bytes]] = {}
    if len(repeated):
        known = (at >= 0) & (repeated[order][at] == asked).all(axis=1)
        gone = known & (firsts[order][at] < docs)
        for doc, line in zip(docs[gone].tolist(), asked[gone]):
            lost.setdefault(doc, []).append(line.tobytes())
    return pa.table({"doc_id": pa.array(lost.keys(), pa.int64()),
                     "lost": pa.array([b"".join(x) for x in lost.values()], pa.binary())})


def _strip(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for step in text_steps(batches):
        kept, sizes, dropped = [], [], []
        for text, lost in zip(*(step.column(c).to_pylist() for c in ("text", "lost"))):
            data, lost = text.encode(), b"".join(lost or ())
            lost = {lost[i:i + 16] for i in range(0, len(lost), 16)}
            lines = data.split(b"\n")
            left = [line for line, h in zip(lines, line_hashes(data, min_length)) if h not in lost]
            kept.append(b"\n".join(left).decode())
            sizes.append(len(lines))
            dropped.append(len(lines) - len(left))
        yield pa.record_batch({"doc_id": step.column("doc_id"), "n_lines": pa.array(sizes, pa.int64()),
                               "n_dropped": pa.array(dropped, pa.int64()),
                               "kept": pa.array(kept, pa.string())})


def line_index(hashed: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Questions of all batches, and the index that answers them, one row a shard."""
    sent = hashed.where("doc_id IS NOT NULL").mapInArrow(partial(_send, shards=shards), MESSAGE)
    return sent.select("shard", "sender", "hashes"), sent.groupBy("shard").applyInArrow(_index, INDEX)


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, min_length: int = 10,
                        min_documents: int = 2) -> DataFrame:
    """Cut lines that stand in several of ``docs`` (doc_id, text, ...) from all but the first.

    Returns doc_id, n_lines, n_dropped and kept (the lines that stay, joined
    again), one row for each input row.  Lines end at a line feed and are equal
    when they are after blanks at both ends are cut and A-Z are lower-cased.
    Those with under ``min_length`` characters, or in fewer than
    ``min_documents`` rows (at most 65,535), always stay.  The document with
    the smallest doc_id keeps all its lines, repeats among them included.

    A null text is one empty line.  Rows that repeat a doc_id are one document
    and lose the same lines; a row without doc_id keeps all lines and is no
    source for others.  Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    hashed = scratch.store(rows.where("doc_id IS NOT NULL")
                           .mapInArrow(partial(_hash, min_length=min_length), "doc_id long, lines binary")
                           .withColumn("sender", F.spark_partition_id().cast("long")))
    n_lines = hashed.agg(F.coalesce(F.sum(F.length("lines")), F.lit(0)) / 16).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(n_lines // LINES_PER_SHARD))
    questions, index = line_index(hashed, shards)
    answers = (questions.groupBy("shard").cogroup(scratch.store(index).groupBy("shard"))
               .applyInArrow(partial(_probe, min_documents=min_documents),
                             "sender long, hashes binary, firsts binary"))
    losses = scratch.store(hashed.groupBy("sender").cogroup(answers.groupBy("sender"))
                           .applyInArrow(_losses, "doc_id long, lost binary")
                           .groupBy("doc_id").agg(F.collect_list("lost").alias("lost")))
    changed = (possibly_among(rows, losses).join(losses, "doc_id", "left")
               .mapInArrow(partial(_strip, min_length=min_length),
                           "doc_id long, n_lines long, n_dropped long, kept string"))
    same = surely_not_among(rows, losses).select(
        "doc_id", (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"), F.col("text").alias("kept"))
    return changed.unionByName(same)
