"""Remove passages that an earlier document already has, with suffix arrays.

Two documents share a passage of 50 bytes only if they share the 20-byte gram
with the smallest hash in it.  So documents first exchange those hashes, and
text without a shared one is never looked at again.  The other text is cut
into pieces, one for each such gram, that hold all 50-byte windows around it.
Pieces are known by a hash; one document is asked for the text of each.
Equal windows always meet under the same gram.  There the parts of distinct
pieces that others may have too are sorted by their suffixes; equal windows lie
side by side in that order, and each learns the smallest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farebox.llm.corpus import text_steps
from farebox.llm.exact_dedup import golomb_decode, golomb_encode
from farebox.llm.membership import possibly_among, surely_not_among
from farebox.llm.suffix_sorting import suffix_array
from farebox.sources.scratch import Scratch

LENGTH, GRAM = 50, 20
HASH_BITS = 48
# Where the words of eight bytes start that cover a window.
WINDOW_WORDS = (*range(0, LENGTH - 8, 8), LENGTH - 8)
# Most windows in one piece.
PIECE = LENGTH - GRAM + 1
# Pairs of hash and document that a task gathers before it sends them.
SENT_PAIRS = 4_000_000
# Bytes that are looked at together, unless one gram alone has more.
SORTED_BYTES = 400_000
# Text, in bytes, whose hashes one owner gathers.
BYTES_PER_OWNER = 20_000_000
SPANS = "array<struct<start:long,end:long>>"
# Distinct pieces under one gram from which on its windows are compared singly.
CROWDED_PIECES = 20_000


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as an integer."""
    return np.ndarray(len(data) - 7, "<u8", data, 0, (1,))


def window_hashes(data: np.ndarray) -> np.ndarray:
    """For each window of 50 bytes, the smallest hash among its grams."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    words, n = _words(data), len(data) - GRAM + 1
    grams = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(31)
    grams = (grams + words[8:8 + n]) * np.uint64(0xC2B2AE3D27D4EB4F)
    grams ^= grams >> np.uint64(29)
    grams = (grams + words[12:12 + n]) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    for width in (1, 2, 4, 8):
        grams = np.minimum(grams[:-width], grams[width:])
    return np.minimum(grams[:-(PIECE - 16)], grams[PIECE - 16:])


def _runs(batch: pa.RecordBatch) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, and each run of windows with one hash: row, start, length, hash."""
    texts = [t.encode() for t in batch.column("text").to_pylist()]
    joined = b"".join(texts)
    hashes = window_hashes(np.frombuffer(joined, np.uint8))
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    windows = np.maximum(0, ends - starts - LENGTH + 1)
    row = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    where = at + starts[row]
    own = (hashes[where] >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    new = np.ones(len(row), bool)
    new[1:] = (own[1:] != own[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    # A gram that repeats can hold a run together for longer than a piece may be.
    lengths = np.diff(np.append(first, len(row)))
    parts = (lengths + PIECE - 1) // PIECE
    first = (np.repeat(first, parts)
             + PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)))
    lengths = np.diff(np.append(first, len(row)))
    return joined, row[first], where[first], lengths, own[first]


def _by(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns' slices for each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
    for a, b in zip(cuts, [*cuts[1:], len(keys)]):
        yield keys[a], *(c[a:b] for c in columns)


def _shared(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs sorted by hash, where each hash starts, and which pairs' hash has several documents."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]))[:len(hashes)]
    hashes, docs = hashes[fresh], docs[fresh]
    first = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    several = (np.diff(np.append(np.flatnonzero(first), len(hashes))) > 1)[np.cumsum(first) - 1]
    return np.stack([hashes, docs]), first, several


def _told(pairs: np.ndarray) -> pa.RecordBatch:
    """Each document with its shared hashes."""
    rows = [(int(doc), own.tobytes()) for doc, own in _by(pairs[1], pairs[0])]
    docs, hashes = zip(*rows) if rows else ((), ())
    return pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "hashes": pa.array(hashes, pa.binary())})


MESSAGE = ("owner long, n long, k long, quotients binary, remainders binary, docs binary, "
           "doc_id long, hashes binary")


def _width(owners: int) -> int:
    """How many hashes each owner's range has."""
    return (1 << HASH_BITS) // owners + 1


def _announce(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """Messages to the owners of ranges of hashes: each hash once, with one document.

    Hashes that several documents of this task have are known to be shared.
    Those documents are told directly, however many they are; the rows for
    them only pass through some owner.
    """
    width = _width(owners)

    def send() -> pa.RecordBatch:
        pairs, first, several = _shared(*np.concatenate(gathered, axis=1))
        rows = []
        for owner, hashes, docs in _by(pairs[0, first] // width, *pairs[:, first]):
            narrow = np.uint32 if docs.min() >= 0 and docs.max() < 1 << 32 else np.int64
            rows.append({"owner": int(owner), "n": len(hashes), "docs": docs.astype(narrow).tobytes(),
                         **dict(zip(("k", "quotients", "remainders"),
                                    golomb_encode(hashes - owner * width)))})
        rows += [{"owner": r["doc_id"] % owners, **r} for r in _told(pairs[:, several]).to_pylist()]
        return pa.RecordBatch.from_pylist(rows, pa.schema(
            [(c, pa.binary() if kind == "binary" else pa.int64())
             for c, kind in map(str.split, MESSAGE.split(", "))]))

    gathered, n = [], 0
    for step in text_steps(batches):
        _, row, _, _, hashes = _runs(step)
        gathered.append(np.stack([hashes, step.column("doc_id").to_numpy()[row]]))
        n += len(row)
        if n > SENT_PAIRS:
            yield send()
            gathered, n = [], 0
    if n:
        yield send()


def _answer(owners: int):
    """An owner tells documents which of their hashes other tasks have as well."""
    def answer(messages: pa.Table) -> pa.Table:
        hashes, docs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        direct = pc.is_valid(messages.column("doc_id"))
        for m in messages.filter(pc.invert(direct)).to_pylist():
            hashes.append(golomb_decode(m["n"], m["k"], m["quotients"], m["remainders"])
                          + m["owner"] * _width(owners))
            docs.append(np.frombuffer(m["docs"], np.uint32 if len(m["docs"]) == 4 * m["n"] else np.int64)
                        .astype(np.int64))
        pairs, _, several = _shared(np.concatenate(hashes), np.concatenate(docs))
        return pa.concat_tables([messages.filter(direct).select(["doc_id", "hashes"]),
                                 pa.Table.from_batches([_told(pairs[:, several])])])

    return answer


def _keys(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One number for each row and value, so that they can be searched for together."""
    return (values.view(np.uint64) ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)


def _around(step: pa.RecordBatch, rows: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces around ``grams`` of the texts in ``rows``: row, start, windows, gram, mark, and the pieces.

    The mark is a hash of the piece.
    """
    joined, row, where, lengths, hashes = _runs(step)
    chosen = np.flatnonzero(np.isin(_keys(row, hashes), _keys(rows, grams)))
    row, where, lengths, hashes = row[chosen], where[chosen], lengths[chosen], hashes[chosen]
    pieces = np.empty(len(chosen), object)
    pieces[:] = [joined[a:a + n + LENGTH - 1] for a, n in zip(where.tolist(), lengths.tolist())]
    marks = np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces)).view(np.int64)
    sizes = pc.binary_length(step.column("text")).to_numpy(zero_copy_only=False)
    return row, where - (np.cumsum(sizes) - sizes)[row], lengths, hashes, marks, pieces


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the pieces around the shared grams are, without their text."""
    for step in text_steps(batches):
        told = [b"".join(h) for h in step.column("hashes").to_pylist()]
        rows = np.repeat(np.arange(len(told)), [len(h) // 8 for h in told])
        row, start, lengths, hashes, marks, _ = _around(step, rows, np.frombuffer(b"".join(told), np.int64))
        yield pa.record_batch({"doc_id": step.column("doc_id").to_numpy()[row], "start": start,
                               "n": lengths, "gram": hashes, "mark": marks})


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the pieces that each document is asked for, once each."""
    for step in text_steps(batches):
        asked = step.column("asked")
        rows = np.repeat(np.arange(len(asked)), pc.list_value_length(asked).to_numpy())
        grams, wanted = (x.to_numpy() for x in asked.flatten().flatten())
        row, _, _, hashes, marks, pieces = _around(step, rows, grams)
        found, at = np.unique(_keys(row, marks), return_index=True)
        at = at[np.isin(found, _keys(rows, wanted))]
        yield pa.record_batch({
            "gram": hashes[at], "mark": marks[at], "piece": pa.array(pieces[at], pa.binary()),
            "first": step.column("doc_id").to_numpy()[row[at]]})


def common_parts(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the windows from the first to the last that another one may have too.

    Returns where they start and end (both 0 without any), and never misses one.
    """
    sizes = np.array([len(p) for p in pieces])
    words = _words(np.frombuffer(b"".join(pieces), np.uint8))
    piece = np.repeat(np.arange(len(pieces)), sizes - LENGTH + 1)
    starts = np.cumsum(sizes) - sizes
    at = np.arange(len(piece)) + piece * (LENGTH - 1)
    hashes = np.zeros(len(at), np.uint64)
    for part in WINDOW_WORDS:
        hashes = (hashes ^ words[at + part]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    order = np.argsort(hashes, kind="stable")
    hashes, piece = hashes[order], piece[order]
    groups = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    # The order is stable, so the pieces of a group ascend.
    last = np.append(groups[1:], len(hashes)) - 1
    shared = np.repeat(piece[groups] != piece[last], last - groups + 1)
    piece, window = piece[shared], (at[order] - starts[piece])[shared]
    first, end = np.full(len(pieces), PIECE), np.zeros(len(pieces), np.int64)
    np.minimum.at(first, piece, window)
    np.maximum.at(end, piece, window + 1)
    return np.where(end > 0, first, 0), end


def first_documents(pieces: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each window of each piece, the smallest document that has it."""
    # 0 ends the text and 1 each piece; no window reaches across them.
    plain = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    codes = np.frombuffer(plain, np.uint8)
    # Bytes 0 and 1 of a text move to 0xFE and 0xFF, which UTF-8 never has.
    codes = np.where(codes < 2, codes + 0xFE, codes).astype(np.uint8)
    ends = np.cumsum(sizes)
    text = np.insert(codes, ends, 1)
    text = np.append(text, 0).astype(np.uint8)
    starts = ends - sizes + np.arange(len(pieces))
    windows = sizes - LENGTH + 1
    owner = np.full(len(text), -1)
    first = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    owner[first] = np.repeat(np.arange(len(pieces)), windows)
    order = np.array(suffix_array(text.tobytes()))
    order = order[owner[order] >= 0]
    words = _words(np.append(text, np.zeros(8, np.uint8)))
    same = np.ones(len(order) - 1, bool)
    for at in WINDOW_WORDS:
        own = words[order + at]
        same &= own[1:] == own[:-1]
    groups = np.flatnonzero(np.append(True, ~same))
    smallest = np.minimum.reduceat(docs[owner[order]], groups)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    return np.split(found[first], np.cumsum(windows)[:-1])


def _by_gram(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[bool, list[tuple]]]:
    """Pieces of one gram after the other, and whether the gram is a crowded one.

    The pieces of a crowded gram come in several parts.
    """
    rows, gram, crowded = [], None, False
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "mark", "piece", "first"))):
            if row[0] != gram:
                if rows:
                    yield crowded, rows
                rows, gram, crowded = [], row[0], False
            rows.append(row)
            if len(rows) > most:
                crowded = True
                yield crowded, rows
                rows = []
    if rows:
        yield crowded, rows


def _sort(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Resolve the pieces of several grams together, some hundred kilobytes at a time.

    Returns those whose windows do not all belong to the piece's own document.
    """
    def resolve() -> pa.RecordBatch:
        grams, marks, pieces, docs = zip(*waiting)
        starts, ends = common_parts(pieces)
        close = np.flatnonzero(ends).tolist()
        # What surrounds a common passage is cut off here, and what remains is often the same.
        parts = [pieces[i][starts[i]:ends[i] + LENGTH - 1] for i in close]
        first: dict[bytes, int] = {}
        under: dict[int, set[bytes]] = {}
        for part, i in zip(parts, close):
            first[part] = min(docs[i], first.get(part, docs[i]))
            under.setdefault(grams[i], set()).add(part)
        # A part that is alone under its gram has no window in common with others.
        several = [part for own in under.values() if len(own) > 1 for part in own]
        found = dict(zip(several, first_documents(several, np.array([first[p] for p in several])))
                     ) if several else {}
        changed, firsts = [], []
        for part, i in zip(parts, close):
            smallest = found.get(part, first[part])
            if np.any(smallest != docs[i]):
                own = np.full(len(pieces[i]) - LENGTH + 1, docs[i])
                own[starts[i]:ends[i]] = smallest
                changed.append(i)
                firsts.append(own)
        return pa.record_batch({
            "gram": pa.array([grams[i] for i in changed], pa.int64()),
            "mark": pa.array([marks[i] for i in changed], pa.int64()),
            "firsts": pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, firsts)]), pa.int32()),
                pa.array(np.concatenate([np.zeros(0, np.int64), *firsts]), pa.int64()))})

    waiting: list[tuple] = []
    size = 0
    for crowded, rows in _by_gram(batches, most):
        if not crowded:
            waiting += rows
            size += sum(len(r[2]) for r in rows)
        if size > SORTED_BYTES:
            yield resolve()
            waiting, size = [], 0
    if waiting:
        yield resolve()


def _crowded(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for crowded, rows in _by_gram(batches, most):
        if crowded:
            grams, marks, pieces, docs = zip(*rows)
            yield pa.record_batch({"gram": pa.array(grams, pa.int64()),
                                   "mark": pa.array(marks, pa.int64()),
                                   "piece": pa.array(pieces, pa.binary()),
                                   "first": pa.array(docs, pa.int64())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated windows out of all texts of a step at once."""
    for step in text_steps(batches):
        joined = np.frombuffer(b"".join(t.encode() for t in step.column("text").to_pylist()), np.uint8)
        sizes = pc.binary_length(step.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        repeats = step.column("repeats")
        row = np.repeat(np.arange(len(sizes)), pc.fill_null(pc.list_value_length(repeats), 0).to_numpy())
        begin, n, flags = repeats.flatten().flatten()
        given = pc.list_value_length(flags).to_numpy()
        flags, begin = flags.flatten().to_numpy(zero_copy_only=False), starts[row] + begin.to_numpy()
        # One flag stands for all windows of a piece.
        whole = given == 1
        first = np.cumsum(given) - given
        alike = whole & flags[np.minimum(first, max(len(flags) - 1, 0))] if len(flags) else whole
        single = flags & np.repeat(~whole, given)
        at = (np.repeat(begin - first, given) + np.arange(len(flags)))[single]
        copies = np.flatnonzero(pc.fill_null(step.column("copy"), False).to_numpy(zero_copy_only=False)
                                & (sizes >= LENGTH))
        edge = (np.bincount(np.concatenate([begin[alike], at, starts[copies]]), minlength=len(joined) + 1)
                - np.bincount(np.concatenate([begin[alike] + n.to_numpy()[alike] + LENGTH - 1, at + LENGTH,
                                              ends[copies]]), minlength=len(joined) + 1))
        gone = np.cumsum(edge)[:-1] > 0
        # Runs of removed bytes end where a text does.
        inner = np.zeros(len(joined) + 1, bool)
        inner[1:-1] = True
        inner[starts] = inner[ends] = False
        opens = np.flatnonzero(gone & ~(np.append(False, gone[:-1]) & inner[:-1]))
        closes = np.flatnonzero(gone & ~(np.append(gone[1:], False) & inner[1:])) + 1
        owner = np.searchsorted(ends, opens, side="right")
        left = np.append(0, np.cumsum(~gone))
        offsets = lambda counts: np.append(0, np.cumsum(counts)).astype(np.int32)
        yield pa.record_batch({
            "doc_id": step.column("doc_id"), "n_bytes": sizes,
            "n_removed": sizes - (left[ends] - left[starts]),
            "kept": pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(offsets(left[ends] - left[starts])), pa.py_buffer(joined[~gone].tobytes())]),
            "spans": pa.ListArray.from_arrays(
                pa.array(offsets(np.bincount(owner, minlength=len(sizes)))),
                pa.StructArray.from_arrays([pa.array(opens - starts[owner]), pa.array(closes - starts[owner])],
                                           ["start", "end"]))})


def remove_repeats(docs: DataFrame, scratch: Scratch, crowded: int = CROWDED_PIECES) -> DataFrame:
    """Cut passages of 50 bytes or more that a document with a smaller doc_id has too.

    Takes doc_id and text from ``docs`` and returns, one row for each input
    row, doc_id, n_bytes (of the text in UTF-8), n_removed, kept (the bytes
    that stay) and spans (start and end of each removed run).  Texts are judged
    as they came in, and repeats within one document stay.  A null text counts
    as empty.  A row without doc_id is left whole and is no source for others;
    rows that repeat a doc_id must have equal texts.  Other columns are
    ignored; an empty table gives an empty result.  Grams with more than
    ``crowded`` distinct pieces are compared window by window, in a grouping
    that no single task has to hold.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.where("doc_id IS NOT NULL")
    # Equal texts enter the search once, as their smallest document.
    digests = scratch.store(texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                                         F.octet_length("text").alias("size")))
    equal = (digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last"))
    copies = scratch.store(digests.join(equal, "digest").where("doc_id != first")
                           .select("doc_id").distinct().withColumn("copy", F.lit(True)))
    originals = surely_not_among(texts, copies).unionByName(
        possibly_among(texts, copies).join(copies, "doc_id", "left_anti"))
    n_windows = digests.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_windows // BYTES_PER_OWNER)
    shared = scratch.store(originals.mapInArrow(partial(_announce, owners=owners), MESSAGE)
                           .groupBy("owner").applyInArrow(_answer(owners), "doc_id long, hashes binary")
                           .groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes")))
    pieces = scratch.store(possibly_among(texts, shared).join(shared, "doc_id").mapInArrow(
        _cut, "doc_id long, start long, n long, gram long, mark long"))
    scratch.drop(shared, digests)
    distinct = scratch.store(pieces.groupBy("gram", "mark").agg(F.min("doc_id").alias("first")))
    # Under a gram with one distinct piece, all windows belong to that piece's first document.
    various = (distinct.groupBy("gram").agg(F.min("mark").alias("least"), F.max("mark").alias("most"))
               .where("least < most"))
    asked = scratch.store(distinct.join(various, "gram", "left_semi").groupBy(F.col("first").alias("doc_id"))
                          .agg(F.collect_list(F.struct("gram", "mark")).alias("asked")))
    fetched = scratch.store(possibly_among(texts, asked).join(asked, "doc_id")
                            .mapInArrow(_fetch, "gram long, mark long, piece binary, first long"))
    scratch.drop(asked)
    in_order = fetched.repartition("gram").sortWithinPartitions("gram")
    sorted_ = in_order.mapInArrow(partial(_sort, most=crowded), "gram long, mark long, firsts array<long>")
    windows = (in_order.mapInArrow(partial(_crowded, most=crowded),
                                  "gram long, mark long, piece binary, first long")
               .select("gram", "mark", "first", F.posexplode(F.transform(
                   F.sequence(F.lit(1), F.length("piece") - LENGTH + 1),
                   lambda i: F.substring("piece", i, F.lit(LENGTH)))).alias("at", "window")))
    smallest = windows.groupBy("window").agg(F.min("first").alias("smallest"))
    singly = (windows.join(smallest, "window").groupBy("gram", "mark")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "smallest"))),
                               lambda w: w["smallest"]).alias("firsts")))
    found = (distinct.join(sorted_.union(singly), ["gram", "mark"], "left")
             .select("gram", "mark", F.coalesce("firsts", F.array("first")).alias("firsts")))
    repeats = scratch.store(
        pieces.join(found, ["gram", "mark"])
        .withColumn("flags", F.transform("firsts", lambda f: f < F.col("doc_id")))
        .where(F.exists("flags", lambda f: f))
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "flags")).alias("repeats")))
    scratch.drop(pieces, distinct, fetched)
    losing = scratch.store(repeats.join(copies, "doc_id", "full"))
    changed = possibly_among(rows, losing).join(losing, "doc_id", "left").mapInArrow(
        _remove, f"doc_id long, n_bytes long, n_removed long, kept binary, spans {SPANS}")
    return changed.unionByName(surely_not_among(rows, losing).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.col("text").cast("binary").alias("kept"), F.array().cast(SPANS).alias("spans")))
