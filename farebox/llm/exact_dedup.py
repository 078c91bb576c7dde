"""Exact de-duplication by exchange of Golomb-coded fingerprints.

Texts are hashed once.  Every partition then sends its distinct fingerprints,
sorted and Golomb-coded, to the partitions that own their value range.  An
owner answers each sender with a bitmap: one bit for each fingerprint that
another sender has as well.  Only documents whose fingerprint repeats, the
suspects, are shuffled with their text, and those texts are compared byte for
byte.  A group of copies of any size is summed up by partial aggregation
before it moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.membership import possibly_among
from farebox.sources.scratch import Scratch

FINGERPRINT_BITS = 56
FINGERPRINTS_PER_OWNER = 500_000


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """(k, quotients, remainders) of the gaps between sorted distinct integers.

    Each gap is cut at its ``k`` lowest bits.  The upper parts are written in
    unary, ended by a one; the lower parts take ``k`` bits each.
    """
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    k = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rest = np.empty((len(gaps), k), np.uint8)
    for bit in range(k):
        rest[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    return k, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, k: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` sorted integers that ``golomb_encode`` wrote."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    rest = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * k).reshape(n, k)
    gaps <<= np.uint64(k)
    for bit in range(k):
        gaps |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps).astype(np.int64)


def _messages(owners: int):
    """A sender's fingerprints as one coded message for each owner."""
    width = (1 << FINGERPRINT_BITS) // owners + 1

    def send(rows: pa.Table) -> pa.Table:
        prints = np.unique(rows.column("fingerprint").to_numpy())
        owner = prints // width
        out = []
        for o in np.unique(owner):
            own = prints[owner == o]
            k, quotients, remainders = golomb_encode(own - o * width)
            out.append((int(o), rows.column("sender")[0].as_py(), len(own), k, quotients, remainders))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
            ["owner", "sender", "n", "k", "quotients", "remainders"])

    return send


def _bitmaps(rows: pa.Table) -> pa.Table:
    """An owner's answers: which fingerprints of each sender others have too."""
    sent = [golomb_decode(r["n"], r["k"], r["quotients"], r["remainders"])
            for r in rows.select(["n", "k", "quotients", "remainders"]).to_pylist()]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[counts > 1]
    bits = [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sent]
    return pa.table({"owner": rows.column("owner"), "sender": rows.column("sender"),
                     "n": rows.column("n"), "bits": pa.array(bits, pa.binary())})


def _suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """A sender's documents whose fingerprint occurs again, here or elsewhere."""
    prints = rows.column("fingerprint").to_numpy()
    distinct, place, counts = np.unique(prints, return_inverse=True, return_counts=True)
    answers = answers.sort_by("owner")
    elsewhere = np.concatenate(
        [np.unpackbits(np.frombuffer(b, np.uint8), count=n)
         for b, n in zip(answers.column("bits").to_pylist(), answers.column("n").to_pylist())]
        or [np.zeros(0, np.uint8)]).astype(bool)
    repeated = (counts > 1) | elsewhere
    return rows.select(["doc_id"]).filter(pa.array(repeated[place]))


def exact_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text, ...) which copy stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row for
    each input row.  Texts are equal when their bytes are; a null text counts
    as empty.  Of equal texts the row with the largest doc_id stays, and a
    null doc_id is below all others.  Repeated rows with the same doc_id and
    text share one decision, so both are kept or both go.  Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = scratch.store(
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                     F.spark_partition_id().cast("long").alias("sender"))
        .withColumn("fingerprint", F.conv(F.substring("text_sha256", 1, FINGERPRINT_BITS // 4),
                                          16, 10).cast("long")))
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 hashed.count() // FINGERPRINTS_PER_OWNER)
    senders = hashed.groupBy("sender")
    answers = (senders.applyInArrow(_messages(owners), "owner long, sender long, n long, k long, "
                                    "quotients binary, remainders binary")
               .groupBy("owner").applyInArrow(_bitmaps, "owner long, sender long, n long, bits binary"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = scratch.store(senders.cogroup(answers.groupBy("sender"))
                             .applyInArrow(_suspects, f"doc_id {kind}").distinct())
    texts = possibly_among(texts, suspects)
    same = texts["doc_id"].eqNullSafe(suspects["doc_id"])
    # Grouped by the text itself: only equal bytes fall together.
    groups = (texts.join(suspects, same, "left_semi").groupBy("text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (hashed.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
