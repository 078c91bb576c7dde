"""A compact filter that keeps rows nobody asks for out of a shuffle.

The wanted ids set bits in a bitmap of fixed size, cut into pages.  The pages
are small enough to broadcast whatever the number of ids; with very many of
them more rows pass, but none is lost.  A join with the ids themselves behind
the filter removes the rows that passed by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB of bits, in pages of 64 KB.
BITS, PAGE_BITS = 1 << 26, 1 << 19


def _bitmap(slots: pa.Table) -> pa.Table:
    """One page with the bits at ``slots`` set."""
    bits = np.zeros(PAGE_BITS, np.uint8)
    bits[slots.column("slot").to_numpy() % PAGE_BITS] = 1
    words = np.packbits(bits, bitorder="little").view(np.int64)
    return pa.table({"_page": slots.column("page")[:1], "_words": pa.array([words], pa.list_(pa.int64()))})


def _passes(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, Column]:
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS))
    wanted = ids.select(slot(F.col(ids.columns[0])).alias("slot")).distinct()
    pages = (wanted.select("slot", F.floor(F.col("slot") / PAGE_BITS).alias("page"))
             .groupBy("page").applyInArrow(_bitmap, "_page long, _words array<long>"))
    own = slot(rows[column])
    word = F.floor(own % PAGE_BITS / 64).cast("int")
    bit = F.call_function("bit_get", F.get("_words", word), (own % 64).cast("int"))
    return F.broadcast(pages), (F.floor(own / PAGE_BITS) == F.col("_page")) & (bit == 1)


def possibly_among(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose ``column`` is among the first column of ``ids``, and a few others.

    The values of both must have the same type.
    """
    return rows.join(*_passes(rows, ids, column), "left_semi")


def surely_not_among(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows that ``possibly_among`` leaves out."""
    return rows.join(*_passes(rows, ids, column), "left_anti")
