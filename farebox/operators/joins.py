"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir

# Largest small side, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 200_000


def join_checked_small(large: DataFrame, small: DataFrame, on: Column | list[str],
                       how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only if it is small.

    ``small`` is checkpointed (written once to the session's checkpoint
    folder) and counted from there.  Within the bound it is broadcast, so a
    hot key of ``large`` is never gathered into one task; beyond it the join
    is left to a shuffle join, where adaptive execution splits skewed
    partitions.
    """
    ensure_checkpoint_dir(large.sparkSession)
    kept = small.checkpoint()
    if kept.count() <= max_rows:
        kept = F.broadcast(kept)
    return large.join(kept, on, how)
