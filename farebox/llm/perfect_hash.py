"""Minimal perfect hashing of 128-bit keys.

Every key claims a place in a bitmap.  A key that is alone there owns it; keys
that meet go on to the next, smaller bitmap, until none is left.  The number of
owned places before a key's own is its index, so n keys get the indexes 0 to
n - 1 at a cost of about four bits each.
"""

from __future__ import annotations

import numpy as np

# Places for each key that is still without one.
ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key, a row of two unsigned words, falls in a level's bitmap."""
    seed = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    mixed = (keys[:, 0] ^ seed) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(32)) ^ keys[:, 1]) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bitmaps that give distinct ``keys`` (n rows of two unsigned words) an index each."""
    levels = []
    while len(keys):
        at = _places(keys, len(levels), ROOM * len(keys))
        owned = np.bincount(at, minlength=ROOM * len(keys)) == 1
        levels.append(owned)
        keys = keys[~owned[at]]
    return levels


def indexes(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The index of each key.  A key that ``build`` did not get has any index, or -1."""
    found = np.full(len(keys), -1)
    left, before = np.arange(len(keys)), 0
    for level, owned in enumerate(levels):
        at = _places(keys[left], level, len(owned))
        rank = np.cumsum(owned)
        here = owned[at]
        found[left[here]] = before + rank[at[here]] - 1
        left, before = left[~here], before + int(rank[-1])
    return found
