"""Suffix arrays by linear grouping construction.

Every suffix starts with a longest Lyndon word.  Suffixes with the same one
form a group, and the order of the groups is the order of those words.  The
groups are built from the highest down: each suffix of a group points to the
nearest earlier suffix in a lower group, whose own Lyndon word it extends, so
that one moves up into a new group.  A pass over the finished order then puts
the suffixes of each group in place, each right when the next smaller suffix
behind it is reached.  No part of the text is renamed or sorted again.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    The last byte must be smaller than every other one.
    """
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    place = [0] * size  # of each suffix in ``order``
    group = [0] * size  # where each suffix's group starts
    end: dict[int, int] = {}  # of each group, by its start
    start = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[start]]:
            end[start] = start = at
        place[suffix], group[suffix] = at, start
    end[start] = size
    before = [-1] * size  # nearest earlier suffix in a lower group

    last = size
    while last:
        start = group[order[last - 1]]
        members = order[start:last]
        if len(members) > 1:
            members.sort()
        pointed: dict[int, int] = {}
        for suffix in members:
            to = suffix - 1
            while to >= 0 and group[to] >= start:
                to = before[to]
            before[suffix] = to
            if to >= 0:
                pointed[to] = pointed.get(to, 0) + 1
        last = start
        # Those extended more often get the higher groups.
        by_times: dict[int, list[int]] = defaultdict(list)
        for to, times in pointed.items():
            by_times[times].append(to)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for to in by_times[times]:
                own = group[to]
                new = end[own] - 1
                end[own] = new
                other, at = order[new], place[to]
                order[new], order[at], place[to], place[other] = to, other, new, at
                moved[own] = moved.get(own, 0) + 1
            for own, count in moved.items():
                new = end[own]
                end[new] = new + count
                for at in range(new, new + count):
                    group[order[at]] = new

    ranked = [-1] * size
    ranked[0] = size - 1
    free = list(range(size))  # next free place of each group, by its start
    waiting = bytearray(b"\1") * size
    waiting[size - 1] = 0
    for at in range(size):
        suffix = ranked[at] - 1
        while suffix >= 0 and waiting[suffix]:
            start = group[suffix]
            ranked[free[start]] = suffix
            free[start] += 1
            waiting[suffix] = 0
            suffix = before[suffix]
    return ranked
