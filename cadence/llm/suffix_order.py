"""Suffix arrays by linear grouping.

The Lyndon prefix of a suffix ends where the next smaller suffix begins. Suffixes with
equal Lyndon prefixes form a group, and groups are in the order of their prefixes.

1. Suffixes start out grouped by their first byte. Groups are finished from the
   greatest down. Whatever is finished is at least as great as what is left, so the
   previous smaller suffix of a finished one is the nearest unfinished one before it.
   The finished prefix extends that one's prefix, which moves it to a new group just
   above its old one.
2. Within a group, suffixes are in the order of what follows their common prefix: their
   next smaller suffixes. These come earlier in the array, so reading the array from its
   start gives each suffix the next free place of its group.

Each byte is finished, moved for and placed once, so the time is linear.
"""

from __future__ import annotations

import numpy as np

#: Strings that are compared at once.
COMPARED_AT_ONCE = 1 << 16


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text``, smallest suffix first."""
    n = len(text)
    members: list[list[int]] = [[] for _ in range(257)]
    for i, byte in enumerate(text):
        members[byte + 1].append(i)
    # Group 0 stays empty and ends the chain of groups.
    group = [byte + 1 for byte in text]
    below, above = list(range(-1, 256)), list(range(1, 258))
    # Finished suffixes form runs: each run's last one knows its first, and vice versa.
    first_of, last_of = [-1] * (n + 1), [-1] * (n + 1)
    next_smaller = [0] * n
    finished = []
    above[256] = top = 257
    members.append([])
    below.append(256)
    above.append(-1)
    while top := below[top]:
        own = [i for i in members[top] if group[i] == top]
        members[top] = own
        if not own:
            continue
        finished.append(top)
        extended = []
        for i in own:
            first = first_of[i - 1] if i and first_of[i - 1] >= 0 else i
            last = last_of[i + 1] if last_of[i + 1] >= 0 else i
            next_smaller[i] = last + 1
            first_of[i] = last_of[i] = i
            first_of[last], last_of[first] = first, last
            if first:
                extended.append(first - 1)
        # One that is extended several times moves up once for each.
        while extended:
            moved: dict[int, int] = {}
            again, before = [], -1
            for i in extended:
                if i == before:
                    again.append(i)
                    continue
                before, old = i, group[i]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    upper = above[old]
                    below.append(old)
                    above.append(upper)
                    below[upper] = above[old] = new
                group[i] = new
                members[new].append(i)
            extended = again

    free, place = [0] * len(members), 0
    for g in reversed(finished):
        free[g] = place
        place += len(members[g])
    # Suffixes with the same next smaller one are chained.
    head, chained = [-1] * (n + 1), [-1] * n
    for i, smaller in enumerate(next_smaller):
        chained[i], head[smaller] = head[smaller], i
    order = [0] * n
    at, i = 0, head[n]
    while True:
        while i >= 0:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            i = chained[i]
        if at == n:
            return order
        i = head[order[at]]
        at += 1


def string_numbers(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers for the strings of ``length`` bytes at ``starts`` (distinct places),
    equal just where the strings are equal."""
    numbers = np.full(len(text), -1, np.int64)
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = np.array(suffix_order(text), np.int64)
    order = order[wanted[order]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    differs = np.ones(len(order), bool)
    for at in range(1, len(order), COMPARED_AT_ONCE):
        here = order[at - 1:at + COMPARED_AT_ONCE]
        found = strings[here]
        differs[at:at + COMPARED_AT_ONCE] = (found[1:] != found[:-1]).any(axis=1)
    numbers[order] = np.cumsum(differs)
    return numbers[starts]
