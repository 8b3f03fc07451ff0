"""Re-Pair: grammar compression of a sequence of words."""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush


def compress(words: list[int]) -> list[tuple[int, int]]:
    """Rules ``(left, right)`` whose last one derives ``words``, two or more numbers.

    Numbers from 0 stand for words as given, ``-1 - i`` for rule ``i``. The most frequent
    pair of neighbours becomes a rule until none occurs twice. What is left is joined in
    pairs, level by level.
    """
    n = len(words)
    symbols: list[int | None] = [*words, None]
    before, after = list(range(-1, n)), list(range(1, n + 2))
    places = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:], strict=False)):
        places[pair].append(i)
    heap = [(-len(own), pair) for pair, own in places.items() if len(own) > 1]
    heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, pair = heappop(heap)
        a, b = pair
        own = [i for i in places.pop(pair, ()) if symbols[i] == a and symbols[after[i]] == b]
        if len(own) < 2:
            continue
        if len(own) < -count:
            # Other rules took some places since the pair was counted.
            places[pair] = own
            heappush(heap, (-len(own), pair))
            continue
        rules.append(pair)
        new = -len(rules)
        found = set()
        for i in own:
            j = after[i]
            if symbols[i] != a or symbols[j] != b:
                continue  # overlaps the place before, as in a a a
            k, h = after[j], before[i]
            symbols[i], symbols[j] = new, None
            after[i], before[k] = k, i
            if h >= 0:
                places[symbols[h], new].append(h)
                found.add((symbols[h], new))
            if k < n:
                places[new, symbols[k]].append(i)
                found.add((new, symbols[k]))
        for other in found:
            if len(places[other]) > 1:
                heappush(heap, (-len(places[other]), other))
    left = [s for s in symbols if s is not None]
    while len(left) > 1:
        joined = []
        for pair in zip(left[::2], left[1::2], strict=False):
            rules.append(pair)
            joined.append(-len(rules))
        left = joined + left[len(left) & ~1:]
    return rules
