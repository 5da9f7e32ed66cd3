"""Byte-pair merges of many words at once, on arrays.

A word joins its best pair of neighbours, the leftmost of equals, again and
again until none of its pairs is in the vocabulary. Short words take each
such step together; a long one has a queue of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

NONE = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, by multiplications and shifts."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Pairs:
    """Which neighbouring symbols join: ``joined[rank]`` is what a pair of that rank becomes, low ranks first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, joined: np.ndarray):
        keys = self._keys(left, right)
        self.bits = int(np.ceil(np.log2(max(len(keys), 2)))) + 3
        self.joined = joined.astype(np.int32)
        self.keys, self.ranks_at = np.full((1 << self.bits) + 64, -1, np.int64), np.full((1 << self.bits) + 64, NONE, np.int32)
        slot, rest = self._slots(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slot[rest]] == -1]
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[free]], self.ranks_at[slot[free]] = keys[free], rank[free]
            rest = rest[self.keys[slot[rest]] != keys[rest]]
            slot[rest] += 1

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """NONE where a pair doesn't join; negative symbols never do."""
        keys = self._keys(left, right)
        slot = self._slots(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.ranks_at[slot], NONE)
        rest = np.flatnonzero((held != keys) & (held != -1))
        while len(rest):
            slot[rest] += 1
            held = self.keys[slot[rest]]
            hit = held == keys[rest]
            out[rest[hit]] = self.ranks_at[slot[rest[hit]]]
            rest = rest[~hit & (held != -1)]
        out[(left < 0) | (right < 0)] = NONE
        return out


#: Words of up to so many symbols are merged side by side, one step for all words of equal width.
SIDE_BY_SIDE = 40

Skip = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def merge(symbols: np.ndarray, starts: np.ndarray, pairs: Pairs, skipped: Skip | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The merged symbols of all words in order, and the place that each began at.

    ``starts`` holds where each word starts, 0 first. ``skipped`` gets the
    start, the middle and the rank of possible merges, and says which don't
    take place.
    """
    symbols = symbols.astype(np.int32)
    out = np.full(len(symbols), NONE, np.int32)

    def ranks(left: np.ndarray, right: np.ndarray, start: np.ndarray, middle: np.ndarray) -> np.ndarray:
        found = pairs.ranks(left, right)
        if skipped is not None and len(possible := np.flatnonzero(found != NONE)):
            found[possible[skipped(start[possible], middle[possible], found[possible])]] = NONE
        return found

    widths = np.diff(starts, append=len(symbols))
    short = widths <= SIDE_BY_SIDE
    _merge_short(symbols, starts[short].astype(np.int32), widths[short], pairs, ranks, out)
    for start, width in zip(starts[~short], widths[~short]):
        _merge_long(symbols, start, width, pairs, ranks, out)
    began = np.flatnonzero(out != NONE)
    return out[began], began


def _merge_short(symbols, starts, widths, pairs, ranks, out) -> None:
    """All words as columns, the widest first: each step leaves them one symbol narrower, level with the next."""
    by_width = np.argsort(widths, kind="stable")
    ends = np.searchsorted(widths[by_width], np.arange(SIDE_BY_SIDE + 2))
    at = sym = rank = None
    for width in range(int(widths.max(initial=0)), 0, -1):
        new_at = starts[by_width[ends[width]:ends[width + 1]]] + np.arange(width, dtype=np.int32)[:, None]
        new_sym = symbols[new_at]
        new_rank = ranks(new_sym[:-1].ravel(), new_sym[1:].ravel(), new_at[:-1].ravel(), new_at[1:].ravel()).reshape(width - 1, new_sym.shape[1])
        if at is not None:
            new_at, new_sym, new_rank = (np.concatenate(x, axis=1) for x in ((at, new_at), (sym, new_sym), (rank, new_rank)))
        at, sym, rank = new_at, new_sym, new_rank
        if width == 1:
            out[at] = sym
            return
        best, pick = rank[0].copy(), np.zeros(rank.shape[1], np.int32)
        for k in range(1, width - 1):
            pick[rank[k] < best] = k
            np.minimum(best, rank[k], out=best)
        live = best != NONE
        out[at[:, ~live]] = sym[:, ~live]
        live = np.flatnonzero(live)
        at, sym, rank, best, pick = at[:, live], sym[:, live], rank[:, live], best[live], pick[live]
        each = np.arange(len(live))
        sym[pick, each] = pairs.joined[best]
        for k in range(1, width - 1):  # close the gap that the right half of the merged pair leaves
            moved = k > pick
            np.copyto(at[k], at[k + 1], where=moved)
            np.copyto(sym[k], sym[k + 1], where=moved)
        for k in range(width - 2):
            np.copyto(rank[k], rank[k + 1], where=k >= pick)
        at, sym, rank = at[:-1], sym[:-1], rank[:-1]
        for left, word in ((pick, np.flatnonzero(pick < width - 2)), (pick - 1, np.flatnonzero(pick > 0))):
            i = left[word]
            rank[i, word] = ranks(sym[i, word], sym[i + 1, word], at[i, word], at[i + 1, word])


def _merge_long(symbols, start, width, pairs, ranks, out) -> None:
    """One long word; pairs that can't affect each other's turn don't wait: a queue holds them by rank and place."""
    sym, following = symbols[start:start + width].tolist(), list(range(1, width + 1))
    before = list(range(-1, width - 1))
    place = np.arange(start, start + width)
    first = ranks(symbols[start:start + width - 1], symbols[start + 1:start + width], place[:-1], place[1:])
    current = dict(enumerate(first.tolist()))
    queue = [(r, i) for i, r in current.items() if r != NONE]
    heapq.heapify(queue)

    def renew(i: int) -> None:
        j = following[i]
        r = int(ranks(np.array([sym[i]]), np.array([sym[j]]), place[i:i + 1], place[j:j + 1])[0]) if j < width else NONE
        current[i] = r
        if r != NONE:
            heapq.heappush(queue, (r, i))

    while queue:
        r, i = heapq.heappop(queue)
        if current.get(i) != r:
            continue
        gone = following[i]
        sym[i], following[i] = int(pairs.joined[r]), following[gone]
        current.pop(gone, None)
        sym[gone] = None
        if following[i] < width:
            before[following[i]] = i
        renew(i)
        if before[i] >= 0:
            renew(before[i])
    for i, s in enumerate(sym):
        if s is not None:
            out[start + i] = s
