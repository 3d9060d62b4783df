"""Exact set similarity inside a block of documents, by traversing a signature tree with itself.

A leaf is a document: a bitmap of its hashed shingles and their number. A node
above joins neighbours in size order: the OR of their bitmaps and the range of
their sizes. Two nodes are compared further only if the bits they have in common
allow an overlap that the similarity asks for at their smallest sizes.
"""

from __future__ import annotations

import numpy as np

#: Children of a node.
FAN_OUT = 8


class Tree:
    """Levels from the leaves up: bitmaps, smallest and largest size, most shingles beyond a document's bits."""

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets], np.int64)
        bits = 1 << int(max(9, min(15, int(2 * np.median(size)).bit_length())))
        maps = np.zeros((len(sets), bits), bool)
        for i, s in enumerate(sets):
            maps[i, (s >> np.uint64(17)).astype(np.int64) & (bits - 1)] = True
        spare = size - maps.sum(1)
        self.levels = [(np.packbits(maps, axis=1).view(np.uint64), size, size, spare)]
        while len(self.levels[-1][1]) > 1:
            bitmap, low, high, spare = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((
                np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)
            ))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether pairs of nodes may hold a similar pair of documents."""
        bitmap, low, high, spare = self.levels[level]
        near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        most = np.zeros(len(a), np.int64)
        for i in range(0, len(a), 4096):
            part = slice(i, i + 4096)
            most[part] = np.bitwise_count(bitmap[a[part]] & bitmap[b[part]]).sum(1, dtype=np.int64)
        most = np.minimum(most + np.minimum(spare[a], spare[b]), np.minimum(high[a], high[b]))
        return near & ((100 + percent) * most >= percent * (low[a] + low[b]))


def similar_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A root for each document, the same for two of them if similar pairs connect them.

    ``sets`` hold sorted distinct hashes, by ascending length. Two documents are
    similar if 100 times their overlap is at least ``percent`` times their union.
    """
    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    tree = Tree(sets)
    a = b = np.zeros(1, np.int64)
    for level in range(len(tree.levels) - 1, -1, -1):
        keep = tree.possible(level, a, b, percent)
        a, b = a[keep], b[keep]
        if level:
            n = len(tree.levels[level - 1][1])
            left, right = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
            a, b = (FAN_OUT * a[:, None] + left).ravel(), (FAN_OUT * b[:, None] + right).ravel()
            inside = (a <= b) & (b < n)
            a, b = a[inside], b[inside]
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        if i != j and (x := find(i)) != (y := find(j)):
            both = len(sets[i]) + len(sets[j])
            merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
            overlap = int((merged[1:] == merged[:-1]).sum())
            if 100 * overlap >= percent * (both - overlap):
                root[max(x, y)] = min(x, y)
    return np.array([find(i) for i in range(len(sets))], np.int64)
