"""A compressed full-text index over word sequences, searched backwards.

The index keeps the Burrows-Wheeler transform of its passages in a wavelet tree (one
bit vector per bit of the word codes, with rank counts per 64 bits) and one mark per
row where the first ``window - 1`` words change. Suffixes are sorted by their first
``window`` words only, which is all that a search for windows of that length needs.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Rank queries over a sequence of codes, stored level by level."""

    def __init__(self, codes: np.ndarray, size: int):
        self.levels = []
        for bit in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            ones = (codes >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def descend(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` ends up after following each code's bits to its leaf."""
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            at = np.where((codes >> bit) & 1 == 1, zeros + ones, at - ones)
        return at


class PassageIndex:
    """Counts how often each window of ``window`` words occurs in weighted passages."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, weights: np.ndarray, window: int):
        """``codes`` holds the passages' words as numbers from 1, one passage after another."""
        self.window = window
        text = np.zeros(len(codes) + len(sizes), np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes
        order, same = self._sort(text)
        starts = np.flatnonzero(~same)
        self.run_of = np.cumsum(~same) - 1
        self.runs = np.append(starts, len(text))
        self.weight = np.concatenate([[0], np.cumsum(np.repeat(weights, sizes + 1)[order], dtype=np.int64)])
        size = int(text.max()) + 1
        self.tree = WaveletTree(text[order - 1], size)
        symbols = np.arange(size)
        first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))[:-1]])
        self.base = first - self.tree.descend(symbols, np.zeros(size, np.int64))

    def _sort(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes by their first ``window`` words; and whether a row shares all but the last with the row above."""
        def later(rank: np.ndarray, shift: int) -> np.ndarray:
            return np.concatenate([rank[shift:], np.zeros(min(shift, len(rank)), np.int64)])

        rank, depth = text, 1
        while 2 * depth < self.window:
            key = rank * (int(rank.max()) + 1) + later(rank, depth)
            order = np.argsort(key)
            key = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            depth *= 2
        order = np.argsort(rank * (int(rank.max()) + 1) + later(rank, self.window - depth))
        head, tail = rank[order], later(rank, self.window - 1 - depth)[order]
        same = np.zeros(len(text), bool)
        same[1:] = (head[1:] == head[:-1]) & (tail[1:] == tail[:-1])
        return order, same

    def window_weights(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Total weight of each window of the given passages, by the window's first word.

        All passages are read backwards in step. Each step extends the match by one word
        to the left; once a match has the full length, its last word is dropped by widening
        the row range to all rows that share the shorter match. A match that isn't in the
        index keeps an empty range until it is dropped.
        """
        out = np.zeros(len(codes), np.int64)
        ends = np.cumsum(sizes)
        longest_first = np.argsort(-sizes, kind="stable")
        ends, sizes = ends[longest_first], sizes[longest_first]
        n = len(self.weight) - 1
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), n)
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step, "left"))
            at = ends[:active] - 1 - step
            symbol = codes[at]
            both = self.tree.descend(np.concatenate([symbol, symbol]), np.concatenate([low[:active], high[:active]]))
            low, high = both[:active] + self.base[symbol], both[active:] + self.base[symbol]
            if step >= self.window - 1:
                out[at] = self.weight[high] - self.weight[low]
                run = self.run_of[np.minimum(low, n - 1)]
                low, high = self.runs[run], self.runs[run + 1]
        return out
