"""Vectorised word handling for Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. All six are single bytes in UTF-8, so the byte buffer of an
Arrow column is split directly: no Python string is made per word. Words and word
sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LONG_WORD = 256
_GRAM = np.uint64(0x9E3779B97F4A7C15)


def is_word(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return _IS_WORD[data]


@dataclass
class Words:
    """The words of a batch of texts: byte spans in ``data``, grouped by text."""

    data: np.ndarray        # bytes of all texts, one after another
    text_starts: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray      # byte offset of each word
    ends: np.ndarray
    first: np.ndarray       # index of each text's first word, and the word count

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1:-1][edges]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    closes[edges] = inside[1:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word, from its bytes alone."""
    size = words.ends - words.starts
    out = mix(size.astype(np.uint64) + _GRAM)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(padded) - 7, "<u8", padded.data, strides=(1,))
    rows, at, left = np.arange(len(size)), words.starts, size
    if (size > _LONG_WORD).any():
        for i in np.flatnonzero(size > _LONG_WORD):
            out[i] = xxhash.xxh64_intdigest(words.data[words.starts[i]:words.ends[i]].tobytes())
        keep = size <= _LONG_WORD
        rows, at, left = rows[keep], at[keep], left[keep]
    while len(rows):
        chunk = eights[at]
        short = np.maximum(0, 8 - left).astype(np.uint64) * np.uint64(8)
        chunk = (chunk << short) >> short
        out[rows] = mix(out[rows] ^ chunk)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` consecutive values from each position, ignoring text borders.

    Longer sequences are joined from sequences of doubled length, so the cost grows with
    the logarithm of the size. The result has ``size - 1`` values fewer than the input.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out, have, power, step = None, 0, hashes, 1
    while True:
        if size & step:
            if out is None:
                out = power
            else:
                n = len(hashes) - have - step + 1
                out = mix(out[:n] * _GRAM + power[have:have + n])
            have += step
        if have == size:
            return out
        n = len(power) - step
        power = mix(power[:n] * _GRAM + power[step:step + n])
        step *= 2
