"""Texts as templates: numbers, units and names become typed placeholders.

``Anna paid 12 euros`` and ``Anna paid 7 dollars`` are one template. What stood at a
placeholder is kept beside it as a slot value. Whole texts are also compared word by word, as some
have too few words beside their placeholders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tokenscope.llm.words import Words, gram_hashes, mix, split_words, word_hashes

#: Words that are a unit when they follow a number.
UNITS = """% $ € £ cent cents dollar dollars euro euros pound pounds mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces oz lb lbs
ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years mph km/h degree degrees percent""".split()
WINDOW = 6               # tokens in a window
LEAST_LITERAL = 3        # of them, words that aren't placeholders
NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))
_flags = lambda chars: np.isin(np.arange(256), list(chars))
_PUNCTUATION = _flags(b"!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~")
_STOP, _DIGIT, _UPPER, _LOWER = (_flags(x) for x in (b".!?:", b"0123456789", range(65, 91), range(97, 123)))


@dataclass
class Windows:
    """Template windows of a batch of texts: the text and token number of each, its hash, and its slot values."""

    text: np.ndarray
    at: np.ndarray
    content: np.ndarray
    slots: list[np.ndarray]


@dataclass
class PlainWords:
    """The words of a batch of texts without case and outer punctuation: hash, text number, placeholder kind (0 for none), and whether a word goes on a name."""

    value: np.ndarray
    owner: np.ndarray
    kind: np.ndarray
    joined: np.ndarray


def _lower(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and where upper and lower case letters begin (ASCII and Latin-1 letters)."""
    after = np.append(data[1:], np.uint8(0)) if len(data) else data
    accented = (data == 0xC3) & (after >= 0x80) & (after != 0x97) & (after != 0xB7)
    upper = _UPPER[data] | accented & (after < 0x9F)
    out = data + np.uint8(32) * _UPPER[data]
    out[1:] += np.uint8(32) * (accented & (after < 0x9F))[:-1]
    return out, upper, _LOWER[data] | accented & (after >= 0x9F)


def plain_words(column: pa.Array) -> PlainWords:
    """The words of all texts. Null counts as an empty text.

    Punctuation around words and case don't count. A word with a digit is a number. A capitalised
    word is a name, unless it begins a sentence; neighbouring names are one.
    """
    words = split_words(column)
    data, upper, lower = _lower(words.data)
    owner = words.owner()
    solid = np.flatnonzero(~_PUNCTUATION[data])
    from_, to = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.ends)
    real = from_ < to
    stops = np.append(0, np.cumsum(_STOP[data]))
    ends = np.where(real, solid[np.minimum(to, len(solid)) - 1] + 1, words.ends) if len(solid) else words.ends
    closes = stops[words.ends] > stops[np.minimum(ends, words.ends)]
    closes |= ~real & (stops[words.ends] > stops[words.starts])
    first = np.append(True, owner[1:] != owner[:-1])[:len(owner)]
    begins = first | np.append(True, closes[:-1])[:len(owner)]
    starts, ends, owner, begins = solid[from_[real]], ends[real], owner[real], begins[real]
    if not len(starts):
        return PlainWords(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
    value = word_hashes(Words(data, words.text_starts, starts, ends, words.first))
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    number = digits[ends] > digits[starts]
    second = np.minimum(starts + np.where(data[starts] == 0xC3, 2, 1), len(data) - 1)
    name = ~number & ~begins & upper[starts] & lower[second] & (second < ends)
    follows = np.append(False, number[:-1] & (owner[1:] == owner[:-1]))
    unit = follows & ~number & np.isin(value, _unit_hashes())
    kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
    joined = name & np.append(False, name[:-1] & (owner[1:] == owner[:-1]))
    return PlainWords(value, owner, kind, joined)


def list_windows(words: PlainWords, wanted=None) -> Windows:
    """The template windows of all texts; ``wanted`` chooses by hash."""
    if not len(words.value):
        return Windows(*(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64), [])
    token = np.flatnonzero(~words.joined)
    value, kind, owner = np.add.reduceat(words.value, token), words.kind[token], words.owner[token]
    grams = gram_hashes(np.where(kind == 0, value, kind), WINDOW)
    literal = np.append(0, np.cumsum(kind == 0))
    at = np.arange(len(grams))
    good = (owner[at] == owner[at + WINDOW - 1]) & (literal[at + WINDOW] - literal[at] >= LEAST_LITERAL)
    if wanted is not None:
        good &= wanted(grams)
    at = at[good]
    slots = [value[i:i + WINDOW][kind[i:i + WINDOW] > 0].view(np.int64) for i in at.tolist()]
    return Windows(owner[at], at - np.searchsorted(owner, owner[at]), grams[at], slots)


def _doubled(hashes: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """The hashes of all runs of 1, 2, 4 and so on up to ``most`` words."""
    size = 1
    while size <= most and len(hashes):
        yield size, hashes
        n = max(0, len(hashes) - size)
        hashes, size = mix(hashes[:n] * np.uint64(3) + hashes[size:size + n]), 2 * size


def _run(hashes: np.ndarray, size: int, at: np.ndarray, length: int) -> np.ndarray:
    """The hashes of runs of ``length`` words, from ``size`` to twice that: their first and last ``size`` words cover them."""
    return mix(hashes[at] * np.uint64(5) + hashes[at + length - size] + np.uint64(length))


def whole_texts(words: PlainWords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word count, hash of the whole text, and hash of its longest beginning of 1, 2, 4 and so on words, for texts of at least ``WINDOW`` words."""
    text, first, count = np.unique(words.owner, return_index=True, return_counts=True)
    text, first, count = (x[count >= WINDOW] for x in (text, first, count))
    whole, begin = np.zeros(len(text), np.uint64), np.zeros(len(text), np.uint64)
    for size, hashes in _doubled(words.value, int(count.max(initial=0))):
        for i in np.flatnonzero((count >= size) & (count < 2 * size)).tolist():
            whole[i], begin[i] = _run(hashes, size, first[i:i + 1], int(count[i]))[0], hashes[first[i]]
    return text, count, whole, begin


def find_runs(words: PlainWords, lengths: list[int], wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and hash of the runs of the given lengths whose beginning and whole are ``wanted``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for size, hashes in _doubled(words.value, max(lengths, default=0)):
        own = [n for n in lengths if size <= n < 2 * size]
        begins = np.flatnonzero(wanted(hashes)) if own else []
        for length in own:
            at = begins[begins + length <= len(words.value)]
            at = at[words.owner[at] == words.owner[at + length - 1]]
            content = _run(hashes, size, at, length)
            good = wanted(content)
            found.append((words.owner[at[good]], at[good], content[good]))
    text, at, content = (np.concatenate(x) for x in zip(*found))
    return text, at - np.searchsorted(words.owner, text), content


def _unit_hashes() -> np.ndarray:
    return word_hashes(split_words(pa.array([" ".join(UNITS)])))
