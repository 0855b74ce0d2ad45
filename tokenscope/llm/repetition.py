"""Quality rules on repetition inside a text, measured with suffix arrays over its words.

The suffixes of a text are its word sequences from each word to the end. Once sorted,
neighbours share the longest beginnings, and the lengths of these common beginnings show
every repeated word sequence, however long. The union of all repeated sequences gives the
share of the text that is repeated; the longest one finds a passage pasted twice.

All texts of a batch are sorted together, with the text as the first key. Each round sorts
by twice as many words and touches only suffixes that still have an equal, so ordinary
prose costs three rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokenscope.llm.batches import bounded
from tokenscope.llm.tables import read
from tokenscope.llm.words import is_word, mix, split_words, word_hashes

SHORTEST = 8             # words that a sequence needs to count as repeated
MIN_WORDS = 20
MAX_REPEATED = 30        # per cent of words inside repeated sequences
MAX_LONGEST = 15         # per cent of words that the longest repeated sequence may have,
LONGEST_ALLOWED = 50     # unless it has no more words than this
BATCH_BYTES = 1 << 18
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def sort_suffixes(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The suffixes' ranks by their first 1, 2, 4, ... words, until no two are equal.

    Equal suffixes have equal ranks. Words of different texts never count as equal.
    """
    n = len(hashes)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][owner]
    at, group, follow = np.arange(n), np.zeros(n, np.int64), mix(hashes + owner.astype(np.uint64) * _STEP)
    rank, depth, levels = np.zeros(n, np.int64), 1, []
    while len(at):
        order = np.lexsort((follow, group))
        at, group, follow = at[order], group[order], follow[order]
        row = np.arange(len(at))
        other_group = np.append(True, group[1:] != group[:-1])
        other = other_group | np.append(True, follow[1:] != follow[:-1])
        rank = rank.copy()
        rank[at] = group + np.maximum.accumulate(row * other) - np.maximum.accumulate(row * other_group)
        levels.append((depth, rank))
        at = at[~(other & np.append(other[1:], True))]
        group, next_word = rank[at], at + depth
        follow = np.where(next_word < end[at], rank[np.minimum(next_word, n - 1)], -1)
        depth = depth * 2
    return levels


def repeats(hashes: np.ndarray, first: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words covered by sequences of ``shortest`` words or more that occur twice in it, and the longest such sequence."""
    n, texts = len(hashes), len(first) - 1
    longest, edge = np.zeros(texts, np.int64), np.zeros(n + 1, np.int64)
    levels = sort_suffixes(hashes, first)
    start = [rank for depth, rank in levels if depth <= shortest]
    if n > 1 and levels[-1][0] > shortest:
        suffixes = np.empty(n, np.int64)
        suffixes[levels[-1][1]] = np.arange(n)
        near = np.flatnonzero(start[-1][suffixes[1:]] == start[-1][suffixes[:-1]])
        one, other, size = suffixes[near], suffixes[near + 1], np.zeros(len(near), np.int64)
        for depth, rank in reversed(levels):
            a, b = one + size, other + size
            inside = np.maximum(a, b) < n
            size += depth * (inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)]))
        keep = size >= shortest
        one, other, size = one[keep], other[keep], size[keep]
        for at in (one, other):
            np.add.at(edge, at, 1)
            np.add.at(edge, at + size, -1)
        np.maximum.at(longest, np.searchsorted(first, one, "right") - 1, size)
    covered = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))
    return np.diff(covered[first]), longest


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The figures named in ``COUNTS`` for each text; null counts as an empty text."""
    words = split_words(column)
    letter = (words.data & 0xC0 != 0x80) & is_word(words.data)
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[words.text_starts])
    repeated, longest = repeats(word_hashes(words), words.first)
    lines = np.array([_repeated_lines(x) for x in column.to_pylist()], np.int64)
    return dict(zip(COUNTS, (words.counts, total(letter), total(_SYMBOL[words.data]), lines, repeated, longest)))


def fails_base(found: dict[str, np.ndarray]) -> np.ndarray:
    """Too short a text, or too much of it inside repeated sequences."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED * found["n_words"])


def passes(found: dict[str, np.ndarray]) -> np.ndarray:
    """Passes the base rules, and no passage that makes up much of the text occurs twice."""
    long = (found["longest_repeat"] > LONGEST_ALLOWED) & (100 * found["longest_repeat"] > MAX_LONGEST * found["n_words"])
    return ~fails_base(found) & ~long


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with all their columns.

    Null, empty and short texts go; repeated rows are judged alike; an empty table stays empty.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", BATCH_BYTES):
            yield batch.filter(pa.array(passes(measure(batch["text"]))))

    return docs.mapInArrow(keep, docs.schema)


def judge_repetition(docs: DataFrame) -> DataFrame:
    """The figures and verdicts of every text, by ``doc_id``; other columns are ignored.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` and ``longest_repeat``
    (words), ``base_failed`` and ``kept``. Null texts count as empty, and fail.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", BATCH_BYTES):
            found = measure(batch["text"])
            columns = [batch["doc_id"], *(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(fails_base(found)), pa.array(passes(found))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = ", ".join([f"doc_id {kind}", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean"])
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def quality_rules(spark, folder: str) -> DataFrame:
    """Repetition figures and verdicts of every document."""
    return judge_repetition(read(spark, folder, "documents"))
