"""Words that differ by one letter, grouped under their most frequent spelling.

1. Words are counted over whole texts; frequent ones of some length form the vocabulary.
2. One blocked Bloom filter per word length holds the vocabulary, in a few bits a word.
   All filters together have a fixed largest size and go to every task.
3. Each word's edits (one letter deleted or replaced) are probed against the filter of their
   length. Inserted letters are the other word's deletions. Hashes of edits are made from sums
   over letters and positions, so no edited string is built.
4. Only the edits that a filter knows are joined with the vocabulary, which removes false positives.
   A fuller filter costs time, never results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.llm.batches import bounded
from tokenscope.llm.tables import materialize
from tokenscope.llm.words import mix

#: a-z and the letters from À to ÿ (with × and ÷ between them); only A-Z is lower-cased.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
SHORTEST = 6
LEAST = 5
RATIO = 5
WORD_BITS = 16           # bits of a filter for each word
PROBES = 6               # bits that a word sets, all in one block
BLOCK_BITS = 512
FILTER_BYTES = 256 << 20  # most bytes of all filters together
PART_BLOCKS = 1 << 14
CHUNK = 1 << 20          # edits probed at once
COUNTED = 1 << 20        # different words that a task counts before it passes them on


def count_words(docs: DataFrame, text: str, shortest: int) -> DataFrame:
    """``word`` and ``n``, how often each word of at least ``shortest`` letters occurs in all texts."""
    letters = re.compile(r"[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        give = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})
        for batch in bounded(batches, text, 1 << 22):
            for whole in pc.ascii_lower(batch[text].drop_null()).to_pylist():
                seen.update(letters.findall(whole))
            if len(seen) >= COUNTED:
                yield give()
                seen.clear()
        yield give()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _part(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to the code of its word."""
    return mix((place.astype(np.uint64) << np.uint64(9)) + letter.astype(np.uint64) + np.uint64(1))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the places of its words in the list, and their letters as a matrix."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer("".join([words[i] for i in at.tolist()]).encode("utf-32-le"), np.uint32).reshape(len(at), size).astype(np.uint64)


def codes(words: list[str]) -> np.ndarray:
    """A 64-bit code of each word: the sum of its letters' parts."""
    out = np.zeros(len(words), np.uint64)
    for at, letters in by_length(words):
        out[at] = _part(np.arange(letters.shape[1]), letters).sum(1, dtype=np.uint64)
    return out


class Filters:
    """Blocked Bloom filters, one per word length, in one bit array."""

    def __init__(self, words_by_length: dict[int, int], most_bytes: int = FILTER_BYTES):
        bits = min(WORD_BITS, 8 * most_bytes / max(1, sum(words_by_length.values())))
        blocks = {size: max(1, int(n * bits) // BLOCK_BITS) for size, n in words_by_length.items()}
        first = np.cumsum([0, *blocks.values()])
        self.shards = {size: (int(start), n) for (size, n), start in zip(blocks.items(), first)}
        self.blocks = int(first[-1])
        self.bits = np.zeros(0, np.uint64)

    def places(self, code: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each code, and the hash that chooses its bits there."""
        start, n = self.shards[size]
        return start + (mix(code) % np.uint64(n)).astype(np.int64), mix(code ^ np.uint64(0x5851F42D4C957F2D))

    @staticmethod
    def bit(block: np.ndarray, choice: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit cell and the bit in it of one probe."""
        at = (choice >> np.uint64(9 * probe)) & np.uint64(BLOCK_BITS - 1)
        return block * (BLOCK_BITS // 64) + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    def known(self, code: np.ndarray, size: int) -> np.ndarray:
        """The places of the codes that may belong to a word of this length."""
        block, choice = self.places(code, size)
        left = np.arange(len(code))
        for probe in range(PROBES):
            cell, bit = self.bit(block[left], choice[left], probe)
            left = left[self.bits[cell] & bit != 0]
        return left


def build_filters(vocabulary: DataFrame, most_bytes: int = FILTER_BYTES) -> Filters:
    """Filters that know every word of a table with ``word`` and ``code``; tasks fill ranges of blocks."""
    sizes = vocabulary.groupBy(F.length("word").alias("size")).count().collect()
    filters = Filters({r["size"]: r["count"] for r in sizes}, most_bytes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, size = batch["code"].to_numpy().view(np.uint64), pc.utf8_length(batch["word"]).to_numpy()
            for s in np.unique(size).tolist():
                block, choice = filters.places(code[size == s], s)
                yield pa.RecordBatch.from_pydict({"part": block // PART_BLOCKS, "block": block % PART_BLOCKS, "choice": choice.view(np.int64)})

    def fill(table: pa.Table) -> pa.Table:
        block, choice = table["block"].to_numpy(), table["choice"].to_numpy().view(np.uint64)
        cells = np.zeros(PART_BLOCKS * BLOCK_BITS // 64, np.uint64)
        for probe in range(PROBES):
            np.bitwise_or.at(cells, *Filters.bit(block, choice, probe))
        return pa.table({"part": table["part"][:1], "cells": pa.array([cells.tobytes()], pa.binary())})

    parts = vocabulary.mapInArrow(place, "part long, block long, choice long").groupBy("part").applyInArrow(fill, "part long, cells binary")
    cells = np.zeros((filters.blocks // PART_BLOCKS + 1) * PART_BLOCKS * BLOCK_BITS // 64, np.uint64)
    for row in parts.toLocalIterator():
        part = np.frombuffer(row["cells"], np.uint64)
        cells[row["part"] * len(part):(row["part"] + 1) * len(part)] = part
    filters.bits = cells[:filters.blocks * BLOCK_BITS // 64]
    return filters


def known_edits(words: list[str], filters: Filters, chunk: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words in the list, and codes of their edits that a filter knows.

    Edits delete a letter, or replace one by a later letter of the alphabet; so each pair of words comes up from one side.
    """
    for at, letters in by_length(words):
        size = letters.shape[1]
        places = np.arange(size)
        rows = max(1, chunk // (size * len(ALPHABET)))
        span = max(1, chunk // len(ALPHABET))
        for a in range(0, len(at), rows):
            own, some = at[a:a + rows], letters[a:a + rows]
            parts = _part(places, some)
            code = parts.sum(1, dtype=np.uint64)
            if size - 1 in filters.shards:
                before = np.cumsum(parts, 1, dtype=np.uint64) - parts
                moved = np.zeros_like(parts)
                moved[:, 1:] = _part(places[:-1], some[:, 1:])
                after = moved.sum(1, dtype=np.uint64)[:, None] - np.cumsum(moved, 1, dtype=np.uint64)
                fresh = np.ones(some.shape, bool)
                fresh[:, 1:] = some[:, 1:] != some[:, :-1]
                word, _ = np.nonzero(fresh)
                edit = (before + after)[fresh]
                hit = filters.known(edit, size - 1)
                yield own[word[hit]], edit[hit]
            for b in range(0, size, span):
                here = slice(b, b + span)
                later = ALPHABET > some[:, here, None]
                word, place, letter = np.nonzero(later)
                new = _part(places[here, None], ALPHABET[None, :])
                edit = (code[:, None] - parts[:, here])[word, place] + new[place, letter]
                hit = filters.known(edit, size)
                yield own[word[hit]], edit[hit]


def near_words(words: DataFrame, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """Both directions of each pair of words that differ by one inserted, deleted or replaced letter.

    ``words`` has ``word`` (not null, each once) and ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"code": codes(batch["word"].to_pylist()).view(np.int64), "word": batch["word"], "n": batch["n"]})

    vocabulary = materialize(words.select("word", "n").mapInArrow(coded, "code long, word string, n long"), "vocabulary")
    filters = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary, most_bytes))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch["code"].to_numpy()
            for at, edit in known_edits(batch["word"].to_pylist(), filters.value):
                yield pa.RecordBatch.from_pydict({"code": code[at], "edit": edit.view(np.int64)})

    # Words are few beside their edits, so they are dealt out before these are made.
    dealt = vocabulary.repartition(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), "code")
    found = dealt.mapInArrow(probe, "code long, edit long")
    side = lambda key, name: vocabulary.select(F.col("code").alias(key), F.struct("word", "n").alias(name))
    pairs = found.join(side("edit", "other"), "edit").join(side("code", "one"), "code").where("levenshtein(one.word, other.word, 1) = 1").select("one", "other").distinct()
    both = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair")
    return pairs.select(both).select("pair.one.*", F.col("pair.other.word").alias("near"), F.col("pair.other.n").alias("near_n"))


def follow(links: DataFrame, steps: int) -> DataFrame:
    """The end of each chain of ``word`` -> ``root`` links without circles and of at most ``steps`` links."""
    for _ in range(max(0, math.ceil(math.log2(max(1, steps))))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = materialize(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return links


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """The usual spelling of every frequent word.

    Words are runs of the letters A-Z, a-z and À-ÿ, with A-Z lower-cased, that have at least ``shortest``
    letters and occur at least ``least`` times in all texts. Two words are near when one inserted, deleted or
    replaced letter turns one into the other. Returns one row per word: ``word``, ``n`` (occurrences),
    ``n_near`` (near words), ``form`` and ``form_n`` (its most frequent near word, ties by code points, if that is at
    least ``ratio`` times as frequent; else null) and ``root`` (where the forms of forms end; the word itself without one).
    Null and empty texts have no words; repeated rows count repeatedly; an empty table gives an empty table.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms can't point at each other")
    words = materialize(count_words(docs, text, shortest).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words, most_bytes).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.col("best.form_n") >= ratio * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("best.form_n")).alias("form_n")), "forms")
    # Each step multiplies a 63-bit count by the ratio, which bounds the chains.
    roots = follow(near.where("form is not null").select("word", F.col("form").alias("root")), math.ceil(63 / math.log2(ratio)))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
