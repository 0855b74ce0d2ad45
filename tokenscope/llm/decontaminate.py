"""Benchmark questions in a corpus, also with other numbers, names or units.

Questions and documents become templates (see ``templates``). Windows of both meet in a hash
join. A document holds a question if enough windows match in one alignment and the slots are
consistent: each value of the question stands for one value of the document. Two values may become
equal, as when 3 apples and 5 more turn into 4 apples and 4 more.

Templates need enough plain words, and a sentence that begins after a quotation mark or a title has
other names. So the words of each whole question are searched for as well, as one hash.

Most windows of a corpus occur in no question. A bitmap of fixed size, made from the hashes of
the questions' windows, keeps them from leaving the scan; it only ever lets too many through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.llm.batches import bounded
from tokenscope.llm.tables import free_name, read
from tokenscope.llm.templates import find_runs, list_windows, plain_words, whole_texts

ENOUGH = 8               # matching windows in one alignment (13 tokens in a row) that make a leak,
ENOUGH_SHARE = 0.7       # or this share of a short question's windows
BITMAP_BITS = 1 << 25    # 4 MB
TEMPLATE, WHOLE, BEGINNING = 0, 1, 2
_SCHEMA = "id {}, text_key long, part int, size long, at long, content long, slots array<long>"


def _windows(texts: DataFrame, bitmap: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """The windows of ``texts`` (``id`` and ``text``), one row each, and as other parts what whole questions are found by.

    Without a bitmap, the texts are questions: each has a row for its whole and one for its beginning, with its
    number of words as ``size``. With one, ``lengths`` are those numbers, and only what the bitmap has is kept. The
    ``size`` of a window is the number of windows of the text that were kept.
    """
    wanted = None if bitmap is None else lambda h: bitmap[(h % np.uint64(BITMAP_BITS)) >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8) & 1 == 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: int, text: np.ndarray, size: np.ndarray, at: np.ndarray, content: np.ndarray, slots: list) -> pa.RecordBatch:
            own = pa.array(text, pa.int64())
            return pa.RecordBatch.from_arrays(
                [batch["id"].take(own), batch["text_key"].take(own), pa.array(np.full(len(text), part), pa.int32()), pa.array(size, pa.int64()), pa.array(at, pa.int64()),
                 pa.array(content.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))], ["id", "text_key", "part", "size", "at", "content", "slots"])

        for batch in bounded(batches, "text", 1 << 20):
            words = plain_words(batch["text"])
            found = list_windows(words, wanted)
            yield rows(TEMPLATE, found.text, np.bincount(found.text, minlength=len(batch))[found.text], found.at, found.content, found.slots)
            if wanted is None:
                text, count, whole, begin = whole_texts(words)
                for part, content in ((WHOLE, whole), (BEGINNING, begin)):
                    yield rows(part, text, count, np.zeros(len(text), np.int64), content, [[]] * len(text))
            else:
                text, at, content = find_runs(words, lengths, wanted)
                yield rows(WHOLE, text, np.ones(len(text), np.int64), at, content, [[]] * len(text))

    return texts.select("id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(scan, _SCHEMA.format(dict(texts.dtypes)["id"]))


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for the hash of each window, in at most ``BITMAP_BITS`` bits."""
    place = F.pmod("content", F.lit(BITMAP_BITS))
    parts = windows.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    # Bucket numbers start at 1 and count positions from 1; position 0 is the last bit of bucket 0.
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        positions = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) + (part - 1) * 8 * len(bits) + 1 if part else np.zeros(1, int)
        np.bitwise_or.at(out, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold a question (``item_id``, ``text``), one row per pair.

    Returns ``doc_id``, ``text_key`` (hash of the document's text), ``item_id``, ``windows`` (matching
    windows in the best alignment, 1 if only the whole question matches) and ``same_values`` (no slot differs). Null and empty texts match
    nothing, nor do questions of fewer than six words, which can't be told from chance. Of questions
    with one text, the smallest ``item_id`` is reported. Repeated documents give one row; other columns
    are ignored; empty tables give an empty table.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("id"))
    questions = _windows(items)
    lengths = [n for n, in questions.where(F.col("part") == WHOLE).select("size").distinct().collect()]
    hits = _windows(docs.select(F.col("doc_id").alias("id"), "text"), _bitmap(questions), lengths).withColumnRenamed("id", "doc_id").drop("size").distinct()
    asked = questions.where(F.col("part") != BEGINNING).select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), "part", "content", F.col("slots").alias("item_slots"), "size")
    pair = ["doc_id", "text_key", "item_id", "part", "size", "shift"]
    matched = hits.join(asked, ["part", "content"]).withColumn("shift", F.col("at") - F.col("item_at"))
    aligned = matched.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("windows"), F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"))
    consistent = F.size(F.array_distinct(F.transform("values", lambda v: v["item_slots"]))) == F.size("values")
    enough = (F.col("part") == WHOLE) | (F.col("windows") >= F.least(F.lit(ENOUGH), F.ceil(F.col("size") * ENOUGH_SHARE)))
    same = F.forall("values", lambda v: v["item_slots"] == v["slots"])
    return aligned.where(enough & consistent).groupBy("doc_id", "text_key", "item_id").agg(F.max("windows").alias("windows"), F.max(same).alias("same_values"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no question of the benchmark, with all their columns."""
    key, leak, leak_key = (free_name(docs, n) for n in ("text_key", "leak", "leak_key"))
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias(leak), F.col("text_key").alias(leak_key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64("text"))
    return keyed.join(leaks, keyed.doc_id.eqNullSafe(F.col(leak)) & (F.col(key) == F.col(leak_key)), "left_anti").drop(key)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """All documents that hold a benchmark question, with the question."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("text_key")
