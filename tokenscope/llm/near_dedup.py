"""Groups of near-duplicate texts: MinHash bands find candidates, odd sketches screen them.

Two texts are linked when their sets of five-word shingles overlap enough; groups are the
connected components of these links. The steps:

1. Each text becomes a digest of its shingle set, MinHash band keys and an odd sketch: a
   bitmap in which every MinHash sample flips one bit. The XOR of two sketches has few ones
   when the samples mostly agree, which tells high similarities apart with 64 bytes a text.
2. Texts with equal sets are one class from here on.
3. Classes that share a band key form a family. No pairs are made: each class is tied to
   the first class of its bucket.
4. A family's members meet in blocks of bounded size. Pairs that the sketches can't rule
   out are confirmed on the full shingle sets, unless other links already join them.
5. Components of the confirmed links are the groups.

The number of bands follows the threshold, so that a pair at the threshold shares no band with
probability below one in a million: 24 bands of 5 samples for 85 per cent, 35 for 80. Inside a family all pairs are screened, whether they share a band or not.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.llm.batches import bounded
from tokenscope.llm.components import connected_components
from tokenscope.llm.tables import free_name, group_of, groups_for, materialize, read
from tokenscope.llm.words import gram_hashes, mix, split_words, word_hashes

SHINGLE = 5
PERCENT = 85
ROWS = 5                 # samples in a band
MISSED = 1e-6            # most pairs at the threshold that may share no band
SKETCHED = 120           # samples in a sketch
SKETCH_BITS = 512
#: How far below the threshold an estimate may lie: five standard deviations of 120 samples.
MARGIN = 0.19
BLOCK = 1000


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct shingle hashes of all texts, one text after another, and each text's number of them.

    A text with fewer words than a shingle has one element, its whole word sequence; a text
    without words has none.
    """
    words = split_words(column, lower=True)
    hashes = word_hashes(words)
    counts, first = words.counts, words.first[:-1]
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    starts = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(first - starts, sizes)
    grams = gram_hashes(hashes, SHINGLE)
    values = grams[np.minimum(at, len(grams) - 1)] if len(grams) else np.zeros(len(at), np.uint64)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        values[starts[short]] = gram_hashes(hashes, n)[first[short]]
    for a, b in zip(starts.tolist(), (starts + sizes).tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[starts[sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], kept[starts + sizes] - kept[starts]


def bands_for(percent: int) -> int:
    """The number of bands that a threshold needs, and at least those that fill a sketch."""
    shared = (percent / 100) ** ROWS
    return max(SKETCHED // ROWS, math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1)


def sketch(values: np.ndarray, sizes: np.ndarray, n_bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (texts x bands) and odd sketches (texts x bytes) of non-empty sets."""
    starts = np.cumsum(sizes) - sizes
    factors = mix(np.arange(1, n_bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.stack([np.minimum.reduceat(values * f, starts) for f in factors])
    samples = mix(least ^ factors[:, None])
    bands = mix(samples.reshape(n_bands, ROWS, -1).sum(1, dtype=np.uint64) + mix(np.arange(1000, 1000 + n_bands, dtype=np.uint64))[:, None])
    place = np.arange(len(sizes)) * SKETCH_BITS + (samples[:SKETCHED] % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(place.ravel(), minlength=len(sizes) * SKETCH_BITS) & 1
    return bands.T, np.packbits(odd.astype(bool).reshape(-1, SKETCH_BITS), axis=1)


def most_different_bits(percent: int) -> int:
    """The number of differing sketch bits expected at the lowest similarity worth confirming."""
    differing = 2 * SKETCHED * (1 - percent / 100 + MARGIN)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)) + 1


def _signatures(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 18):
            values, sizes = shingle_sets(batch["text"])
            full = np.flatnonzero(sizes)
            bands, odd = sketch(values, sizes[full], n_bands) if len(full) else (np.zeros((0, n_bands), np.uint64), np.zeros((0, SKETCH_BITS // 8), np.uint8))
            ends = np.cumsum(sizes)
            digests, keys, bits = [None] * len(batch), [None] * len(batch), [None] * len(batch)
            for k, i in enumerate(full.tolist()):
                digests[i] = xxhash.xxh3_128_digest(values[ends[i] - sizes[i]:ends[i]])
                keys[i], bits[i] = bands[k].view(np.int64), odd[k].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "digest", "bands", "sketch"])

    return sign


def link_members(sets: list[np.ndarray], sketches: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all members whose chain of similar pairs lies inside the given sets.

    ``side`` is 0 for all members, or splits them into 0 and 1; then only pairs across are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    have = np.zeros(int(codes.max()) + 1, bool)
    label, links, most = np.arange(len(sets)), [], most_different_bits(percent)
    across = side.any()
    for i in range(len(sets)):
        if across and side[i]:
            continue
        other = side == 1 if across else np.arange(len(sets)) > i
        ratio = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(other & ratio & (label != label[i]))
        near = near[np.bitwise_count(sketches[near] ^ sketches[i]).sum(1) <= most]
        if not len(near):
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        have[own] = True
        ends = np.cumsum(sizes[near])
        picked = np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])
        both = np.add.reduceat(have[codes[picked]], ends - sizes[near], dtype=np.int64)
        have[own] = False
        for j in near[100 * both >= percent * (sizes[near] + sizes[i] - both)].tolist():
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _grouped(docs: DataFrame, percent: int, block: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``class`` of every document; a group shares one class, and texts without words have none."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signatures = materialize(docs.mapInArrow(_signatures(bands_for(percent)), "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>, sketch binary"), "signatures")

    classes = signatures.where("digest is not null").dropDuplicates(["digest"])
    buckets = classes.select("digest", F.explode("bands").alias("band"))
    first = buckets.groupBy("band").agg(F.min("digest").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = connected_components(buckets.join(first, "band").select("first", "digest"))

    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = families.join(blocks, "component").join(classes.withColumnRenamed("digest", "node"), "node").select(
        "component", "node", "sketch", "blocks", "doc_id", "text_key", group_of(F.col("blocks"), "node").alias("own"))
    texts = members.join(docs, (docs.doc_id.eqNullSafe(members.doc_id)) & (docs.text_key == members.text_key)).select("component", "node", "sketch", "blocks", "own", "text").dropDuplicates(["node"])
    meetings = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "node", "sketch", "text", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    task = group_of(groups_for(spark, 4), "component", "low", "high")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        meeting = [table[c].to_pylist() for c in ("component", "low", "high")]
        rows: dict[tuple, list[int]] = {}
        for i, key in enumerate(zip(*meeting)):
            rows.setdefault(key, []).append(i)
        nodes, side, links = table["node"].to_pylist(), table["side"].to_numpy(), []
        for own in rows.values():
            part = table.take(own)
            column = part["text"].cast(pa.large_string()).combine_chunks()
            values, sizes = shingle_sets(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
            sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), "u8").reshape(len(own), -1)
            found = link_members(np.split(values, np.cumsum(sizes)[:-1]), sketches, side[own], percent)
            links += [(nodes[own[a]], nodes[own[b]]) for a, b in found]
        return pa.table({"one": pa.array([a for a, _ in links], pa.binary()), "other": pa.array([b for _, b in links], pa.binary())})

    links = meetings.withColumn("task", task).groupBy("task").applyInArrow(compare, "one binary, other binary")
    groups = connected_components(links)
    return signatures.join(groups, signatures.digest == groups.node, "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "digest").alias("class"))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """The group of every document, given ``doc_id`` and ``text`` (other columns are ignored).

    Words are lower-cased (A-Z). Documents are linked when
    100 * |common shingles| >= ``percent`` * |all shingles of both|. Returns one row per input row:
    ``doc_id``, ``text_key`` (hash of the text), ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group. Null, empty and blank texts have no shingles and form a group each;
    repeated rows fall into one group; an empty table gives an empty table. A null ``doc_id`` counts
    as larger than any other.
    """
    grouped = _grouped(docs, percent, block)
    smallest = grouped.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "class", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps only its smallest ``doc_id``.

    All columns of ``docs`` stay as they are. Of different texts with that ``doc_id``, one stays; a null
    ``doc_id`` stays only in a group without any other. Documents without words all stay, but for repeated rows.
    """
    key, stay_id, stay_key = (free_name(docs, n) for n in ("text_key", "stay_id", "stay_key"))
    alone = lambda name: F.when(F.col("class").isNull(), F.col(name))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    stay = _grouped(docs, percent, BLOCK).groupBy("class", alone("doc_id").alias("own_id"), alone("text_key").alias("own_key")).agg(first) \
        .select(F.col("first.doc_id").alias(stay_id), F.col("first.text_key").alias(stay_key))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    kept = keyed.join(stay, keyed.doc_id.eqNullSafe(F.col(stay_id)) & (F.col(key) == F.col(stay_key)), "left_semi")
    return kept.dropDuplicates(["doc_id", key]).drop(key)


def near_dedup(spark, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
