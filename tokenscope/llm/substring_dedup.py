"""Removal of word sequences that occur more than once in a corpus.

Every window of ``window`` consecutive words whose sequence also starts anywhere else,
in the same text or another, is removed from all its places. The work is shared out so
that equal windows always meet and nothing else has to:

1. Documents are dealt into groups by hash. A window's route is the smallest hash among
   the short word sequences inside it, so equal windows share a route wherever they
   stand, and neighbouring windows mostly share one too.
2. Routes are counted over the corpus. Those seen once hold no repeated window.
3. The passages behind repeated routes go to the shard of their route, each different
   passage once per group of documents. Windows on a very frequent route (a common line
   in ever different surroundings) travel one by one, by the hash of the whole window.
4. Each shard builds a compressed full-text index of its passages and streams them
   through it by backward search, which tells how often each window occurs.
5. Repeated windows return to their groups, where documents lose the covered words.

Only passages that may repeat leave their group, and a passage with a million copies is
sent once per group, not a million times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenscope.llm.passage_index import PassageIndex
from tokenscope.llm.tables import free_name, group_of, groups_for
from tokenscope.llm.words import Words, gram_hashes, mix, split_words, word_hashes

WINDOW = 35
ANCHOR = 10          # words of the sequences that decide a window's route
FREQUENT = 20_000    # passages on one route beyond which its windows travel one by one
LONGEST = 64         # windows in one passage
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Windows:
    """All windows of some texts: position of the first word, content hash and route.

    ``anchors`` holds the route of every place whose short sequence decides a window.
    """

    words: Words
    at: np.ndarray
    content: np.ndarray
    route: np.ndarray
    anchors: np.ndarray


def list_windows(column: pa.Array, window: int, anchor: int) -> Windows:
    words = split_words(column)
    hashes = word_hashes(words)
    inside = np.arange(len(hashes)) + window <= np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(inside)
    width = window - anchor + 1
    short = gram_hashes(hashes, anchor)
    least = sliding(np.minimum, short, width)
    edge = np.zeros(width - 1, np.uint64)
    decides = sliding(np.maximum, np.concatenate([edge, least, edge]), width) == short if len(least) else np.zeros(len(short), bool)
    return Windows(words, at, gram_hashes(hashes, window)[at], least[at], short[decides])


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbouring values."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def cut_passages(found: Windows, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one route: first window, number of windows, route, content."""
    at, route = found.at, found.route
    if not len(at):
        return at, at, route, route
    new = np.ones(len(at), bool)
    new[1:] = (route[1:] != route[:-1]) | (at[1:] != at[:-1] + 1)
    if len(frequent):
        alone = np.isin(route, frequent)
        route = np.where(alone, found.content, route)
        new |= alone
        new[1:] |= alone[:-1]
    starts = np.flatnonzero(new)
    inner = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    inner %= LONGEST
    starts = np.flatnonzero(inner == 0)
    content = np.add.reduceat(mix(found.content + inner.astype(np.uint64) * _STEP), starts)
    return starts, np.diff(np.append(starts, len(at))), route[starts], content


def repeated_windows(passages: np.ndarray, sizes: np.ndarray, weights: np.ndarray, window: int) -> np.ndarray:
    """For each word of the passages (word hashes, one passage after another): whether a window that occurs at least twice starts there."""
    _, codes = np.unique(passages, return_inverse=True)
    codes += 1
    starts = np.cumsum(sizes) - sizes
    content = np.add.reduceat(mix(passages + (np.arange(len(passages)) - np.repeat(starts, sizes)).astype(np.uint64) * _STEP), starts)
    _, first, same = np.unique(content, return_index=True, return_inverse=True)
    total = np.bincount(same, weights).astype(np.int64)
    picked = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in first])
    different = codes[picked]
    hits = PassageIndex(different, sizes[first], total, window).window_weights(different, sizes[first]) >= 2
    began = np.cumsum(sizes[first]) - sizes[first]
    return hits[np.arange(len(passages)) - np.repeat(starts - began[same], sizes)]


def _numbers(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].cast(pa.large_string()).combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _rows(**columns: list) -> pa.Table:
    kinds = {"shard": pa.int32(), "group": pa.int32()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.binary())) for k, v in columns.items()})


def _by_shard(shard: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order])) + 1
    return [(int(shard[x[0]]), x) for x in np.split(order, edges)] if len(order) else []


def remove_repeated(docs: DataFrame, text: str = "text", window: int = WINDOW, anchor: int = ANCHOR, frequent: int = FREQUENT) -> DataFrame:
    """Documents without the words covered by a window that occurs more than once.

    Returns the rows and columns of ``docs`` with what is left in ``text`` (kept words with
    the white space after them; an untouched text stays as it is) and two columns, which
    replace columns of the same name: ``n_words`` (long, words of the input text) and
    ``n_removed`` (long). Null texts stay null and count as no words; texts shorter than a
    window lose nothing; a repeated row is a repeated text and loses its windows in every
    copy; an empty table gives an empty table. Windows are judged on the input, so texts
    that lose everything stay as empty texts.
    """
    if not anchor <= window - 2:
        raise ValueError("anchor must be shorter than window - 1")
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    group = free_name(docs, "group")
    groups = groups_for(spark, 4)
    dealt = docs.withColumn(group, group_of(groups, F.col(text), *[c for c, kind in docs.dtypes if kind == "bigint"]))
    none = np.zeros(0, np.uint64)

    def list_routes(table: pa.Table) -> pa.Table:
        found = list_windows(_column(table, text), window, anchor)
        _, _, route, content = cut_passages(found, none)
        order = np.lexsort((content, route))
        route, content = route[order], content[order]
        new = np.ones(len(route), bool)
        new[1:] = route[1:] != route[:-1]
        fresh = new.copy()
        fresh[1:] |= content[1:] != content[:-1]
        starts = np.flatnonzero(new)
        route = route[starts]
        passages = np.add.reduceat(fresh, starts) if len(starts) else starts
        # Places count, not passages: a periodic text repeats a window within one passage.
        places, seen = np.unique(found.anchors, return_counts=True)
        counts = np.stack([np.minimum(seen[np.searchsorted(places, route)], 2), passages]).astype(np.uint32)
        parts = _by_shard((route % np.uint64(shards)).astype(np.int64))
        me = table[group][0].as_py()
        return _rows(shard=[s for s, _ in parts], group=[me] * len(parts), routes=[route[i].tobytes() for _, i in parts], counts=[counts[:, i].tobytes() for _, i in parts])

    def count_routes(table: pa.Table) -> pa.Table:
        routes = _numbers(table["routes"], "u8")
        counts = [x.reshape(2, -1) for x in _numbers(table["counts"], "u4")]
        known, same = np.unique(np.concatenate(routes), return_inverse=True)
        seen, passages = (np.bincount(same, np.concatenate([c[k] for c in counts])) for k in (0, 1))
        kind = ((seen >= 2) + 1 * (passages > frequent))[same]
        kinds = np.split(kind, np.cumsum([len(r) for r in routes])[:-1])
        kept = [(g, r[k == 1], r[k == 2]) for g, r, k in zip(table["group"].to_pylist(), routes, kinds) if k.any()]
        return _rows(group=[g for g, _, _ in kept], repeated=[r.tobytes() for _, r, _ in kept], frequent=[r.tobytes() for _, _, r in kept])

    def send_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        out: dict[str, list] = {"shard": [], "group": [], "passages": [], "sizes": [], "weights": []}
        if not len(table) or not len(answers):
            return _rows(**out)
        repeated, often = (np.concatenate(_numbers(answers[c], "u8")) for c in ("repeated", "frequent"))
        found = list_windows(_column(table, text), window, anchor)
        keep = np.isin(found.route, np.concatenate([repeated, often]))
        found = Windows(found.words, found.at[keep], found.content[keep], found.route[keep], found.anchors)
        start, count, route, content = cut_passages(found, often)
        _, first, seen = np.unique(content, return_index=True, return_counts=True)
        start, count, route = start[first], count[first], route[first]
        word, size = found.at[start], count + window - 1
        begins, ends = found.words.starts[word], found.words.ends[word + size - 1]
        raw, pack = found.words.data.tobytes(), zstandard.ZstdCompressor(3)
        for shard, i in _by_shard((mix(route) % np.uint64(shards)).astype(np.int64)):
            out["shard"].append(shard)
            out["group"].append(table[group][0].as_py())
            out["passages"].append(pack.compress(b" ".join([raw[a:b] for a, b in zip(begins[i].tolist(), ends[i].tolist())])))
            out["sizes"].append(size[i].astype(np.uint32).tobytes())
            out["weights"].append(np.minimum(seen[i], 2).astype(np.uint8).tobytes())
        return _rows(**out)

    def search_shard(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        hashes = [word_hashes(split_words(pa.array([unpack.decompress(x)], pa.binary()).cast(pa.large_binary()).view(pa.large_string()))) for x in table["passages"].to_pylist()]
        sizes = [x.astype(np.int64) for x in _numbers(table["sizes"], "u4")]
        weights = np.concatenate(_numbers(table["weights"], "u1"))
        hits = np.split(repeated_windows(np.concatenate(hashes), np.concatenate(sizes), weights, window), np.cumsum([len(h) for h in hashes])[:-1])
        windows = [np.unique(gram_hashes(h, window)[hit[:len(h) - window + 1]]) for h, hit in zip(hashes, hits)]
        return _rows(group=table["group"].to_pylist(), windows=[w.tobytes() for w in windows])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        column = _column(table, text)
        found = list_windows(column, window, anchor)
        words = found.words
        repeated = np.unique(np.concatenate([none, *_numbers(answers["windows"], "u8")]))
        hit = found.at[repeated[np.minimum(np.searchsorted(repeated, found.content), len(repeated) - 1)] == found.content] if len(repeated) else found.at[:0]
        edge = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        texts = column.to_pylist() if not removed.any() else None
        if texts is None:
            flips = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
            follow = np.append(words.starts, len(words.data))
            raw, texts = words.data.tobytes(), []
            for i, whole in enumerate(column):
                if not removed[i]:
                    texts.append(whole.as_py())
                    continue
                a, b = words.first[i], words.first[i + 1]
                own = flips[np.searchsorted(flips, a, "right"):np.searchsorted(flips, b, "left")].tolist()
                edges = [*([] if gone[a] else [a]), *own, *([] if gone[b - 1] else [b])]
                texts.append(b"".join(raw[follow[s]:min(follow[e], words.text_starts[i + 1]) if e < b else words.text_starts[i + 1]] for s, e in zip(edges[::2], edges[1::2])).decode())
        table = table.drop_columns([group])
        table = table.set_column(table.column_names.index(text), text, pa.array(texts, pa.string()))
        return table.append_column("n_words", pa.array(words.counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))

    shards = groups_for(spark, 1)
    binary = T.BinaryType()
    schema = lambda *names: T.StructType([T.StructField(n, T.IntegerType() if n in ("shard", "group") else binary) for n in names])
    routes = dealt.groupBy(group).applyInArrow(list_routes, schema("shard", "group", "routes", "counts"))
    answers = routes.groupBy("shard").applyInArrow(count_routes, schema("group", "repeated", "frequent"))
    passages = dealt.groupBy(group).cogroup(answers.groupBy("group")).applyInArrow(send_passages, schema("shard", "group", "passages", "sizes", "weights"))
    windows = passages.groupBy("shard").applyInArrow(search_shard, schema("group", "windows"))
    result = T.StructType([*(T.StructField(f.name, T.StringType() if f.name == text else f.dataType) for f in docs.schema), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy(group).cogroup(windows.groupBy("group")).applyInArrow(remove, result)


def substring_dedup(spark, folder: str) -> DataFrame:
    """What is left of each document once every repeated 35-word window is gone.

    Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of
    the kept words joined by one space.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
