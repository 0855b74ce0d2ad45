"""Groups of equal texts against a dictionary of all texts. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from tokenscope.llm.exact_copies import chain, copy_groups, drop_copies, split_buckets

SCHEMA = "doc_id long, text string, row string, key string"


def expected(rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    texts = [None, "", " ", "\n\t ", "a b", "a  b", "a b", "A b", " a b", "é" * 9, "long " * 90_000, "long\n" * 90_000]
    texts += ["one hot text that very many rows hold " * 20] * 900
    texts += [f"text {rng.randrange(400)}" + " tail" * rng.randrange(3) for _ in range(900)]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, "own", "own") for i, t in zip(ids, texts)] + [(None, "a b", "x", None), (None, "no id", "x", None), (None, "no id", "x", None), (ids[0], texts[0], "own", "own")]


def test_groups_equal_a_dictionary_of_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = copy_groups(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted((r.doc_id for r in kept), key=str)


def test_empty_table(spark):
    assert copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_texts_with_one_key_are_told_apart():
    texts = ["x", "y", "x", "z", "y", "x"]
    table = pa.table({"id": [5, 4, 3, 2, 1, 0], "body": texts, "key": [7, 7, 7, 8, 7, 7], "page": np.zeros(6, np.int32), "pages": [2] * 6, "row": [None] * 6})
    out = chain(table, False)
    assert out["keep_id"].to_pylist() == [0, 1, 0, 2, 1, 0]
    assert out["group_size"].to_pylist() == [3, 2, 3, 1, 2, 3]
    assert [h for h in out["head"].to_pylist() if h] == ["z", "y", "x"]


def test_only_overfull_buckets_split(spark):
    keys = [(i << 56, 10) for i in range(100, 116)] + [(5 << 50, 100), (6 << 52, 1)]
    directory, depth = split_buckets(spark.createDataFrame(keys, "key long, bytes long"), 40, 2)
    buckets = {r.cell: (r.bits, r.bucket) for r in directory.collect()}
    held = {}
    for key, size in keys:
        held.setdefault(buckets[key >> (64 - depth)], []).append(size)
    assert all(sum(x) <= 40 or len(x) == 1 or bits == 63 for (bits, _), x in held.items())
    assert len({bits for bits, _ in held}) > 1 and len({c for c in buckets}) == len(buckets)
