"""Packed sequences: every token once, nothing overfull, and the plain best-fit rule. All sizes are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from tokenscope.llm.packing import pack, pack_documents


def plain_best_fit(sizes, length):
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else length) - size)
    return len(free)


def test_one_length_equals_plain_best_fit():
    rng = random.Random(4)
    for n in (0, 1, 50, 400):
        sizes = [min(100, int(rng.expovariate(0.04)) + 1) for _ in range(n)]
        assert len(pack(np.array(sizes, int), (100,))[2]) == plain_best_fit(sizes, 100)


def test_every_token_has_one_place(spark):
    rng = random.Random(5)
    sizes = [None, 0, 5, 64, 65, 1000] + [int(rng.expovariate(0.05)) for _ in range(3000)]
    docs = spark.createDataFrame([(i % 2990, "é" * (n // 2) if n is not None else None, "own") for i, n in enumerate(sizes)], "doc_id long, text string, start string").repartition(3)
    rows = pack_documents(docs, lengths=(64, 16, 32)).collect()
    tokens, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
        bins[r.sequence, r.sequence_length].append((r.start, r.n_tokens))
    want = defaultdict(int)
    for i, n in enumerate(sizes):
        want[i % 2990] += 2 * ((n or 0) // 2) + 1
    assert tokens == want
    assert len({s for s, _ in bins}) == len(bins)
    for (_, length), parts in bins.items():
        end = 0
        for start, n in sorted(parts):
            assert start == end
            end += n
        assert length == min(x for x in (16, 32, 64) if x >= end)
    assert sum(length for _, length in bins) < 1.05 * sum(tokens.values())
    assert pack_documents(docs.limit(0)).count() == 0
