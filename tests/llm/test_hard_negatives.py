"""Hard negatives against all pairs of vectors. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tokenscope.llm import hard_negatives
from tokenscope.llm.hard_negatives import SuffixIndex, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, rank string"


def expected(rows, scale=256):
    whole = {}
    for vec, label, x, *_ in rows:
        if vec is not None and label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            whole[vec] = min(whole.get(vec, (label, [math.inf])), (label, [math.floor(scale * float(np.float32(v))) for v in x]))
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in sorted(v for v in whole if v % 10 == 0):
        best = sorted((-score(a, v), v) for v in whole if v != a)
        for p, positive in [x for x in best if whole[x[1]][0] == whole[a][0]][:5]:
            fits = [x for x in best if whole[x[1]][0] != whole[a][0] and -30 * p <= -100 * x[0] <= -90 * p][:10]
            out += [(a, positive, k, n, -p, -s) for k, (s, n) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [c + rng.gauss(0, 0.7) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, i % 3, rows[5][2]) for i in range(400, 420)]  # ties
    rows += [(500, 7, [1.0] * 20), (510, 1, None), (520, None, [1.0] * 20), (None, 1, [1.0] * 20), (530, 1, [None] + [1.0] * 19), (540, 1, [math.nan] * 20)]
    rows += [(550, 1, [math.inf] * 20), (560, 1, []), (570, 2, [1.0, -2.0]), (580, 0, [-3.0] * 20), (590, 2, [0.0] * 20), rows[10], rows[10]]
    return [(*r, "own", "own") for r in rows]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    assert len(want) > 500
    assert sorted(map(tuple, mine_hard_negatives(docs, F.col("id") % 10 == 0).collect())) == want
    for name, value in {"SMALL_BLOCK": 50, "ANCHORS": 9}.items():  # many blocks and groups of anchors
        monkeypatch.setattr(hard_negatives, name, value)
    assert sorted(map(tuple, mine_hard_negatives(docs, F.col("id") % 10 == 0).collect())) == want


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_index_finds_all_rows_at_any_threshold():
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(0, 40, (300, 21)) * np.geomspace(1, 0.01, 21))
    anchors = np.floor(rng.normal(0, 40, (6, 21)))
    for least in (-math.inf, 500, 8000):
        index = SuffixIndex(rows, anchors, least)
        assert least < 8000 or sum(map(len, index.listed)) < 2 * len(rows)
        for anchor in anchors:
            for threshold in (-math.inf, -900, 0, 500, 8000):
                found, score = index.search(anchor, threshold)
                assert dict(zip(found.tolist(), score)) == {i: s for i, s in enumerate(rows @ anchor) if s >= threshold}
