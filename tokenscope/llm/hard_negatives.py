"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are inner products of integer vectors. Anchors meet all rows, block by block:

1. Each block has an inverted index over segments of dimensions, those with the most energy first.
   A row's last segments stay out of it where even the largest anchor can't gain the threshold
   from them alone, by the norms of both suffixes.
2. For an anchor, partial scores are added up segment by segment. A row is dropped as soon as its
   partial score and the norms of what remains can't reach the threshold; the others are completed.
3. The threshold starts high and falls until the anchor's windows are full or all of it is searched.

Positives come first, then the negatives in the windows that the positives' scores set. The best rows
of all blocks are merged with window functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import materialize

POSITIVES = 5
NEGATIVES = 10
LOW, HIGH = 30, 90       # per cent of the positive's score
SCALE = 256
SEGMENT = 8              # dimensions in a posting list
SMALL_BLOCK, LARGE_BLOCK, BLOCKS = 4096, 1 << 17, 64
ANCHORS = 4096           # anchors that meet a block in one task
#: Scores of vectors below this length fit 64 bits.
LONGEST = 2.0 ** 31


class SuffixIndex:
    """Posting lists of some vectors (rows of whole numbers) for searches at or above about ``least``."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, least: float):
        self.order = np.argsort(-(rows * rows).sum(0, dtype=float), kind="stable")
        self.rows = rows = rows[:, self.order]
        self.cuts = list(range(0, rows.shape[1], SEGMENT)) + [rows.shape[1]]
        self.left = self._suffixes(rows)
        reach = self._suffixes(anchors[:, self.order]).max(0, initial=0)
        self.listed = [np.flatnonzero(reach[s] * self.left[:, s] >= least) for s in range(len(self.cuts) - 1)]
        self.values = [rows[ids, a:b] for ids, a, b in zip(self.listed, self.cuts, self.cuts[1:])]
        self.until = np.zeros(len(rows), np.int64)
        for ids in self.listed:
            self.until[ids] += 1

    def _suffixes(self, rows: np.ndarray) -> np.ndarray:
        """The norm of what follows each cut, a little too large rather than too small."""
        energy = np.stack([(rows[:, a:].astype(float) ** 2).sum(1) for a in self.cuts], 1)
        return np.sqrt(energy) * (1 + 1e-12)

    def search(self, anchor: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows that score at least ``threshold``, and their scores."""
        anchor = anchor[self.order]
        left = self._suffixes(anchor[None])[0]
        score = np.zeros(len(self.rows), self.rows.dtype)
        alive = left[0] * self.left[:, 0] >= threshold
        for s, (ids, values) in enumerate(zip(self.listed, self.values)):
            keep = alive[ids]
            if not keep.all():
                ids, values = ids[keep], values[keep]
            score[ids] += values @ anchor[self.cuts[s]:self.cuts[s + 1]]
            alive[ids] = score[ids] + left[s + 1] * self.left[ids, s + 1] >= threshold
        found = np.flatnonzero(alive)
        for s in range(len(self.listed)):
            rest = found[self.until[found] == s]
            score[rest] += self.rows[rest, self.cuts[s]:] @ anchor[self.cuts[s]:]
        found = found[score[found] >= threshold]
        return found, score[found]


def falling(top: float, bottom: float) -> Iterator[float]:
    """Thresholds from near ``top`` down to ``bottom``."""
    for part in (0.75, 0.5, 0.25):
        if math.isfinite(bottom):
            yield bottom + part * (top - bottom)
        elif top > 0:
            yield part * top
    yield bottom


def best_positives(index: SuffixIndex, ids: np.ndarray, anchor_id: int, anchor: np.ndarray, top: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best rows other than the anchor: ids and scores, ties by smaller id."""
    for threshold in falling(top, -math.inf):
        found, score = index.search(anchor, threshold)
        other = ids[found] != anchor_id
        found, score = found[other], score[other]
        if len(found) >= count:
            break
    best = np.lexsort((ids[found], -score))[:count]
    return ids[found[best]], score[best]


def best_negatives(index: SuffixIndex, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, lows: list[int], highs: list[int], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, both ends included, its ``count`` best allowed rows."""
    for threshold in falling(min(highs), min(lows)):
        found, score = index.search(anchor, threshold)
        keep = allowed[found]
        found, score = found[keep], score[keep]
        best = np.lexsort((ids[found], -score))
        found, score = ids[found[best]], score[best]
        falls = -score  # ascending
        windows = [(int(np.searchsorted(falls, -high, "left")), int(np.searchsorted(falls, -low, "right"))) for low, high in zip(lows, highs)]
        if all(b - a >= count or low >= threshold for (a, b), low in zip(windows, lows)):
            break
    return [(found[a:min(b, a + count)], score[a:min(b, a + count)]) for a, b in windows]


def _matrix(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The vectors of each column as rows of one width; missing dimensions are 0. All scores are exact in their type."""
    lists = [c.to_numpy() for c in columns]
    width = max((len(v) for vectors in lists for v in vectors), default=0)
    out = []
    for vectors in lists:
        size = np.array([len(v) for v in vectors], np.int64)
        rows = np.zeros((len(vectors), width), np.int64)
        rows[np.arange(width) < size[:, None]] = np.concatenate([*vectors, np.zeros(0, np.int64)])
        out.append(rows)
    longest = max((np.sqrt((rows.astype(float) ** 2).sum(1)).max(initial=0) for rows in out), default=0)
    return [rows.astype(float if longest < 2.0 ** 26 else np.longdouble) for rows in out]


def _find_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(rows) and len(anchors):
            x, q = _matrix(rows["vector"], anchors["vector"])
            ids, labels, names, own = (t[c].to_numpy() for t in (rows, anchors) for c in ("id", "label"))
            for label in np.unique(own).tolist():
                same, asked = np.flatnonzero(labels == label), np.flatnonzero(own == label)
                tops = np.sqrt((q[asked] ** 2).sum(1) * (x[same] ** 2).sum(1).max(initial=0)).astype(float)
                index = SuffixIndex(x[same], q[asked], 0.5 * tops.min())
                for i, top in zip(asked.tolist(), tops.tolist()):
                    found, score = best_positives(index, ids[same], names[i], q[i], top, count)
                    out["anchor_id"] += [names[i]] * len(found)
                    out["positive_id"] += found.tolist()
                    out["positive_score"] += score.astype(np.int64).tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return find


def _find_negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(rows) and len(anchors):
            x, q = _matrix(rows["vector"], anchors["vector"])
            ids, labels, names, own = (t[c].to_numpy() for t in (rows, anchors) for c in ("id", "label"))
            # The whole scores s with low * p <= 100 * s <= high * p lie between these ends.
            windows = [[(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in ps] for ps in anchors["positives"].to_pylist()]
            windows = [[w for w in ws if w[2] <= w[3]] for ws in windows]
            index = SuffixIndex(x, q, min((w[2] for ws in windows for w in ws), default=0))
            for i, ws in enumerate(windows):
                if not ws:
                    continue
                found = best_negatives(index, ids, labels != own[i], q[i], [w[2] for w in ws], [w[3] for w in ws], count)
                for (positive, score, _, _), (near, scores) in zip(ws, found):
                    for name, values in zip(out, ([names[i]] * len(near), [positive] * len(near), [score] * len(near), near.tolist(), scores.astype(np.int64).tolist())):
                        out[name] += values
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return find


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (each component x as floor(scale * x)) of the rows that can be scored, one per id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")).where(length < LONGEST ** 2)
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """The best negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` (both whole numbers) and ``embedding``; ``is_anchor`` is a condition on ``id``. Scores are inner
    products of the vectors with components floor(``scale`` * x). An anchor's positives are its ``positives`` best other rows of the same
    label. Its negatives for a positive with score p are the ``negatives`` best rows of other labels with scores from ``low`` to ``high`` per
    cent of p. Ties go to the smaller id; where there are fewer rows, all are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null id,
    label, vector or component take no part, nor do those with a component that isn't finite or that are too long for 64-bit scores.
    Of rows with one id, the smallest by label and vector counts. Shorter vectors count as filled up with 0. An empty table gives an empty table.
    """
    rows = materialize(whole_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)
    n, asked = rows.count(), anchors.count()
    blocks = max(1, math.ceil(n / min(LARGE_BLOCK, max(SMALL_BLOCK, n // BLOCKS))))
    chunks = max(1, math.ceil(asked / ANCHORS))
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    by_block = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("chunk", numbers(chunks)).groupBy("block", "chunk")
    meet = lambda frame: frame.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")).withColumn("block", numbers(blocks)).groupBy("block", "chunk")

    found = by_block.cogroup(meet(anchors)).applyInArrow(_find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    windows = materialize(anchors.join(best, anchors.id == best.anchor_id).select("id", "label", "vector", "positives"), "windows")

    found = by_block.cogroup(meet(windows)).applyInArrow(_find_negatives(negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
