"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors become whole numbers, so scores (inner products) are exact.  Anchors
meet all vectors in cells of bounded size.  Within a cell, vectors lie in
buckets by length, longest first, and a bucket keeps its vectors' directions
sorted along each coordinate.  The score that a vector must reach to matter
gives a least cosine for the bucket, and that a range of values for each
coordinate.  The ranges of the anchor's largest coordinates are cut out of the
sorted lists and intersected; only vectors in all of them are scored.

Rows without a label, and vectors that are NULL or hold a NULL or non-finite
component, take no part; nor do those too long for exact scores (``LONGEST``)
or of another than the most common width.  Of rows that share an id, the one
with the smallest label and vector takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsvital.llm.common import settle

POSITIVES = NEGATIVES = 5
# A negative scores from this share of the positive's score, in per cent, up to all of it.
LEAST_PERCENT = 80
# Vectors are multiplied by this and rounded down.
SCALE = 256
# Scores are exact up to this squared length.
LONGEST = float(1 << 53)
# Vectors, and anchors, in a cell: as many as give every core a cell, within these limits.
CELL = (1_024, 65_536)
BUCKET = 1_024
# Coordinates of an anchor whose value ranges are intersected.
FOCUS = 3


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    sound = sound.select(F.col("vec_id").cast("long"), "label", whole.alias("vector"))
    sound = sound.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < LONGEST)
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("vector") == (usual["n"] if usual else 0))
    row = F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"))).alias("row")
    return sound.groupBy("vec_id").agg(row).select("vec_id", "row.*")


class Bucket:
    """Vectors of similar length with their directions in order along each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _sorted(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = self.directions[:, coordinate].argsort()
            self.lists[coordinate] = order, self.directions[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, anchor: "Anchor", least: float) -> np.ndarray:
        """Positions of all vectors whose score with the anchor may reach ``least``."""
        everyone = np.arange(len(self.ids))
        reach = anchor.length * self.longest
        if least <= 0 or reach == 0:
            return everyone if least <= 0 else everyone[:0]
        cosine = least / reach
        if cosine > 1 + 1e-9:
            return everyone[:0]
        cosine = min(cosine, 1.0)
        at = anchor.direction[anchor.focus]
        spread = np.sqrt(np.maximum(1 - at**2, 0) * (1 - cosine**2))
        low = np.where(at <= -cosine, -1.0, at * cosine - spread) - 1e-6
        high = np.where(at >= cosine, 1.0, at * cosine + spread) + 1e-6
        cuts = []
        for coordinate, start, end in zip(anchor.focus, low, high):
            order, values = self._sorted(coordinate)
            cuts.append((order, *np.searchsorted(values, (start, end))))
        narrowest = min(range(len(cuts)), key=lambda i: cuts[i][2] - cuts[i][1])
        order, start, end = cuts[narrowest]
        found = order[start:end]
        for i, coordinate in enumerate(anchor.focus):
            if i != narrowest and cuts[i][2] - cuts[i][1] < len(everyone):
                values = self.directions[found, coordinate]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found


class Anchor:
    def __init__(self, vec_id: int, label: object, vector: np.ndarray):
        self.vec_id, self.label, self.vector = vec_id, label, vector
        self.length = np.sqrt((vector**2).sum())
        self.direction = vector / max(self.length, 1e-300)
        self.focus = np.abs(self.direction).argsort()[::-1][:FOCUS]

    def scored(self, bucket: Bucket, least: float, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of a bucket's vectors that reach ``least`` and have the anchor's label, or another."""
        at = bucket.candidates(self, least)
        at = at[(bucket.labels[at] == self.label) == same_label]
        scores = bucket.vectors[at] @ self.vector
        kept = (scores >= least) & (bucket.ids[at] != self.vec_id)
        return scores[kept], bucket.ids[at][kept]


class Best:
    """The ``count`` highest scores so far, ties to smaller ids, of those from ``low`` to ``high``."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.least, self.high = count, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.least) & (scores <= self.high)
        if fit.any():
            scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
            order = np.lexsort((ids, -scores))[: self.count]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.count:
                self.least = self.scores[-1]


def best_positives(anchor: Anchor, buckets: list[Bucket], _: object) -> Iterator[tuple[float, Best]]:
    best = Best(POSITIVES)
    for bucket in buckets:
        best.add(*anchor.scored(bucket, best.least, same_label=True))
    yield 0.0, best


def best_negatives(anchor: Anchor, buckets: list[Bucket], positives: np.ndarray) -> Iterator[tuple[float, Best]]:
    """The best negatives below each of the scores ``positives``."""
    found = [(score, Best(NEGATIVES, np.ceil(LEAST_PERCENT * score / 100), score)) for score in positives]
    for bucket in buckets:
        scores, ids = anchor.scored(bucket, min(best.least for _, best in found), same_label=False)
        for _, best in found:
            best.add(scores, ids)
    yield from found


Search = Callable[[Anchor, list[Bucket], object], Iterator[tuple[float, Best]]]


def _buckets(cell: pd.DataFrame) -> list[Bucket]:
    vectors = np.stack(cell["vector"].to_list()).astype(np.float64)
    lengths = np.sqrt((vectors**2).sum(1))
    order = lengths.argsort()[::-1]
    ids, labels = cell["vec_id"].to_numpy(), cell["label"].to_numpy()
    parts = (order[low : low + BUCKET] for low in range(0, len(order), BUCKET))
    return [Bucket(ids[at], labels[at], vectors[at], lengths[at]) for at in parts]


def search(anchors: DataFrame, vectors: DataFrame, method: Search) -> DataFrame:
    """What ``method`` finds for each anchor in each cell: ``anchor_id``, ``below``, ``vec_id`` and ``score``.

    ``anchors`` are rows of ``vectors`` with a column ``positives`` for the method.
    """

    def cells(rows: DataFrame) -> int:
        size = rows.count()
        return max(ceil(size / min(max(size / rows.sparkSession.sparkContext.defaultParallelism, CELL[0]), CELL[1])), 1)

    def scan(cell: pd.DataFrame) -> pd.DataFrame:
        rows, asked = [], cell["asked"].to_numpy(bool)
        buckets = _buckets(cell[~asked]) if not asked.all() else []
        for row in cell[asked].itertuples():
            anchor = Anchor(row.vec_id, row.label, np.asarray(row.vector, np.float64))
            for below, best in method(anchor, buckets, row.positives):
                rows += [(row.vec_id, below, *pair) for pair in zip(best.ids, best.scores)]
        return pd.DataFrame(rows, columns=["anchor_id", "below", "vec_id", "score"]).astype("int64")

    groups, parts = cells(anchors), cells(vectors)

    def dealt(rows: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        copied = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        return copied.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    asking = dealt(anchors, "group", groups, "part", parts).withColumn("asked", F.lit(True))
    others = dealt(vectors, "part", parts, "group", groups).withColumn("asked", F.lit(False))
    both = others.unionByName(asking, allowMissingColumns=True)
    return both.groupBy("group", "part").applyInPandas(scan, "anchor_id long, below long, vec_id long, score long")


def _first(rows: DataFrame, count: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in reach of the positive's score.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the
    anchors.  Fewer positives or negatives are returned where there are no more.
    """
    vectors = settle(whole_vectors(rows))
    anchors = vectors.where(is_anchor)
    found = search(anchors.withColumn("positives", F.lit(None).cast("array<long>")), vectors, best_positives)
    positives = settle(_first(found, POSITIVES, "anchor_id").drop("below", "rank"))
    # Below zero, a share of the positive's score lies above it: nothing is in reach.
    scores = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
    with_scores = anchors.join(scores.agg(F.collect_set("score").alias("positives")), "vec_id")
    negatives = _first(search(with_scores, vectors, best_negatives), NEGATIVES, "anchor_id", "below")
    negatives = negatives.select(
        "anchor_id",
        F.col("below").alias("positive_score"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    )
    positives = positives.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
