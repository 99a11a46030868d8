"""Approximate nearest neighbours by an adaptive scan of dimensions.

The index groups vectors into lists around trained centres and stores each
list in blocks.  A query visits the lists nearest to it.  Vectors are rotated
at random, so the first dimensions of a difference already estimate its whole
length: a list is scanned in blocks of columns, and after each of them a
hypothesis test abandons the candidates whose distance so far is too large to
end among the nearest.  Distances of the remaining ones are computed exactly,
in double precision, on the original vectors.

Only vectors that are finite, not zero, free of NULLs and of the usual length
take part.  Of equal vectors the ``k + 1`` smallest ids are enough for any query,
so copies beyond them are not stored, and equal queries are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsvital.llm.common import settle, table

NEAREST = 10
COLUMNS = 16
# Width of the hypothesis test, in standard errors of the estimated distance.
DOUBT = 3.0
# Vectors drawn to train the centres, at most.
TRAINED_ON = 20_000
# Share of the lists that a query visits.
VISITED = 0.75
BLOCK, QUERIES = 1024, 256


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (floats) of the rows that take part."""
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    sound = (
        vectors.where(F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
        .where(finite & F.exists("vector", lambda x: x != 0))
    )
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("vector") == (usual["n"] if usual else 0))


def train_centres(vectors: DataFrame, lists: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Centres of ``lists`` groups (k-means) from a sample of at most ``TRAINED_ON`` vectors."""
    drawn = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(TRAINED_ON).select("vector").toPandas()["vector"]
    sample = np.unique(np.stack(drawn.to_list()).astype(np.float64), axis=0)
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = _nearest_centres(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    order = (centres**2).sum(1) - 2 * vectors @ centres.T
    if count == 1:
        return order.argmin(1)[:, None]
    return np.argpartition(order, min(count, len(centres)) - 1, axis=1)[:, :count]


def _packed(rows: DataFrame, centres: np.ndarray, visits: int, size: int, names: tuple[str, str]) -> DataFrame:
    """Rows of ``vec_id`` and ``vector`` in blocks by list; each vector goes to its ``visits`` nearest lists."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low : low + 1000]
                vectors = np.stack(part["vector"].to_list())
                lists = _nearest_centres(vectors.astype(np.float64), centres, visits)
                raw = [v.tobytes() for v in vectors]
                yield pd.DataFrame(
                    {
                        "list": lists.ravel(),
                        "vec_id": np.repeat(part["vec_id"].to_numpy(), lists.shape[1]),
                        "raw": np.repeat(np.array(raw, object), lists.shape[1]),
                    }
                )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, group in batch.groupby("list", sort=False):
                for low in range(0, len(group), size):
                    part = group.iloc[low : low + size]
                    ids = part["vec_id"].to_numpy("<i8").tobytes()
                    yield pd.DataFrame({"list": [number], names[0]: [ids], names[1]: [b"".join(part["raw"])]})

    placed = rows.mapInPandas(assign, "list int, vec_id long, raw binary")
    by_list = placed.repartition("list").sortWithinPartitions("list")
    return by_list.mapInPandas(pack, f"list int, {names[0]} binary, {names[1]} binary")


def scan(query: np.ndarray, vectors: np.ndarray, turned: tuple[np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact distances of the ``count`` nearest vectors found; ``turned``: both after rotation."""
    turned_query, turned_vectors = turned
    width = len(query)

    def exact(at: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[at].astype(np.float64) - query.astype(np.float64)) ** 2).sum(1))

    alive, partial = np.arange(len(vectors)), np.zeros(len(vectors))
    bound = np.inf
    for low in range(0, width, COLUMNS):
        high = min(low + COLUMNS, width)
        partial = partial + ((turned_vectors[alive, low:high] - turned_query[low:high]) ** 2).sum(1)
        if len(alive) <= count:
            break
        if low == 0:
            # The most promising candidates give a first bound.
            bound = exact(alive[np.argpartition(partial, count - 1)[:count]]).max()
        keep = partial * width / high <= (bound * (1 + DOUBT / np.sqrt(high))) ** 2
        alive, partial = alive[keep], partial[keep]
    found = exact(alive)
    best = np.argsort(found, kind="stable")[:count] if len(alive) <= count else np.flatnonzero(
        found <= np.partition(found, count - 1)[count - 1]
    )
    return alive[best], found[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, visited: float = VISITED) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest found.

    Both tables hold ``vec_id`` and ``embedding``.  A query's own row is no candidate;
    ties go to the smaller id.
    """
    sound = usable(vectors)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    stored = settle(sound.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n"))
    total = stored.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], result)
    centres = train_centres(stored, lists=max(1, min(4096, int(total**0.5))))
    width = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]

    asked = settle(usable(queries).where(F.size("vector") == width).select(F.col("vec_id").alias("query_id"), "vector"))
    single = settle(asked.groupBy("vector").agg(F.min("query_id").alias("vec_id")))
    blocks = _packed(stored, centres, 1, BLOCK, ("ids", "vectors"))
    chunks = _packed(single, centres, max(1, round(len(centres) * visited)), QUERIES, ("query_ids", "queries"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.query_ids, "<i8")
                held = np.frombuffer(row.vectors, "<f4").reshape(-1, width)
                asked_for = np.frombuffer(row.queries, "<f4").reshape(-1, width)
                turned, turned_queries = held @ rotation, asked_for @ rotation
                found = [scan(q, held, (t, turned), k + 1) for q, t in zip(asked_for, turned_queries)]
                yield pd.DataFrame(
                    {
                        "first_query": np.repeat(query_ids, [len(at) for at, _ in found]),
                        "vec_id": ids[np.concatenate([at for at, _ in found])],
                        "score": np.concatenate([d for _, d in found]),
                    }
                )

    near = blocks.join(chunks, "list").select("ids", "vectors", "query_ids", "queries")
    near = near.mapInPandas(search, "first_query long, vec_id long, score double")
    best = Window.partitionBy("first_query").orderBy("score", "vec_id")
    top = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    # Back from distinct query vectors to all queries; each leaves out its own row.
    same = asked.join(single.withColumnRenamed("vec_id", "first_query"), "vector").select("query_id", "first_query")
    own = top.join(same, "first_query").where(F.col("vec_id") != F.col("query_id"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return own.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
