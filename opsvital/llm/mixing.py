"""Mixing sources to target weights.

Sizes are summed for each source, a target is set for each source by its
weight, and the repetition rate of a source is its target over its size.  A
document then occurs floor(rate) times, and once more if a hash of its id
falls below the fraction of the rate.  The hash makes reruns agree and needs
no order among the documents, so sources of any size stay spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsvital.llm.common import let, settle, table, text_or_empty, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, NULL last, take the ``weights`` in turn.  The
    targets add up to ``share`` times all sizes (``share`` may not exceed
    ``most``).  None exceeds ``most`` times its source's size: what lies above
    is shared again among the others by weight until none is above.
    """
    if share > most:
        raise ValueError("no targets within the limit can add up to this share")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranged = settle(
        totals.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id())
    )
    # Rank within its part plus the sources in earlier parts: no task holds all sources.
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    turn = (F.col("earlier") + within) % len(weights)
    weighed = settle(
        ranged.join(parts.select("part", earlier.alias("earlier")), "part").select(
            "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight")
        )
    )
    limit = most * F.col("source_size")
    # A source reaches its limit once the share for one unit of weight passes limit / weight.
    wanted = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    unit = 0.0
    while True:
        full = limit <= unit * F.col("weight")
        sums = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (wanted - (sums[0] or 0.0)) / sums[1] if sums[1] else unit
        if following <= unit:
            break
        unit = following
    return weighed.select("source", "source_size", F.least(limit, unit * F.col("weight")).alias("target"))


def copies(rate: Column, key: Column, seed: int = 17) -> Column:
    """How often a document occurs at a repetition rate: floor(rate), and one more by the hash of its key."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return let(rate, lambda r: F.floor(r) + F.when(draw < r - F.floor(r), 1).otherwise(0)).cast("long")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """Each document's ``size`` in words, its source's size and target, and its number of ``copies``.

    NULL text has size 0; NULL is a source of its own.  Sources without words have
    target 0, and their documents are left out of the mix.
    """
    sizes = settle(docs.select("doc_id", "source", word_count(text_or_empty()).alias("size")))
    targets = source_targets(sizes, **settings).withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", copies(rate, F.col("doc_id")).alias("copies")
    )


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and the words the mix takes from it, repeats counted."""
    return mixed(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def repeated_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's rate asks for, all columns unchanged."""
    sizes = docs.select("source", word_count(text_or_empty()).alias("size"))
    targets = source_targets(sizes, **settings).select(
        F.col("source").alias("of"), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")
    )
    rows = docs.select(F.struct("*").alias("row"))
    drawn = rows.join(targets, F.col("row.source").eqNullSafe(F.col("of"))).select(
        "row", copies(F.col("rate"), F.col("row.doc_id")).alias("copies")
    )
    return drawn.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
