"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsvital.streaming.jobs import checkpoint_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation
    and several readers see the same rows.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``number``, their place (from 1) in an order over all of them.

    Each task sorts one range of the order; the sizes of the ranges before it
    give the place of its first row.
    """
    placed = settle(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    )
    # The place holds the partition above bit 33 and the row's position in it below.
    partition = F.shiftright("place", 33).alias("range")
    sizes = placed.groupBy(partition).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    found = placed.withColumn("range", partition).join(F.broadcast(sizes), "range")
    return found.withColumn("number", number).drop("range", "before", "place")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but white space) in a text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")


class RecentWords:
    """Values of recently used words, so that frequent words are worked out once.

    Holds two generations of up to ``size`` words.  Forgetting a word changes no result.
    """

    def __init__(self, size: int = 300_000):
        self.size, self.new, self.old = size, {}, {}

    def values(self, words: Sequence[str], make: Callable[[list[str]], Sequence]) -> map:
        """The value of each of ``words``; ``make`` gives those of words not remembered."""
        if len(self.new) > self.size:
            self.new, self.old = {}, self.new
        absent = set(words).difference(self.new)
        unknown = [w for w in absent if w not in self.old]
        self.new.update((w, self.old[w]) for w in absent if w in self.old)
        if unknown:
            self.new.update(zip(unknown, make(unknown)))
        return map(self.new.__getitem__, words)
