"""Importance resampling: documents drawn so that their wording comes near a target collection's.

A text's features are its runs of one to ``longest`` words, hashed by CRC-32
into buckets.  A bucket's gain compares how common it is in the target with how
common it is in the corpus, a document's weight is the mean gain of its
features, and a hash of its id adds Gumbel noise to the weight, so that the
highest scores are a random draw without replacement.

Few words make up most of any text.  The CRC states of the most frequent words,
and of the most frequent pairs, go to every task; a longer run continues the
state of its beginning.  Words and pairs outside this head take a direct CRC.
Both ways give the same buckets, so the head's size decides about speed alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import numbered, settle, table, text_or_empty

BUCKETS = 10_000
LONGEST = 1
SHARE = 10  # per cent of the documents that are long enough
LEAST_WORDS = 20
# Most words, and most pairs, whose states are sent to every task.
HEAD = 20_000
# Different words that a task counts before it passes the counts on.
COUNTED = 200_000

# Words are runs of digits, letters and any characters beyond ASCII; only A-Z change case.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class WordStates(dict):
    """CRC-32 states of frequent words; any other word's is computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class PairStates(dict):
    """CRC-32 states of frequent pairs; any other pair continues the state of its first word."""

    def __init__(self, words: WordStates, pairs=()):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.words[pair[0]])

    def __reduce__(self):
        return PairStates, (self.words, dict(self))


def feature_states(words: list[bytes], pairs: PairStates, longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by a space."""
    states = list(map(pairs.words.__getitem__, words))
    found = states[:]
    for length in range(2, min(longest, len(words)) + 1):
        if length == 2:
            states = list(map(pairs.__getitem__, zip(words, words[1:])))
        else:
            states = [zlib.crc32(b" " + word, state) for word, state in zip(words[length - 1 :], states)]
        found += states
    return np.array(found, np.int64)


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, text_or_empty().cast("binary").alias("text"))


def frequent_states(docs: DataFrame, longest: int = LONGEST, head: int = HEAD) -> PairStates:
    """States of the frequent words and, for longer runs, pairs of ``docs``.

    Frequent ones make up at least 1 / ``head`` of all, so there are at most ``head``.
    """

    def count(batches: Iterator[pa.RecordBatch], paired: bool) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            first, second = zip(*counts) if paired else (list(counts), [None] * len(counts))
            columns = [pa.array(first, pa.binary()), pa.array(second, pa.binary()), pa.array(list(counts.values()))]
            return pa.RecordBatch.from_arrays(columns, ["first", "second", "n"])

        for batch in batches:
            for text in batch.column("text"):
                words = words_of(text.as_py())
                counts.update(zip(words, words[1:]) if paired else words)
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    def most_frequent(paired: bool) -> list:
        counts = _texts(docs).mapInArrow(lambda b: count(b, paired), "first binary, second binary, n long")
        sums = settle(counts.groupBy("first", "second").agg(F.sum("n").alias("n")))
        everything = sums.agg(F.sum("n")).first()[0] or 0
        return sums.where(F.col("n") * head >= everything).collect()

    words = WordStates((bytes(r["first"]), zlib.crc32(r["first"])) for r in most_frequent(False))
    pairs = PairStates(words)
    if longest > 1:
        found = [(bytes(r["first"]), bytes(r["second"])) for r in most_frequent(True)]
        pairs.update([(pair, pairs[pair]) for pair in found])
    return pairs


def bucket_totals(docs: DataFrame, states, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``docs`` fall in each bucket (``states``: broadcast frequent states)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                features = feature_states(words_of(text.as_py()), states.value, longest)
                np.add.at(totals, features % buckets, 1)
        used = totals.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    sums = _texts(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in sums.collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, in whole thousandths."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, states, longest: int = LONGEST) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean gain; none: 0) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                features = feature_states(words, states.value, longest)
                total = int(gains[features % len(gains)].sum())
                figures.append((len(words), len(features), total // max(len(features), 1)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*figures) if figures else ([], [], []))]
            names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    ids = _texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id")
    return ids.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id, seed: int):
    """Gumbel noise in whole thousandths from a hash of the id, the same in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    drawn = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resampled(
    docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, share: int = SHARE, seed: int = 2024
) -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw (NULL: not drawn).

    ``share`` per cent of the documents with at least ``LEAST_WORDS`` words are
    drawn.  NULL text is empty, and a NULL id takes the noise of an empty id.
    """
    states = docs.sparkSession.sparkContext.broadcast(frequent_states(docs, longest))
    gains = bucket_gains(*(bucket_totals(part, states, longest, buckets) for part in (docs, target)))
    scored = weighed(docs, gains, states, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    long_enough = F.col("n_words") >= LEAST_WORDS
    ordered = numbered(scored, F.desc(long_enough), F.desc("score"), F.asc("doc_id"))
    drawn = ordered.where(long_enough).count() * share // 100
    rank = F.when(F.col("number") <= drawn, F.col("number"))
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn to resemble the benchmark texts, with the score of every document."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
