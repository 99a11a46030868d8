"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its shingles (five words in a row).  Two
documents are near duplicates if the weighted Jaccard similarity of their
multisets, shared over united counts, is at least 0.8.

Signatures: every shingle has a Poisson process of points for each step of a
binary hierarchy of counts (up to 1, 2, 4, 8, ...).  A point carries a time, a
register and a place inside its step, all derived from hashes; it belongs to
every document that holds the shingle at least that often.  A register keeps
its earliest point, so two documents agree in a register with a probability
equal to their similarity.  Only points before a time by which all registers
are almost surely filled are drawn, so long documents cost about one draw for
each shingle.

Registers are banded, and documents that share a band are compared with two
documents of that band by their exact shared counts.  What is still apart then
is compared again in the finer groups of documents that share several bands.

That leaves pairs in crowded bands uncompared.  A last join finds all of them
that may be near duplicates: two such documents always share one of their
rarest shingles.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import RecentWords, settle, table, text_or_empty
from opsvital.llm.components import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 25, 5
# Bands that must agree in a row, from pass to pass: large groups of loosely
# similar documents are split ever finer, until close ones meet.
WIDTHS = (1, 2, 4)
# Groups up to this size have all their pairs compared.
ALL_PAIRED = 3
# Numbers that stand for a shingle's frequency, and those that outline a text.
FREQUENCIES, OUTLINE = 1 << 20, 1024
# Texts with a rare shingle in common are compared in blocks of about this many.
BLOCK = 500
# Numbers that stand for the ids of wanted texts before these are shuffled.
SLOTS = 1 << 20

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


# Few words: Python processes outlive their stage, and what they remember stays in memory beside the next one.
_recent = RecentWords(50_000)


def _word_hash(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(_recent.values(words, lambda new: map(_word_hash, new)), np.uint64, len(words))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of a text's shingles; a shorter text is one shingle, one without words has none."""
    words = _word_hashes(WORD.findall(text))
    if not len(words):
        return words, np.zeros(0, np.int64)
    size = min(SHINGLE, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = mix(found * STEP + words[k : len(words) - size + 1 + k])
    return np.unique(found, return_counts=True)


def signature(hashes: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """The register values of a non-empty multiset."""
    steps = [np.flatnonzero(counts > (1 << j >> 1)) for j in range(int(counts.max() - 1).bit_length() + 1)]
    level = np.concatenate([np.full(len(s), j) for j, s in enumerate(steps)])
    member = np.concatenate(steps)
    width = np.maximum(1 << level >> 1, 1)
    first = np.where(level > 0, width, 0)
    keys = mix(hashes[member] + level.astype(np.uint64) * STEP)
    count = counts[member]
    horizon = registers * (np.log(registers) + 2.5) / counts.sum()
    while True:
        earliest = np.full(registers, np.inf)
        alive, begun, drawn = np.arange(len(keys)), np.zeros(len(keys)), 0
        while len(alive):
            ahead = max(1, int(horizon * 1.5))
            order = np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * STEP
            points = mix(keys[alive][:, None] ^ order)
            times = begun[:, None] + np.cumsum(-np.log(_unit(points)) / width[alive][:, None], axis=1)
            row, column = np.nonzero(times < horizon)
            place = mix(points[row, column] + STEP)
            owner = alive[row]
            # The place decides, half by half, how high in its step of counts a point lies.
            high = first[owner] + np.floor(_unit(place) * width[owner] * (1 - 2.0**-53)).astype(np.int64)
            held = high < count[owner]
            register = (mix(place + STEP) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(earliest, register[held], times[row, column][held])
            last = times[:, -1]
            alive, begun = alive[last < horizon], last[last < horizon]
            drawn += ahead
        if np.isfinite(earliest).all():
            return earliest.view(np.uint64)
        horizon *= 2


def band_hashes(text: str) -> np.ndarray | None:
    """One hash for each band of a text's signature; None without words."""
    hashes, counts = shingles(text)
    if not len(hashes):
        return None
    registers = signature(hashes, counts, BANDS * ROWS).reshape(BANDS, ROWS)
    found = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        found = mix(found * STEP + registers[:, k])
    return found.view(np.int64)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    (ha, ca), (hb, cb) = a, b
    _, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    shared = np.minimum(ca[ia], cb[ib]).sum()
    united = ca.sum() + cb.sum() - shared
    return float(shared / united) if united else 0.0


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    return overlap(shingles(a), shingles(b))


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bands = [band_hashes(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "copy": batch["copy"], "bands": bands})


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        close = [similarity(a, b) >= SIMILAR for a, b in zip(batch["text_a"], batch["text_b"])]
        yield batch.loc[close, ["a", "b"]]


def _verify_cell(pairs: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    found = {a: shingles(text) for a, text in zip(members["a"], members["text"])}
    close = [overlap(found[a], found[b]) >= SIMILAR for a, b in zip(pairs["a"], pairs["b"])]
    return pairs.loc[close, ["a", "b"]]


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle, by its hash modulo ``FREQUENCIES``.

    Shingles may share a number: any order of shingles that is the same for all texts finds the same pairs.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(FREQUENCIES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held[shingles(text)[0] % np.uint64(FREQUENCIES)] += 1
        place = np.flatnonzero(held)
        yield pd.DataFrame({"place": place, "n": held[place]})

    found = texts.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(FREQUENCIES, np.int64)
    frequencies[found["place"].to_numpy()] = found["n"].to_numpy()
    return frequencies


def rarest(hashes: np.ndarray, counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The rarest shingles of a text, so many that every near duplicate has one of them among its own rarest."""
    order = np.lexsort((hashes, frequencies[hashes % np.uint64(FREQUENCIES)]))
    before = np.cumsum(counts[order]) - counts[order]
    return hashes[order[before <= (1 - SIMILAR) * counts.sum() + 1e-6]]


def outline(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingle counts summed up in ``OUTLINE`` places, up to 255 each.

    Outlines differ by no more than the multisets do.
    """
    places = (hashes >> np.uint64(32)) % np.uint64(OUTLINE)
    return np.minimum(np.bincount(places.astype(np.int64), counts, OUTLINE), 255).astype(np.uint8)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each cell's ``members`` in different classes whose outlines are close enough for near duplicates."""
    for batch in batches:
        pairs = [np.zeros((0, 3), np.int64)]
        for number, cell in zip(batch.column("cell").to_pylist(), batch.column("members")):
            a, group, size, part = (cell.values.field(c).to_numpy() for c in ("a", "class", "size", "part"))
            joined = b"".join(cell.values.field("outline").to_pylist())
            outlines = np.frombuffer(joined, np.uint8).reshape(len(a), OUTLINE).astype(np.int16)
            # A cell holds one block, compared with itself, or two, compared with each other.
            one = part.min() == part.max()
            for i in range(len(a)) if one else np.flatnonzero(part == part.min()):
                others = np.arange(i + 1, len(a)) if one else np.flatnonzero(part != part[i])
                others = others[group[others] != group[i]]
                # Similar by s or more: the counts differ by (1 - s) / (1 + s) of both sizes at most.
                room = (1 - SIMILAR) / (1 + SIMILAR) * (size[others] + size[i]) + 1e-6
                others, room = others[np.abs(size[others] - size[i]) <= room], room[np.abs(size[others] - size[i]) <= room]
                near = others[np.abs(outlines[others] - outlines[i]).sum(axis=1) <= room]
                both = np.maximum(a[near], a[i]), np.minimum(a[near], a[i])
                pairs.append(np.stack([*both, np.full(len(near), number)], axis=1))
        found = np.concatenate(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T.copy()], ["a", "b", "cell"])


def _classed(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """``nodes`` with the ``class`` of each document ``a``, its own id if it has no near duplicate yet."""
    known = classes.select(F.col("node").alias("a"), "component")
    return nodes.join(known, "a", "left").withColumn("class", F.coalesce("component", "a")).drop("component")


def _remaining(crowd: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs ``a`` > ``b`` in ``crowd`` (``a``, ``text``) that may be near duplicates and are in different classes.

    Shingles found in a single class bring no pair, and of those held by the
    same texts one is enough.  The texts of a frequent shingle are dealt out in
    blocks, and every two blocks meet in a cell of their own.  Of the cells in which
    a pair meets, ``cell`` is one of the most frequent shingle, so that few cells hold many pairs.
    """
    frequencies = _frequencies(crowd)

    def outlined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "a": batch["a"],
                    "size": [c.sum() for _, c in found],
                    "outline": [outline(h, c).tobytes() for h, c in found],
                    "rare": [rarest(h, c, frequencies).view(np.int64) for h, c in found],
                }
            )

    texts = crowd.mapInPandas(outlined, "a long, size long, outline binary, rare array<long>")
    texts = settle(_classed(texts, classes))
    rare = texts.select("a", "class", F.explode("rare").alias("key"))
    holders = [F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64("a", F.lit(i))).alias(f"held{i}") for i in (0, 1)]]
    keys = rare.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), *holders)
    keys = keys.where(F.col("low") < F.col("high")).groupBy("n", "held0", "held1").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK)
    part = F.pmod(F.xxhash64("a"), blocks).alias("part")
    dealt = rare.join(keys, "key").select("key", "n", "a", part, blocks.alias("blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = (
        dealt.join(texts.drop("rare"), "a")
        .groupBy("n", "key", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
        .agg(F.collect_list(F.struct("a", "class", "size", "part", "outline")).alias("members"))
    )
    # The frequency stands above bit 31, a hash of the cell below.
    number = F.shiftleft("n", 32) + F.xxhash64("key", "first", "second").bitwiseAND((1 << 32) - 1)
    met = cells.select(number.alias("cell"), "members").mapInArrow(_meet, "a long, b long, cell long")
    return met.groupBy("a", "b").agg(F.max("cell").alias("cell"))


def _groups(nodes: DataFrame, width: int) -> DataFrame:
    """Documents ``a`` by the ``key`` of ``width`` bands in a row, with the first, last and number of its group.

    ``class``, ``low_class`` and ``high_class`` are the classes of these three.  Groups of one are left out.
    """
    around = F.concat("bands", F.slice("bands", 1, width - 1)) if width > 1 else F.col("bands")
    keys = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda i: F.xxhash64(i, F.slice(around, i, width)))
    shared = nodes.select("a", "class", F.explode(keys).alias("key"))
    ends = [F.min("a").alias("low"), F.max("a").alias("high"), F.count(F.lit(1)).alias("n")]
    ends += [F.min_by("class", "a").alias("low_class"), F.max_by("class", "a").alias("high_class")]
    return shared.join(shared.groupBy("key").agg(*ends).where(F.col("n") > 1), "key")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of documents that share a group and are in different classes.

    Each document is paired with two others of its group: the first and the
    last one in groups of up to three, which leaves no pair out, else the first
    and the most central one, which shares the most bands with others.  Pairs
    so grow with the documents, not with the square of a group.
    """
    crowded = members.where(F.col("n") > ALL_PAIRED)
    central = crowded.groupBy("a", "class").agg(F.sum("n").alias("met"), F.collect_list("key").alias("keys"))
    central = central.select(F.explode("keys").alias("key"), F.struct("met", "a", "class").alias("hub"))
    hubs = central.groupBy("key").agg(F.max("hub").alias("hub"))
    first = F.struct(F.col("low").alias("b"), F.col("low_class").alias("class_b"))
    second = F.struct(F.coalesce("hub.a", "high").alias("b"), F.coalesce("hub.class", "high_class").alias("class_b"))
    return (
        members.join(hubs, "key", "left")
        .select("a", "class", F.inline(F.array(first, second)))
        .where(F.col("class") != F.col("class_b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``a`` and ``text`` of the documents ``a`` in ``nodes``.

    The hashes of the wanted ids, at most ``SLOTS``, go to every task, so that few other texts are shuffled.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS))

    wanted = F.broadcast(nodes.select(slot("a").alias("slot")).distinct())
    likely = texts.join(wanted, slot("doc_id") == F.col("slot"), "left_semi")
    held = likely.join(nodes.withColumnRenamed("a", "doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return held.select(F.col("doc_id").alias("a"), "text")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts are near duplicates by their exact shared counts."""
    held = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("a")).distinct(), texts)
    both = (
        pairs.join(held.withColumnRenamed("text", "text_a"), "a")
        .join(held.select(F.col("a").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return both.mapInPandas(_verify, "a long, b long")


def _verified_by_cell(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Like :func:`_verified`, for many pairs among few texts: a text is shuffled once for each ``cell``, not each pair."""
    members = settle(pairs.select(F.col("cell").alias("cell"), F.explode(F.array("a", "b")).alias("a")).distinct())
    held = members.join(_texts_of(members.select("a").distinct(), texts), "a")
    return pairs.groupBy("cell").cogroup(held.groupBy("cell")).applyInPandas(_verify_cell, "a long, b long")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among a document's near duplicates, for each row.

    Documents are near duplicates through others too.  Texts without words, NULL
    included, are classes of their own.  Equal texts are handled as one, however
    many there are, so no large group of copies is ever compared.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    hashed = texts.select("doc_id", F.unhex(F.md5("text")).alias("copy"), "text")
    signed = settle(hashed.mapInPandas(_sign, "doc_id long, copy binary, bands array<long>"))
    worded = signed.where(F.col("bands").isNotNull())
    firsts = settle(worded.groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("first")))
    different = firsts.select(F.col("first.doc_id").alias("a"), "first.bands")
    nodes, classes, crowd = different, None, None
    for width in WIDTHS:
        members = settle(_groups(_classed(nodes, classes) if classes else nodes.withColumn("class", F.col("a")), width))
        links = _verified(settle(_candidates(members)), texts)
        classes = connected_components(links.union(classes) if classes else links)
        # Smaller groups have been compared in full.
        crowded = members.where(F.col("n") > ALL_PAIRED).select("a").distinct()
        nodes = different.join(crowded, "a", "left_semi")
        crowd = crowd or crowded
    pairs = settle(_remaining(_texts_of(crowd, texts), classes))
    classes = connected_components(_verified_by_cell(pairs, texts).union(classes))
    by_copy = settle(
        firsts.select("copy", F.col("first.doc_id").alias("node"))
        .join(classes, "node", "left")
        .select("copy", F.coalesce("component", "node").alias("class_id"))
    )
    own = signed.select("doc_id", F.when(F.col("bands").isNotNull(), F.col("copy")).alias("copy"))
    return own.join(by_copy, "copy", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return duplicate_classes(table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first row of ``docs`` for each class of near duplicates, columns unchanged; texts without words all stay.

    Rows are told apart by numbers of their own, so ids may be NULL or repeat.
    """
    rows = settle(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    classes = duplicate_classes(rows.select(F.col("number").alias("doc_id"), "row.text"))
    dropped = classes.where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("number"))
    return rows.join(dropped, "number", "left_anti").select("row.*")
