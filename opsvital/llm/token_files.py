"""Token ids in compressed files with random access.

Documents are encoded, closed with an end id and stored in the order of their
ids.  Each block of a shard is compressed by Re-Pair: frequent pairs of
neighbouring ids are replaced by new symbols, again and again, so that a
symbol stands for a long run of ids.  A block stores the remaining symbols, the
rules (the pair behind each new symbol) and how many ids each rule expands to.
The lengths allow any stretch of a document to be decoded by itself.

A shard is a file of blocks, written and read by Spark, with these columns:

* ``shard``, ``block``: position in the order; ``n_tokens``: ids in the block
* ``doc_ids``, ``lengths``, ``symbol_counts``: for each document its id, its ids and its symbols
* ``symbols``: all symbols; ``rules``: pairs of symbols; ``expansions``: ids behind each rule

All arrays are little-endian; symbols from ``first_rule`` on stand for rules.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsvital.llm.common import settle, table, text_or_empty
from opsvital.llm.words import WordEncoder, before, byte_class, in_a_row, parts
from opsvital.streaming.jobs import checkpoint_root

VOCABULARY = "byte_bpe_50k.json"
END = 2
BLOCK_IDS = 1 << 20
# How often a pair must occur to be replaced.
LEAST = 16
# Numbers that pairs are looked up by.
SLOTS = 1 << 20
REMEMBERED_WORDS = 300_000
SPACE, LINE_END = b" \n"
VISIBLE, LETTERS = byte_class((33, 126)), byte_class((65, 90), (97, 122))
# Without "|", which follows a letter inside the name of a special token.
SIGNS = byte_class((33, 47), (58, 64), (91, 96), (123, 123), (125, 126))
BLOCKS = (
    "shard int, block int, n_tokens long, first_rule int, doc_ids binary, lengths binary, symbol_counts binary, "
    "symbols binary, rules binary, expansions binary"
)


def word_begins(data: np.ndarray) -> np.ndarray:
    """Where words begin: at white space or a sign after a character, and after a single line end.

    No id of this vocabulary reaches over such a place.  Other white space than
    spaces and line ends is no character here; beside it, texts are left whole.
    """
    visible, line = VISIBLE[data], data == LINE_END
    # Letters beyond ASCII, but none of the spaces there: these begin with the bytes C2, E1, E2 or E3.
    two, three = before(data, 2), before(data, 3)
    letter = (before(data) >= 128) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3))
    begins = ((data == SPACE) | line) & (before(visible) | letter)
    begins |= SIGNS[data] & before(LETTERS[data])
    return begins | (visible & before(line) & before(visible, 2))


class TokenEncoder:
    """Ids of texts by the tokenizers library, word by word."""

    # A single space, then no other white space.
    plain = re.compile(r" \S+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # Whether an id stands for text that begins with a space.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.words = WordEncoder(word_begins, self._new, REMEMBERED_WORDS)

    def encode(self, text: str) -> np.ndarray:
        return self.words.encode(pa.array([text.encode()], pa.large_binary()))[0]

    def _new(self, words: list[bytes]) -> list[bytes]:
        """Ids of words; plain ones are encoded as one text, which is cut where an id begins with a space."""
        texts = [w.decode() for w in words]
        plain = [t for t in texts if self.plain.fullmatch(t)]
        ids = self._ids(["".join(plain)])[0]
        cuts = [*(4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist(), len(ids)]
        found = dict(zip(plain, (ids[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        others = [t for t in texts if t not in found]
        found.update(zip(others, self._ids(others)))
        return [found[t] for t in texts]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def _encoder(path: str) -> TokenEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenEncoder(path)


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A number below ``SLOTS`` for each pair of symbols; different pairs may share it."""
    return (pairs * 0x2545F4914F6CDD1D >> 40) & (SLOTS - 1)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, rules (n x 2), expansion lengths and the first rule's symbol.

    Rounds go on until no pair is frequent.  Several pairs are replaced in one
    round.  No symbol is the left part of one of them and the right part of
    another, so only pairs of equal symbols overlap; every other one of those is
    replaced.  The end id is part of no rule: a symbol never reaches into the next
    document.
    """
    symbols = ids.astype(np.int64)
    first = int(symbols.max(initial=END)) + 1
    rules, sizes = np.zeros((0, 2), np.int64), np.ones(first, np.int64)
    # Where a pair begins that may be frequent.  A rare pair never becomes frequent later.
    may_repeat = np.ones(len(symbols), bool)
    while True:
        may_repeat &= symbols != END
        may_repeat[:-1] &= symbols[1:] != END
        may_repeat[-1:] = False
        at = np.flatnonzero(may_repeat)
        pairs = symbols[at] << 32 | symbols[at + 1]
        # Most rare pairs are told by the number of pairs that share their slot.
        slots = _slots(pairs)
        # Places are faster to pick by than masks, which are almost random here.
        likely = np.flatnonzero((np.bincount(slots, minlength=SLOTS) >= LEAST)[slots])
        at, pairs, slots = at[likely], pairs[likely], slots[likely]
        values, counts = np.unique(pairs, return_counts=True)
        values, counts = values[counts >= LEAST], counts[counts >= LEAST]
        lefts, rights, chosen = set(), set(), []
        for pair in values[np.argsort(-counts, kind="stable")].tolist():
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                chosen.append(pair)
        if not chosen:
            return symbols, rules, sizes[first:], first
        may_repeat[:] = False
        may_repeat[at] = True
        # Of pairs that share a slot, the most frequent one is replaced now, the others in later rounds.
        wanted = np.array(chosen)
        used, first_in_slot = np.unique(_slots(wanted), return_index=True)
        wanted, places = wanted[first_in_slot], np.zeros(SLOTS, np.int32)
        places[used] = np.arange(len(wanted))
        place = places[slots]
        held = np.flatnonzero(wanted[place] == pairs)
        at, place = at[held], place[held]
        # Places one after the other are a run of equal symbols: take its first, third, ... pair.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
        taken = np.flatnonzero((order - run) % 2 == 0)
        at, place = at[taken], place[taken]
        symbols[at] = len(sizes) + place
        may_repeat[at] = True
        may_repeat[at[at > 0] - 1] = True
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        stays = np.flatnonzero(stays)
        symbols, may_repeat = symbols[stays], may_repeat[stays]
        halves = np.stack([wanted >> 32, wanted & 0xFFFFFFFF], axis=1)
        rules, sizes = np.concatenate([rules, halves]), np.append(sizes, sizes[halves].sum(axis=1))


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids behind some symbols."""
    symbols = symbols.astype(np.int64)
    while len(at := np.flatnonzero(symbols >= first)):
        pairs = rules[symbols[at] - first]
        symbols[at] = pairs[:, 0]
        symbols = np.insert(symbols, at + 1, pairs[:, 1])
    return symbols


def spellings(rules: np.ndarray, first: int) -> pa.Array:
    """The ids behind every symbol, as bytes."""
    ids = np.arange(first, dtype="<u4").tobytes()
    found = [ids[at : at + 4] for at in range(0, len(ids), 4)]
    for left, right in rules.tolist():
        found.append(found[left] + found[right])
    return pa.array(found, pa.large_binary())


def expand_part(symbols, rules, expansions, first: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` behind some symbols; only the symbols that hold them are expanded."""
    sizes = np.where(symbols < first, 1, expansions[np.maximum(symbols - first, 0)] if len(expansions) else 1)
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], rules, first)[start - skipped : stop - skipped]


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode the texts of ``docs`` and write them to the new folder ``path`` in the order of ``doc_id``.

    NULL text counts as empty: such a document consists of the end id.
    """
    source = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source)
        shard, block, held, size = 0, 0, [], 0

        def blocks() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i, _ in held])
            lengths = np.concatenate([n for _, _, n in held])
            symbols, rules, expansions, first = compress(ids)
            starts = np.append(0, np.cumsum(lengths))
            reach = np.cumsum(np.where(symbols < first, 1, expansions[np.maximum(symbols - first, 0)] if len(rules) else 1))
            counts = np.diff(np.searchsorted(reach, starts, "right"))
            row = [shard, block, len(ids), first, np.concatenate([d for d, _, _ in held]).astype("<i8").tobytes()]
            row += [lengths.astype("<i8").tobytes(), counts.astype("<i8").tobytes()]
            row += [a.astype("<u4").tobytes() for a in (symbols, rules, expansions)]
            names, kinds = zip(*(c.split() for c in BLOCKS.split(", ")))
            types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([v], types[k]) for v, k in zip(row, kinds)], names)

        for part in parts(batches):
            shard = part.column("shard")[0].as_py()
            ids, starts = encoder.words.encode(part.column("text"))
            ids = np.insert(ids, starts[1:], np.uint32(END))
            held.append((part.column("doc_id").to_numpy(), ids, np.diff(starts) + 1))
            size += len(ids)
            if size >= BLOCK_IDS:
                yield blocks()
                block, held, size = block + 1, [], 0
        if held:
            yield blocks()

    ordered = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    ordered.mapInArrow(pack, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``tokens`` (little-endian 32-bit ids)."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = before.orderBy("shard")
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    within = before.partitionBy("shard").orderBy("block")
    blocks = stored.select("shard", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start"))
    starts = blocks.join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("block_start")).alias("begin")
    )

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                doc_ids, lengths, counts = (np.frombuffer(b, "<i8") for b in (row.doc_ids, row.lengths, row.symbol_counts))
                symbols, rules = np.frombuffer(row.symbols, "<u4"), np.frombuffer(row.rules, "<u4").reshape(-1, 2)
                ends = np.cumsum(counts)
                starts = row.begin + np.cumsum(lengths) - lengths
                spelled = spellings(rules, row.first_rule)
                # A few documents at a time: a batch of rows stays small however well a block compressed.
                for low in range(0, len(doc_ids), 256):
                    high = min(low + 256, len(doc_ids))
                    part = symbols[ends[low] - counts[low] : ends[high - 1]]
                    ids = in_a_row(spelled.take(pa.array(part)))[0].tobytes()
                    cuts = [0, *(4 * np.cumsum(lengths[low:high])).tolist()]
                    tokens = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
                    yield pd.DataFrame({"doc_id": doc_ids[low:high], "start": starts[low:high], "tokens": tokens})

    return stored.join(starts, ["shard", "block"]).mapInPandas(unpack, "doc_id long, start long, tokens binary")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, and report on each document as read back from them.

    The files lie in a folder of this run under the shared checkpoint folder, and
    are removed once the report is stored.
    """
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), path)
    report = settle(
        read_token_files(spark, path).select(
            "doc_id",
            "start",
            (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
            F.crc32("tokens").alias("ids_crc32"),
        )
    )
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
    return report
