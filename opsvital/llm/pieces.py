"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search moves over a text character by character.  For each boundary it
keeps one back pointer: the last piece of the best segmentation that ends
there.  Pieces have a maximum length, so only a window of back pointers can
still matter.  As soon as all of them lead back through one boundary, the
pieces before it are final and are committed.  Memory is bounded by the window,
whatever the length of a text.

The model file used here joins pairs of pieces in the order of their scores.
A segmentation is best in that sense exactly if no two neighbours would have
been joined or cut differently; for each boundary one piece meets this, and
the search selects it.  The ids equal those of the sentencepiece library,
which the tests compare.

Characters without a piece become byte pieces, so decoding restores every text.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import table, text_or_empty
from opsvital.llm.words import WordEncoder, before, byte_class, in_a_row, parts

MODEL = "piece_bpe_32k.model"
# Recent pairs of pieces whose fit is remembered, and recent words (twice as many at most).
REMEMBERED_PAIRS, REMEMBERED_WORDS = 400_000, 150_000
# Texts decoded before they are passed on.
ROWS = 500
NEVER = float("-inf")
SPACE, LINE_END = b" \n"
LETTERS = byte_class((65, 90), (97, 122))
SIGNS = byte_class((33, 47), (58, 64), (91, 96), (123, 126))
MIXED = re.compile(r"[A-Za-z][!-/:-@\[-`{-~]|[!-/:-@\[-`{-~][A-Za-z]")


def word_begins(data: np.ndarray) -> np.ndarray:
    """Where words begin: with the spaces before them, at line ends, and between letters and signs.

    No piece reaches over such a place, so words are encoded independently.
    """
    space, line, letter, sign = data == SPACE, data == LINE_END, LETTERS[data], SIGNS[data]
    begins = (space & ~before(space)) | line | before(line)
    return begins | (letter & before(sign)) | (sign & before(letter))


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PieceTable:
    """Pieces and join order of a model; spaces are plain spaces here."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int]):
        self.ids, self.scores, self.byte_ids = pieces, scores, byte_ids
        self.longest = max(map(len, pieces), default=1)
        if any(" " in p.lstrip(" ") or "\n" in p or MIXED.search(p) for p in pieces):
            raise ValueError("pieces that reach over words or lines are not supported")
        # By their last three characters: the lengths of pieces, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in pieces:
            lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: sorted({1, 2} | found, reverse=True) for end, found in lengths.items() if len(end) == 3}
        self.known_edges: dict[str, tuple[list, list] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.words = WordEncoder(word_begins, lambda new: [self._word(w.decode()) for w in new], REMEMBERED_WORDS)
        texts = {i: p.encode() for p, i in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.texts = pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.large_binary())

    @classmethod
    def load(cls, path: str) -> PieceTable:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        return cls(
            {p: i for i, p in names.items()},
            {p: model.get_score(i) for i, p in names.items()},
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        )

    def halves(self, piece: str) -> tuple[str, ...]:
        """The two parts whose joining makes ``piece``, or other than two parts if pairs are joined differently."""
        parts = list(piece)
        while len(parts) > 2:
            scored = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            scored = [s for s in scored if s[0] is not None]
            if not scored:
                break
            at = -max(scored)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def edges(self, piece: str) -> tuple[list, list] | None:
        """What lies at the left and the right edge of ``piece`` while it is joined, from one character up.

        Each with the score of the join that replaces it.  None if pairs are not joined to this piece.
        """
        if piece not in self.known_edges:
            found = [(piece, NEVER)], [(piece, NEVER)]
            if len(piece) > 1:
                halves = self.halves(piece)
                inner = [self.edges(half) for half in halves]
                if len(halves) != 2 or None in inner:
                    found = None
                else:
                    score = self.scores[piece]
                    for side, edge in enumerate((inner[0][0], inner[1][1])):
                        found[side][:0] = [*edge[:-1], (halves[side], score)]
            self.known_edges[piece] = found
        return self.known_edges[piece]

    def fit(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``before``: no pair across their boundary is joined first.

        Joins go by score, and of equal ones the leftmost comes first.
        """
        key = before, piece
        found = self.fits.get(key)
        if found is None:
            if len(self.fits) > REMEMBERED_PAIRS:
                self.fits.clear()
            # Interned, so that all pairs share the text of a piece.
            found = self.fits[sys.intern(before), sys.intern(piece)] = self._apart(before, piece)
        return found

    def _apart(self, before: str, piece: str) -> bool:
        edges = self.edges(piece)
        if not edges or not before:
            return bool(edges)
        left, right = iter(self.edges(before)[1]), iter(edges[0])
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            across = self.scores.get(a + b, NEVER)
            if across > a_ends and across >= b_ends and across > NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends >= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def segment(self, text: str) -> Iterator[str]:
        """Pieces of a text, each as soon as it is certain."""
        lasts = [""]  # the last piece of the segmentation that ends at each boundary from ``base`` on
        base, window = 0, 4 * self.longest
        known, lengths, fits = self.ids, self.lengths, self.fits
        for end in range(1, len(text) + 1):
            for length in lengths.get(text[max(end - 3, 0) : end], (2, 1)):
                if length > end - base:
                    continue
                piece = text[end - length : end]
                if length == 1 or piece in known:
                    before = lasts[-length]
                    if fits.get((before, piece)) or self.fit(before, piece):
                        lasts.append(piece)
                        break
            if end - base >= window and end < len(text):
                sure = self._meeting(lasts)
                yield from self._back(lasts[: sure + 1])
                # The piece before the new base still decides what may follow.
                lasts, base = lasts[sure:], base + sure
        yield from self._back(lasts)

    def _meeting(self, lasts: list[str]) -> int:
        """The last boundary through which the segmentations of the whole window lead."""
        at = set(range(len(lasts) - self.longest, len(lasts)))
        while len(at) > 1:
            furthest = max(at)
            at.remove(furthest)
            at.add(furthest - len(lasts[furthest]) if furthest else 0)
        return at.pop()

    @staticmethod
    def _back(lasts: list[str]) -> list[str]:
        pieces, at = [], len(lasts) - 1
        while at > 0:
            pieces.append(lasts[at])
            at -= len(lasts[at])
        return pieces[::-1]

    def _word(self, word: str) -> bytes:
        found = []
        for piece in self.segment(word):
            known = self.ids.get(piece)
            found += [known] if known is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return np.array(found, "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; a space is put before it, as the model expects.  Empty text has none."""
        return self.words.encode(pa.array([b" " + text.encode() if text else b""], pa.large_binary()))[0]

    def spell(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """What :meth:`encode` turned into ids, the space before each text included; ``starts`` parts the texts."""
        data, offsets = in_a_row(self.texts.take(pa.array(ids)))
        data, cuts = data.tobytes(), offsets[starts].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids) -> str:
        """The text of ids that :meth:`encode` gave."""
        return self.spell(np.asarray(ids, "<u4"), np.array([0, len(ids)]))[0].decode("utf-8", "replace")[1:]


@cache
def _table(path: str) -> PieceTable:
    return PieceTable.load(path)


def encode_documents(docs: DataFrame, model: str | None = None, verify: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` for each row of ``docs``; NULL and empty text have no ids.

    With ``verify``, the ids are decoded again, and ``restored`` says whether this gave the text.
    """
    path = model or model_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _table(path)
        for part in parts(batches):
            ids, starts = pieces.words.encode(part.column("text"))
            found = {
                "doc_id": part.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view("<i4"))),
                "n_ids": pa.array(np.diff(starts)),
            }
            if verify:
                pairs = zip(pieces.spell(ids, starts), part.column("text").to_pylist())
                found["restored"] = pa.array([spelled == text for spelled, text in pairs], pa.bool_())
            yield pa.RecordBatch.from_pydict(found)
        # The process stays for later tasks, and Arrow would keep what it has freed.
        pa.default_memory_pool().release_unused()

    text = F.when(text_or_empty() == "", "").otherwise(F.concat(F.lit(" "), "text"))
    restored = ", restored boolean" if verify else ""
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        encode, f"doc_id long, ids array<int>, n_ids long{restored}"
    )


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from the rows of :func:`encode_documents`."""
    path = model or model_path()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _table(path)
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.iloc[low : low + ROWS]
                yield pd.DataFrame({"doc_id": part["doc_id"], "text": [pieces.decode(i) for i in part["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them restored its text."""
    return encode_documents(table(spark, folder, "documents"), verify=True)
