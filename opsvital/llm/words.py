"""Ids of texts, word by word, for a whole Arrow batch at once.

A word here is any stretch of text that has the same ids wherever it stands.
Arrow finds the distinct words of a batch, each of them is encoded once, and
Arrow puts their ids together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from opsvital.llm.common import RecentWords

# Bytes of text encoded at once; a longer text is encoded alone.
AT_ONCE = 4 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells bytes within ``ranges`` (ends included) from others."""
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


def before(values: np.ndarray, places: int = 1) -> np.ndarray:
    """For each place the value some ``places`` before it, 0 or False where there is none."""
    found = np.zeros_like(values)
    found[places:] = values[:-places]
    return found


def in_a_row(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of large binary ``values`` one after the other, and where each begins (and the last one ends)."""
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_list(values: pa.Array) -> list[bytes]:
    """Large binary ``values`` without nulls as Python objects, in a tenth of the time of ``to_pylist``."""
    data, offsets = in_a_row(values)
    data, cuts = data.tobytes(), offsets.tolist()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Non-empty parts of ``batches`` with about ``AT_ONCE`` bytes in column ``text``, which becomes large binary."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        low = 0
        while low < len(batch):
            _, offsets = in_a_row(texts.slice(low))
            rows = max(1, int(np.searchsorted(offsets, AT_ONCE, "right")) - 1)
            yield batch.slice(low, rows)
            low += rows


class WordEncoder:
    """Encodes texts, given where words begin in their bytes and the ids of some words.

    ``begins`` takes the bytes of several texts in a row; each text begins a word
    in any case.  ``make`` gives 32-bit ids as bytes.
    """

    def __init__(
        self, begins: Callable[[np.ndarray], np.ndarray], make: Callable[[list[bytes]], list[bytes]], remembered: int
    ):
        self.begins, self.make, self.known = begins, make, RecentWords(remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of large binary ``texts`` in a row, and where each text's ids begin (and the last ones end)."""
        data, offsets = in_a_row(texts)
        if not len(data):
            return np.zeros(0, "<u4"), offsets
        begins = self.begins(data)
        begins[offsets[offsets < len(data)]] = True
        at = np.append(np.flatnonzero(begins), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids = pa.array(self.known.values(as_list(words.dictionary), self.make), pa.large_binary())
        found, starts = in_a_row(ids.take(words.indices))
        return found.view("<u4"), starts[np.searchsorted(at, offsets)] // 4
