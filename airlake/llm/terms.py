"""Terms of Arrow text columns, cut and numbered over whole buffers at once.

A term is a run of ASCII letters and digits and of characters beyond ASCII; A-Z
become a-z, all else parts terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; a longer text is worked on alone.
PIECE = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_INSIDE = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _INSIDE[_low:_high + 1] = True


class Terms(NamedTuple):
    """The terms of some texts in order."""

    data: np.ndarray  # every term's bytes, followed by one blank
    starts: np.ndarray  # where each term starts in data, and data's length
    texts: np.ndarray  # how many terms stand before each text, and in all

    def encoded(self) -> pa.DictionaryArray:
        """The terms as numbers into their distinct values, each ending in its blank."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers).dictionary_encode()


def split_terms(column: pa.Array) -> Terms:
    """Terms of all texts; NULL has none."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    texts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[texts[0]:texts[-1]] if texts[-1] > texts[0] else np.zeros(0, np.uint8)
    texts = texts - texts[0]
    inside = _INSIDE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts[texts < len(data)]
    first[edges] = inside[edges]
    places = np.flatnonzero(first)
    letters = _LOWER[data[inside]]
    before = np.cumsum(first[inside]) - 1
    out = np.full(len(letters) + len(places), ord(" "), np.uint8)
    out[np.arange(len(letters)) + before] = letters
    starts = np.append(np.flatnonzero(first[inside]) + np.arange(len(places)), len(out))
    return Terms(out, starts, np.searchsorted(places, texts))


def pieces(batches: Iterator[pa.RecordBatch], text: int, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose column number ``text`` holds about ``size`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
