"""Whole texts as numpy arrays: bounded slices of Arrow batches and their words.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Words are found for many texts at once from
the UTF-8 bytes, and carry a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of ``column``; a longer row comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def word_pieces(text: bytes, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, a bounded part at a time. Words are runs of characters other than white space of ASCII."""
    first = 0
    while first < len(text):
        last = first + limit
        if last < len(text):
            cut = max(text.rfind(blank, first, last) for blank in b" \t\n\v\f\r")
            if cut < 0:
                cut = min((at for blank in b" \t\n\v\f\r" if (at := text.find(blank, last)) >= 0), default=len(text))
            last = cut + 1
        yield text[first:last].split()
        first = last


def text_parts(texts: pa.Array, overlap: int = 0, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, int]]:
    """The texts as they are or, for a single one over ``limit`` bytes, its bytes in bounded parts, and where each starts.

    Each part ends with the first ``overlap`` bytes of the next.
    """
    data, _ = text_bytes(texts)
    if len(texts) != 1 or len(data) <= limit:
        yield texts, 0
        return
    for first in range(0, max(1, len(data) - overlap), limit):
        yield pa.array([data[first : first + limit + overlap].tobytes()], pa.binary()), first


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset of each text; null is empty."""
    texts = pa.compute.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    data = texts.buffers()[2]
    if data is None or not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    first = int(np.frombuffer(texts.buffers()[1], wide)[texts.offset])
    return np.frombuffer(data, np.uint8)[first : first + offsets[-1]], offsets


class PerProcess(dict):
    """A dictionary that each process fills anew; it is sent empty."""

    def __reduce__(self):
        return PerProcess, ()


_POWERS = PerProcess()


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd number modulo 2**64, and their inverses."""
    if not _POWERS or len(_POWERS[0]) < size:
        size = -(-size >> 20) << 20
        for place, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            each = np.full(size, base, np.uint64)
            each[0] = 1
            _POWERS[place] = np.multiply.accumulate(each)
    return _POWERS[0], _POWERS[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def ordered_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = 1 << 17) -> np.ndarray:
    """The same as ``span_hashes``, for short spans in order: ``limit`` of them at a time, so memory stays small."""
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), limit):
        some = slice(i, i + limit)
        first, last = starts[some].min(), ends[some].max()
        out[some] = span_hashes(data[first:last], starts[some] - first, ends[some] - first)
    return out


def coded_span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like ``span_hashes``, for small whole numbers instead of bytes."""
    powers, inverses = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(mixed(np.arange(1, 1 << 10, dtype=np.uint64))[symbols] * powers[: len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash, as ``span_hashes`` gives it, of every string of ``size`` bytes."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * inverses[: len(data) + 1 - size])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """The words of a run of texts; ``first[i]`` to ``first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def words(texts: pa.Array, blank: np.ndarray = _BLANK) -> Words:
    """Find the words of every text. ``blank`` marks the byte values that separate words."""
    data, offsets = text_bytes(texts)
    gap = blank[data]
    edges = np.unique(offsets)
    before = np.concatenate([[True], gap])
    before[edges] = True
    after = np.concatenate([gap, [True]])
    after[edges] = True
    starts = np.flatnonzero(~gap & before[:-1])
    ends = np.flatnonzero(~gap & after[1:]) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[offsets])
