"""Word and window hashes of many texts at once, straight from Arrow string buffers.

A word is a run of bytes other than the blank and the control characters 0x09 to 0x0D; the texts are
UTF-8, where those bytes never occur inside a longer character, so bytes and characters agree on it.
Texts are handled in small slices, and a long text is hashed in parts of fixed size, so that the numpy arrays
stay small whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
WORD_CLASS = r"[^\x20\x09-\x0D]+"

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Odd multiplier of the polynomial hash and one random value per byte.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_PART_BITS = 16
_PART = 1 << _PART_BITS


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, ``n`` numbers modulo 2 to the 64."""
    powers = np.full(n, base % 2**64, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE, _PART), _powers(pow(_BASE, -1, 2**64), _PART)


class PrefixHash:
    """Hashes of any byte ranges of one buffer; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._data = data
        parts = len(data) // _PART + 1
        self._up, self._down = (_powers(pow(b, _PART, 2**64), parts) for b in (_BASE, pow(_BASE, -1, 2**64)))

    def _parts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Sums of the weighted bytes before each place, part by part; neighbouring parts share a place."""
        before = np.uint64(0)
        for k in range(len(self._up)):
            own = self._data[k * _PART:(k + 1) * _PART]
            sums = np.zeros(len(own) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[own] * _UP[:len(own)], out=sums[1:])
            sums *= self._up[k]
            sums += before
            yield k * _PART, sums
            before = sums[-1]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = []
        for places in (starts, ends):
            order = None if (places[1:] >= places[:-1]).all() else np.argsort(places, kind="stable")
            found.append((places if order is None else places[order], order, np.empty(len(places), np.uint64)))
        for first, sums in self._parts():
            for places, _, out in found:
                a, b = np.searchsorted(places, (first, first + len(sums)))
                out[a:b] = sums[places[a:b] - first]
        sums = []
        for _, order, out in found:
            if order is not None:
                out[order] = out.copy()
            sums.append(out)
        h = (sums[1] - sums[0]) * self._weights(starts)
        return mix(h + (ends - starts).astype(np.uint64))

    def _weights(self, starts: np.ndarray) -> np.ndarray:
        return _DOWN[starts & (_PART - 1)] * self._down[starts >> _PART_BITS]

    def windows(self, size: int) -> np.ndarray:
        """Hash of every range of ``size`` bytes, by its start."""
        sums = np.concatenate([own[:_PART] for _, own in self._parts()])[:len(self._data) + 1]
        n = max(len(sums) - size, 0)
        return mix((sums[size:] - sums[:n]) * self._weights(np.arange(n)))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type)
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about ``most`` bytes (a longer text stands alone)."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        to = min(n, max(to, at + 1))
        yield at, to
        at = to


@dataclass
class Words:
    """Words of a slice of texts: ``first[i]`` to ``first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    prefix: PrefixHash

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = IS_WORD[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # a text's end also ends its last word
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens[:-1]), np.flatnonzero(closes)
    prefix = PrefixHash(data)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), prefix.of(starts, ends), prefix)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hashes[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_BASE)
        h += words.hashes[k:n + k]
    left = np.repeat(words.first[1:], words.per_text)[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(h[at]), at


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``bounds``."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
