"""Words of UTF-8 text as NumPy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are handled as 64-bit keys, so that corpora are compared, counted and
joined without moving the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer run needs them."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(CHUNK_BYTES + 1, 1 << (n - 1).bit_length())
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up, cls.down


def mix(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection for each seed)."""
    x = keys + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64), 7)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}


@dataclass
class Words:
    """Words of a batch of texts: text i holds words bounds[i] up to bounds[i + 1]."""

    data: np.ndarray
    """All bytes of the batch."""
    offsets: np.ndarray
    """Byte offset of each text, and the end of the last."""
    bounds: np.ndarray
    start: np.ndarray
    """Byte offset of each word."""
    end: np.ndarray
    key: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.start))

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def take(self, index: np.ndarray) -> list[bytes]:
        """The words at these indexes."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.start[index].tolist(), self.end[index].tolist(), strict=True)]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array | pa.ChunkedArray, size: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``size`` bytes and up to 65,536 texts, each with the index of its first text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        stop = min(stop, at + (1 << 16))
        yield at, texts.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, space: np.ndarray = SPACE) -> Words:
    """Words of each text. With ``lower``, A-Z count as a-z in keys."""
    data, offsets = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    word = ~space[data]
    after_gap = np.empty(len(data), bool)
    after_gap[:1] = True
    np.logical_not(word[:-1], out=after_gap[1:])
    start = np.flatnonzero(word & (after_gap | first[:-1]))
    before_gap = np.empty(len(data), bool)
    before_gap[-1:] = True
    np.logical_not(word[1:], out=before_gap[:-1])
    end = np.flatnonzero(word & (before_gap | first[1:])) + 1
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, _keys(data, start, end, _VALUES[lower]))


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    keys = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        origin = start[at]
        stop = max(at + 1, int(np.searchsorted(end, origin + CHUNK_BYTES, "right")))
        up, down = _Powers.upto(int(end[stop - 1] - origin) + 1)
        part = values[data[origin : end[stop - 1]]]
        part *= up[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = start[at:stop] - origin, end[at:stop] - origin
        keys[at:stop] = (sums[b] - sums[a]) * down[a]
        at = stop
    return mix(keys)


def run_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A key for each of these byte runs, which are in order and don't overlap."""
    return _keys(data, start, end, _VALUES[lower])


def run_keys(keys: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A key for every run of ``length`` neighbouring keys, in order; across texts too."""
    if len(keys) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(keys) - length + 1, np.uint64)
    spread = mix(keys, seed + 1)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += spread[i : i + len(out)]
    return mix(out, seed)
