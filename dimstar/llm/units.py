"""Text cut into units that a tokenizer encodes independently of each other.

Tokenizers split text before they merge symbols, so the ids of a text are those of its units, one
after another. Natural text repeats its words, so almost every unit has been encoded before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dimstar.llm.words import mix, run_hash, text_bytes

#: Kinds of bytes: white space and controls; first bytes of characters that may be white space beyond ASCII.
_CONTROL, _WIDE = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[:0x21] = _CONTROL
_KIND[[0xC2, 0xE1, 0xE2, 0xE3]] = _WIDE


@dataclass
class Units:
    """Units of a batch of texts: text i holds units bounds[i] up to bounds[i + 1]."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    """Equal for equal units, but units that begin a text differ from others."""

    def texts(self, index: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The units at these indexes, without the space before them, and whether each begins its text."""
        heads = np.zeros(len(self.start), bool)
        heads[self.bounds[:-1]] = True
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.start[index].tolist(), self.end[index].tolist(), strict=True)], heads[index]


def split_units(texts: pa.Array, after_too: bool) -> Units:
    """Split at single spaces after a character that is no white space.

    With ``after_too``, white space may not follow that space either. Where a character could be white
    space beyond ASCII, nothing is split, which only makes a unit longer.
    """
    data, offsets = text_bytes(texts)
    kind, spaces = _KIND[data], np.flatnonzero(data == 0x20)
    heads = offsets[:-1]
    spaces = spaces[offsets[np.searchsorted(offsets, spaces, "right") - 1] < spaces]
    back = lambda n: kind[np.maximum(spaces - n, 0)]
    good = (back(1) & _CONTROL == 0) & (back(2) & _WIDE == 0) & ((back(3) & _WIDE == 0) | (data[np.maximum(spaces - 1, 0)] < 0x80))
    if after_too:
        good &= (kind[np.minimum(spaces + 1, len(data) - 1)] == 0) & (offsets[np.searchsorted(offsets, spaces, "right")] > spaces + 1)
    cuts = spaces[good]
    place = np.searchsorted(cuts, heads)
    start = np.insert(cuts + 1, place, heads)
    end = np.append(np.insert(cuts, place, heads)[1:], offsets[-1])
    bounds = np.append(place, len(cuts)) + np.arange(len(offsets))
    key = run_hash(data, start, end)
    key[bounds[:-1]] = mix(key[bounds[:-1]])
    return Units(data, bounds, start, end, key)


Encode = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]
"""From units, and whether each begins its text, to their numbers as one array and each unit's bounds in it."""


class UnitMemory:
    """Numbers of units already encoded, for as long as a Python worker lives.

    A table with one place per key hash finds most units at once; the others are encoded, once per call.
    """

    PLACES_BITS = 21
    MOST_NUMBERS = 8_000_000

    def __init__(self, encode: Encode) -> None:
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.PLACES_BITS, np.uint64)
        self.entries = np.zeros(1 << self.PLACES_BITS, np.int32)
        self.numbers, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, units: Units) -> np.ndarray:
        """Entry of each unit: its numbers are numbers[bounds[entry]:bounds[entry + 1]]."""
        if len(self.numbers) > self.MOST_NUMBERS:
            self._clear()
        places = (units.key >> np.uint64(64 - self.PLACES_BITS)).astype(np.int64)
        entries = self.entries[places]
        missing = np.flatnonzero(self.keys[places] != units.key)
        if len(missing):
            keys, first, inverse = np.unique(units.key[missing], return_index=True, return_inverse=True)
            numbers, bounds = self.encode(*units.texts(missing[first]))
            new = len(self.bounds) - 1 + np.arange(len(keys), dtype=np.int32)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            self.numbers = np.concatenate([self.numbers, numbers])
            entries[missing] = new[inverse]
            at = places[missing[first]]
            self.keys[at], self.entries[at] = keys, new
        return entries


def gather(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs of ``values`` between neighbouring bounds that ``index`` names, one after another."""
    low = bounds[index]
    length = bounds[index + 1] - low
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(low - ends + length, length)]
