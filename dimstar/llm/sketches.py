"""Count-min sketches of 64-bit keys, built per partition and merged."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 22
MERGE_FAN_IN = 256
MOST_HELD = 1 << 22
"""Cells that a task holds at once, about."""
_SCHEMA = "bucket int, cells binary"


def _capped(cells: np.ndarray, most: int) -> np.ndarray:
    """Sorted cells, each at most ``most`` times."""
    cells = np.sort(cells)
    return cells[np.append(np.ones(min(most, len(cells)), bool), cells[most:] != cells[:-most])]


def _encode(cells: np.ndarray) -> bytes:
    """Sorted cells of one range: how many lie in each block of 65,536, then their places in it."""
    return np.bincount(cells >> 16, minlength=1 << RANGE_BITS - 16).astype(np.uint32).tobytes() + cells.astype(np.uint16).tobytes()


def _decode(data: bytes) -> np.ndarray:
    per_block = np.frombuffer(data, np.uint32, 1 << RANGE_BITS - 16)
    return np.repeat(np.arange(len(per_block), dtype=np.uint32) << 16, per_block) + np.frombuffer(data, np.uint16, offset=per_block.nbytes)


def frequent_keys(
    frame: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int = 2, bits: int = 28
) -> Broadcast:
    """Bitmap of the sketch cells whose keys occur ``least`` times or more, for ``maybe_frequent``."""
    return frame.sparkSession.sparkContext.broadcast(sketch_levels(frame, keys_of, (least,), bits)[0])


def sketch_levels(
    frame: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], levels: tuple[int, ...], bits: int = 28
) -> np.ndarray:
    """A bitmap for each of these rising counts, of the sketch cells whose keys reach it.

    A key shares its cell with others, so its count is never underestimated: no frequent key is
    missed, and a few rare ones pass. The sketch has 2**bits cells, whatever the corpus: the bitmap
    that is broadcast takes 2**bits / 8 bytes (32 MB by default). A corpus with many more keys than
    cells lets more rare keys pass, which costs time in the exact step after it but changes no result.
    """
    least, inner = levels[-1], min(RANGE_BITS, bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                parts.append((keys >> np.uint64(64 - bits)).astype(np.uint32))
                held += len(keys)
            if held > MOST_HELD:
                yield from sketch(parts)
                parts, held = [], 0
        yield from sketch(parts)

    def sketch(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells = _capped(np.concatenate([np.zeros(0, np.uint32), *parts]), least)
        if len(cells):
            ranges = cells >> inner
            first = np.flatnonzero(np.diff(ranges.astype(np.int64), prepend=-1))
            parts = np.split(cells & np.uint32((1 << inner) - 1), first[1:])[: len(first)]
            yield pa.RecordBatch.from_arrays([pa.array(ranges[first], pa.int32()), pa.array(map(_encode, parts), pa.binary())], names=["bucket", "cells"])

    def counts(table: pa.Table) -> np.ndarray:
        total = np.zeros(1 << inner, np.uint16)
        parts, held = [], 0
        for i, one in enumerate(table["cells"], 1):
            parts.append(_decode(one.as_py()))
            held += len(parts[-1])
            if held > MOST_HELD or i == len(table):
                np.minimum(total + np.bincount(np.concatenate(parts), minlength=1 << inner), least, out=total, casting="unsafe")
                parts, held = [], 0
        return total

    def merge(table: pa.Table) -> pa.Table:
        total = counts(table)
        cells = np.repeat(np.arange(len(total), dtype=np.uint32), total)
        return pa.table({"bucket": table["bucket"][:1], "cells": pa.array([_encode(cells)], pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        total = counts(table)
        bitmap = np.packbits(np.stack([total >= level for level in levels]), axis=1, bitorder="little")
        return pa.table({"bucket": table["bucket"][:1], "cells": pa.array([zlib.compress(bitmap.tobytes(), 1)], pa.binary())})

    sketches = frame.mapInArrow(build, _SCHEMA).withColumn("part", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
    merged = sketches.groupBy("bucket", "part").applyInArrow(merge, _SCHEMA)
    bitmaps = np.zeros((len(levels), 1 << bits >> 3), np.uint8)
    step = 1 << inner >> 3
    # One range after another, so that the driver holds the bitmaps once and not their rows as well.
    for row in merged.groupBy("bucket").applyInArrow(finish, _SCHEMA).toLocalIterator():
        bitmaps[:, row.bucket * step : (row.bucket + 1) * step] = np.frombuffer(zlib.decompress(row.cells), np.uint8).reshape(len(levels), -1)
    return bitmaps


def maybe_frequent(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be frequent; false only where it is not."""
    cells = keys >> np.uint64(64 - (len(bitmap).bit_length() + 2))
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
