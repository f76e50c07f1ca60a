"""Moving many small numbers between tasks as a few rows of packed arrays.

A corpus has one window, shingle or n-gram per word. As one row each they cost far more to
shuffle than to compute, so a task sends one row per bucket, whose binary columns hold arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Arrays = dict[str, np.ndarray]


def bucket_count(spark: SparkSession) -> int:
    """Buckets for a packed exchange: they grow with the session's shuffle partitions."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit key, from its low bits."""
    return ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def pack(bucket: np.ndarray, arrays: Arrays) -> pa.RecordBatch:
    """One row per bucket that occurs, holding its elements of every array."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    bounds = np.append(first, len(bucket))
    columns = [pa.array(bucket[first], pa.int32())]
    for values in arrays.values():
        data = np.ascontiguousarray(values[order])
        offsets = (bounds * data.itemsize).astype(np.int32)
        columns.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays(columns, names=["bucket", *arrays])


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All elements of a packed column, row after row."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = []
    for chunk in chunks:
        if len(chunk):
            wide = chunk.cast(pa.large_binary())
            _, offsets, data = wide.buffers()
            ends = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
            if ends[-1] > ends[0]:
                parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(dtype))
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def packed_exchange(
    frame: DataFrame,
    send: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, Arrays]]],
    types: dict[str, type],
    receive: Callable[[Arrays], pa.Table],
    schema: str,
) -> DataFrame:
    """Send arrays from every batch of ``frame`` to buckets and handle each bucket whole.

    ``send`` yields a bucket number per element and the arrays named in ``types``; ``receive``
    gets all elements of one bucket. Buckets take keys by hash, so the elements of one key must be
    few per batch: ``send`` combines what a batch holds more than once.
    """

    def sender(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, arrays in send(batch):
                if len(bucket):
                    yield pack(bucket, {name: arrays[name].astype(kind, copy=False) for name, kind in types.items()})

    def receiver(table: pa.Table) -> pa.Table:
        return receive({name: unpack(table[name], kind) for name, kind in types.items()})

    sent = frame.mapInArrow(sender, "bucket int, " + ", ".join(f"{name} binary" for name in types))
    return sent.groupBy("bucket").applyInArrow(receiver, schema)
