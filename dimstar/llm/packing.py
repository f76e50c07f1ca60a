"""Packing documents into token sequences of fixed length."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.byte_bpe import ByteBPE
from dimstar.llm.units import UnitMemory, gather, split_units
from dimstar.llm.words import slices

SLICE_BYTES = 8 << 20
SENTENCE_PENALTY = 2
"""Cost of a cut after a sentence inside a document, in tokens of padding."""
TRUNCATION_PENALTY = 24
"""Cost of a cut inside a sentence."""
GRID = 32
"""Tokens between the places where a sentence may be cut."""
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(1)
def _memory(tokenizer: bytes) -> UnitMemory:
    """One memory per Python worker, so that later tasks know the words of earlier ones."""
    return UnitMemory(ByteBPE(tokenizer).encode_units)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Cuts, out of sorted ``places``, with the least padding plus penalties.

    Windows run from cut to cut, from 0 to the last place, each at most ``size`` long and padded to it.
    The cheapest way to cut at a place extends the best earlier cut within ``size``; padding is linear
    in that cut's place, so a queue of candidates with rising costs has the best one in front.
    ``places`` may not be further apart than ``size``.
    """
    queue: deque[tuple[float, int, int]] = deque([(0, 0, -1)])
    came_from: list[int] = []
    for at, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist(), strict=True)):
        while queue[0][1] < place - size:
            queue.popleft()
        best, _, previous = queue[0]
        came_from.append(previous)
        # Cost of the windows up to here, plus this place: what later windows compare.
        value = best + size + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, at))
    cuts, at = [], len(came_from) - 1
    while at >= 0:
        cuts.append(int(places[at]))
        at = came_from[at]
    return cuts[::-1]


def _short_tail(start: int, end: int, size: int) -> list[int]:
    """Cuts of the last window: lengths that are powers of two need no padding."""
    length = end - start
    if size - length <= TRUNCATION_PENALTY * (length.bit_count() - 1):
        return [end]
    cuts = []
    for bit in reversed(range(length.bit_length())):
        if length >> bit & 1:
            start += 1 << bit
            cuts.append(start)
    return cuts


def _pack(texts: pa.Array, memory: UnitMemory, end_id: int, size: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Token ids of a run of documents, and the pieces into which sequences cut them."""
    units = split_units(texts, after_too=True)
    entries = memory.find(units)
    unit_ends = np.cumsum(memory.bounds[entries + 1] - memory.bounds[entries])
    doc_lengths = np.diff(np.concatenate([[0], unit_ends])[units.bounds]) + 1
    doc_ends = np.cumsum(doc_lengths)
    tokens = np.full(doc_ends[-1], end_id, np.uint32)
    inside = np.ones(len(tokens), bool)
    inside[doc_ends - 1] = False
    tokens[inside] = gather(memory.numbers, memory.bounds, entries)

    sentence = _SENTENCE_END[units.data[np.maximum(units.end - 1, 0)]] & (units.end > units.start) if len(units.data) else np.zeros(len(units.end), bool)
    sentence_ends = (unit_ends + np.repeat(np.arange(len(doc_ends)), np.diff(units.bounds)))[sentence]
    places = np.concatenate([doc_ends, sentence_ends, np.arange(GRID, len(tokens), GRID)])
    penalties = np.repeat([0, SENTENCE_PENALTY, TRUNCATION_PENALTY], [len(doc_ends), len(sentence_ends), len(places) - len(doc_ends) - len(sentence_ends)])
    order = np.lexsort((penalties, places))
    places, penalties = places[order], penalties[order]
    single = np.append(True, places[1:] != places[:-1]) & (places > 0)
    cuts = choose_cuts(places[single], penalties[single], size)
    cuts[-1:] = _short_tail(cuts[-2] if len(cuts) > 1 else 0, cuts[-1], size)

    cuts = np.array(cuts)
    ends = np.unique(np.concatenate([cuts, doc_ends]))
    starts = np.append(0, ends[:-1])
    doc = np.searchsorted(doc_ends, starts, "right")
    sequence = np.searchsorted(cuts, starts, "right")
    return tokens, {
        "doc": doc, "from": starts, "to": ends, "start": starts - (doc_ends - doc_lengths)[doc], "length": ends - starts,
        "doc_tokens": doc_lengths[doc], "sequence": sequence, "offset": starts - np.append(0, cuts)[sequence],
    }


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack every document's tokens, in table order, into sequences of at most ``size`` tokens.

    ``tokenizer`` is a file of the tokenizers library with a byte-level pre-tokenizer; ``end_id`` follows
    each document. Cuts are chosen by dynamic programming: at document ends for free, after sentences or
    inside them at a penalty, so that padding plus penalties is least. Each task packs the documents of its
    partition, so nothing is shuffled; the rest of a run of documents goes into sequences whose lengths are
    powers of two, which need no padding.

    Returns one row per piece: doc_id, start (in its document), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (in its sequence). A null or empty text is one end token.
    Repeated rows are packed each; other columns are left out.
    """
    with open(tokenizer, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(model.value)
        following = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, texts in slices(batch["text"], SLICE_BYTES):
                tokens, pieces = _pack(texts, memory, end_id, size)
                bounds = np.append(pieces["from"], pieces["to"][-1:]) * 4
                ids = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(tokens.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(at + pieces["doc"])), pa.array(pieces["start"]), pa.array(pieces["length"]), ids.cast(pa.binary()),
                        pa.array(pieces["doc_tokens"]), pa.array(following + pieces["sequence"]), pa.array(pieces["offset"]),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
                following += int(pieces["sequence"][-1]) + 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA)


def packed_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level BPE tokens, with a checksum per piece."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
