"""Substring deduplication: passages that already stand earlier in the corpus are cut out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.llm.packed import Arrays, bucket_of, packed_exchange, unpack
from dimstar.llm.sketches import frequent_keys, maybe_frequent
from dimstar.llm.words import Words, mix, run_keys, slices, split_words

ANCHOR_WORDS = 8
WINDOW_BUCKET_BYTES = 8 << 20
"""Text whose windows are compared in one group, about."""
SPAN_BUCKET_BYTES = 32 << 20
"""Text whose repeated windows are merged in one group, about."""


class _Windows:
    """Windows of a slice of texts, in text order, each with its anchor.

    The anchor is the run of a few words inside the window that has the smallest key. Equal windows
    have equal anchors at equal offsets, and neighbouring windows mostly share one, so counting
    anchors overestimates the counts of windows at a fraction of their number.
    """

    def __init__(self, words: Words, size: int) -> None:
        inner = min(ANCHOR_WORDS, size)
        grams = run_keys(words.key, inner)
        least, span = grams, 1
        while span < size - inner + 1:
            step = min(span, size - inner + 1 - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        self.start = np.flatnonzero(words.left()[: len(least)] >= size)
        self.anchor = least[self.start]
        repeated = np.zeros(len(self.start), bool)
        repeated[1:] = (
            (self.anchor[1:] == self.anchor[:-1])
            & (self.start[1:] == self.start[:-1] + 1)
            & (grams[self.start[:-1]] != self.anchor[:-1])
        )
        self.first_of_anchor = ~repeated


def _spans(doc: np.ndarray, start: np.ndarray, size: int) -> dict[int, np.ndarray]:
    """Merged [from, to) word ranges that windows at ``start`` cover, flattened, by document."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + size)
    at = np.flatnonzero(opens)
    ends = start[np.append(at[1:], len(doc)) - 1] + size
    flat = np.stack([start[at], ends], axis=1).astype(np.int32)
    docs, first = np.unique(doc[at], return_index=True)
    return dict(zip(docs.tolist(), np.split(flat, first[1:]), strict=True))


def repeated_spans(documents: DataFrame, size: int = 20, sketch_bits: int = 28) -> DataFrame:
    """Word ranges of (doc_id, text) that windows starting earlier in the corpus repeat.

    Returns doc_id and ``spans``, packed int32 pairs [from, to) of word numbers, merged and in order;
    documents without such ranges have no row.
    """
    anchors_twice = frequent_keys(documents.select("text"), lambda batch: _anchors(batch, size), bits=sketch_bits)
    # Counts follow the size of the texts, not the cluster: few texts over many partitions would
    # otherwise leave almost every pair of a window bucket and a document bucket a row of its own.
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, span_buckets = 1 + text_bytes // WINDOW_BUCKET_BYTES, 1 + text_bytes // SPAN_BUCKET_BYTES

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Arrays]]:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        parts = []
        for at, texts in slices(batch["text"]):
            words = split_words(texts)
            windows = _Windows(words, size)
            start = windows.start[maybe_frequent(anchors_twice.value, windows.anchor)]
            text = np.searchsorted(words.bounds, start, "right") - 1
            key = run_keys(words.key, size)[start]
            other = run_keys(words.key, size, seed=1)[start] if len(start) else key
            parts.append((key, other, ids[at + text], start - words.bounds[text]))
        if not parts:
            return
        key, other, doc, start = map(np.concatenate, zip(*parts, strict=True))
        late, first = _later(key, other, doc, start)
        # Of each window the batch sends one start to be compared; those after it are repeats already.
        yield bucket_of(key[first], buckets), _sent(key[first], other[first], doc[first], start[first], False)
        yield bucket_of(mix(doc[late].astype(np.uint64)), buckets), _sent(key[late], other[late], doc[late], start[late], True)

    def repeats(arrays: Arrays) -> pa.Table:
        known = arrays["known"].astype(bool)
        judged = {name: values[~known] for name, values in arrays.items()}
        late, _ = _later(judged["key"], judged["other"], judged["doc"], judged["start"])
        doc = np.concatenate([arrays["doc"][known], judged["doc"][late]])
        start = np.concatenate([arrays["start"][known], judged["start"][late]])
        bucket = bucket_of(mix(doc.astype(np.uint64)), span_buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, doc, start = bucket[order], doc[order], start[order]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        cut = lambda values: pa.array([part.tobytes() for part in np.split(values, first[1:])][: len(first)], pa.binary())
        return pa.table({"bucket": pa.array(bucket[first], pa.int32()), "doc": cut(doc), "start": cut(start)})

    def spans(table: pa.Table) -> pa.Table:
        found = _spans(unpack(table["doc"], np.int64), unpack(table["start"], np.int32), size)
        return pa.table({"doc_id": pa.array(list(found), pa.int64()), "spans": pa.array([x.tobytes() for x in found.values()], pa.binary())})

    types = {"key": np.uint64, "other": np.uint32, "doc": np.int64, "start": np.int32, "known": np.uint8}
    found = packed_exchange(
        documents.where("doc_id is not null").select("doc_id", "text"), candidates, types, repeats, "bucket int, doc binary, start binary"
    )
    return found.groupBy("bucket").applyInArrow(spans, "doc_id long, spans binary")


def _anchors(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, texts in slices(batch["text"]):
        windows = _Windows(split_words(texts), size)
        yield windows.anchor[windows.first_of_anchor]


def _later(key: np.ndarray, other: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the windows that repeat an earlier one, and of the earliest of each kind."""
    order = np.lexsort((start, doc, other, key))
    key, other, doc, start = key[order], other[order], doc[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (other[1:] != other[:-1])
    kind = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    # Rows that repeat a doc_id with the same text hold one document: neither comes before the other.
    same = (doc == doc[first][kind]) & (start == start[first][kind])
    return order[~same], order[first]


def _sent(key: np.ndarray, other: np.ndarray, doc: np.ndarray, start: np.ndarray, known: bool) -> Arrays:
    return {"key": key, "other": other, "doc": doc, "start": start, "known": np.full(len(key), known)}


def remove_repeated_passages(documents: DataFrame, size: int = 20, sketch_bits: int = 28) -> DataFrame:
    """Cut every word out of ``text`` that lies in a window of ``size`` words which also starts earlier.

    Earlier means in a document with a smaller doc_id, or earlier in the same document; windows are
    judged on the texts as given. A first pass counts windows in a count-min sketch, a second pass
    compares exactly those that may be repeated. All columns are kept; ``n_words`` (before) and
    ``n_removed`` are added, replacing columns of these names. White space between kept words stays,
    and a text without repeats stays as it is.

    Null or empty texts and texts shorter than a window are never changed. Rows with a null doc_id pass
    unchanged and take no part. Rows that repeat a doc_id count as one document.
    """
    documents = documents.drop("n_words", "n_removed")
    cuts = repeated_spans(documents.select(F.col("doc_id").cast("long"), "text"), size, sketch_bits)
    rows = documents.select(F.col("doc_id").cast("long").alias("_id"), F.struct("*").alias("_row"))
    joined = rows.join(cuts.hint("shuffle_hash"), rows["_id"] == cuts["doc_id"], "left").select("_row.*", F.col("spans").alias("_spans"))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index("text")
            texts = batch.column(at)
            n_words, n_removed, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), []
            spans = batch["_spans"]
            for base, part in slices(texts):
                words = split_words(part)
                n_words[base : base + len(part)] = words.counts
                for i in np.flatnonzero(spans.slice(base, len(part)).is_valid().to_numpy(zero_copy_only=False)).tolist():
                    ranges = np.frombuffer(spans[base + i].as_py(), np.int32).reshape(-1, 2)
                    ranges = ranges[ranges[:, 1] <= words.counts[i]]
                    n_removed[base + i] = (ranges[:, 1] - ranges[:, 0]).sum()
                    kept.append((base + i, _without(words, i, ranges)))
            if kept:
                values = texts.to_pylist()
                for i, text in kept:
                    values[i] = text
                texts = pa.array(values, texts.type)
            columns = [texts if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words), pa.array(n_removed)], names=[*names, "n_words", "n_removed"])

    return joined.mapInArrow(cut, schema)


def _without(words: Words, text: int, ranges: np.ndarray) -> str:
    """The text without the words in these ranges and the white space after them."""
    first, last = words.bounds[text], words.bounds[text + 1]
    at, end, parts = words.offsets[text], words.offsets[text + 1], []
    for a, b in ranges.tolist():
        parts.append(words.data[at : words.start[first + a]].tobytes() if a else b"")
        at = words.start[first + b] if first + b < last else end
    parts.append(words.data[at:end].tobytes())
    return b"".join(parts).decode()


def kept_text_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of what is left of each document after repeated passages of 20 words are cut out."""
    kept = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
