"""Near-duplicate documents by an exact Jaccard join in metric space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.components import connected_components
from dimstar.llm.packed import Arrays, bucket_count, bucket_of, packed_exchange, unpack
from dimstar.llm.sketches import frequent_keys, maybe_frequent, sketch_levels
from dimstar.llm.storage import stored
from dimstar.llm.words import mix, run_keys, slices, split_words

SHINGLE_WORDS = 5
COMMON = 5
"""Shingles that may occur this often come last among a document's pivots."""
SKETCH, BRIEF = 4096, 1024
"""Parts into which shingles fall by key. One bit for each part tells whether a set has an odd number there."""
SLICE_BYTES = 1 << 20
"""Text whose shingles are held at once."""
COMPARED = 1 << 18
"""Pairs whose brief sketches are compared together."""
MORE_PIVOTS = 63
"""Pivots of the second round in a region; each later round takes eight times as many."""


#: Bits of a shingle's key. The other 16 hold its text's number while a slice of texts is sorted.
_KEY_BITS = np.uint64(48)


class _Sets:
    """Distinct shingles of each text, sorted by key. A text of fewer words has one shingle, all of it."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, lower=True)
        counts = words.counts
        runs = run_keys(words.key, SHINGLE_WORDS)
        full = words.left()[: len(runs)] >= SHINGLE_WORDS
        text, key = words.text_of()[: len(runs)][full], runs[full]
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        whole = [run_keys(words.key[words.bounds[i] : words.bounds[i + 1]], int(counts[i]), seed=9)[0] for i in short.tolist()]
        text, key = np.append(text, short), np.append(key, np.array(whole, np.uint64))
        both = np.sort((text.astype(np.uint64) << _KEY_BITS) + (key >> np.uint64(16)))
        both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
        self.text, self.key = (both >> _KEY_BITS).astype(np.int64), both << np.uint64(16)
        self.bounds = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.size = np.diff(self.bounds)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.key, 21), dtype=np.uint64)])
        #: Equal for equal sets: stands for all texts that have the set.
        self.node = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.size.astype(np.uint64), 22)


def _sketches(sets: _Sets) -> np.ndarray:
    """A row of bits for each text, in bytes."""
    cell = sets.text * SKETCH + (sets.key >> np.uint64(16) & np.uint64(SKETCH - 1)).astype(np.int64)
    bits = np.zeros(len(sets.size) * SKETCH // 8, np.uint8)
    np.bitwise_xor.at(bits, cell >> 3, np.left_shift(1, cell & 7).astype(np.uint8))
    return bits.reshape(-1, SKETCH // 8)


def _near(left: np.ndarray, right: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Whether sets with these sketches, and so many shingles together, can have a similarity of 0.8.

    Each bit that differs stands for a shingle, or more, that only one of the sets has; at most a ninth may be such.
    """
    return 9 * np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64) <= shingles


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"], SLICE_BYTES):
            sets = _Sets(texts)
            sketches = _sketches(sets)
            brief = np.bitwise_xor.reduce(sketches.reshape(len(texts), -1, BRIEF // 8), axis=1)
            fixed = lambda rows: pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows[0].nbytes), len(texts), [None, pa.py_buffer(rows)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(texts)), pa.array(sets.size), pa.array(sets.node.view(np.int64)), fixed(sketches), fixed(brief)],
                names=["doc_id", "n_shingles", "node", "sketch", "brief"],
            )


def _regions(documents: DataFrame, sketch_bits: int) -> DataFrame:
    """(region, node, size) for regions that hold several different sets, stored."""
    shingles = lambda batch: (_Sets(texts).key for _, texts in slices(batch["text"], SLICE_BYTES))
    levels = documents.sparkSession.sparkContext.broadcast(sketch_levels(documents.select("text"), shingles, (2, COMMON), sketch_bits))
    buckets = bucket_count(documents.sparkSession)

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Arrays]]:
        twice, common = levels.value
        found = []
        for _, texts in slices(batch["text"], SLICE_BYTES):
            sets = _Sets(texts)
            # In front of the key, a bit puts common shingles last in their text; behind it, one marks repeated ones.
            late, again = (maybe_frequent(level, sets.key).astype(np.uint64) for level in (common, twice))
            order = late << np.uint64(47) | sets.key >> np.uint64(18) << np.uint64(1) | again
            both = np.sort((sets.text.astype(np.uint64) << _KEY_BITS) + order)
            window = (sets.size - -(-4 * sets.size // 5))[sets.text]
            near = (np.arange(len(both)) - sets.bounds[sets.text] <= window) & (both & np.uint64(1) == 1)
            key, text = mix(both[near] & np.uint64((1 << 48) - 1)), sets.text[near]
            found.append((key, sets.node[text], sets.size[text]))
        if found:
            region, node, size = _distinct(*map(np.concatenate, zip(*found, strict=True)))
            yield bucket_of(region, buckets), {"region": region, "node": node, "size": size}

    def receive(arrays: Arrays) -> pa.Table:
        region, node, size = _distinct(arrays["region"], arrays["node"], arrays["size"])
        shared = np.zeros(len(region), bool)
        same = region[1:] == region[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        return pa.table({"region": region[shared].view(np.int64), "node": node[shared].view(np.int64), "size": size[shared].astype(np.int64)})

    types = {"region": np.uint64, "node": np.uint64, "size": np.uint32}
    regions = stored(packed_exchange(documents.select("text"), send, types, receive, "region long, node long, size long"))
    levels.destroy()
    return regions


def _distinct(region: np.ndarray, node: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((node, region))
    region, node, size = region[order], node[order], size[order]
    new = np.append(True, (region[1:] != region[:-1]) | (node[1:] != node[:-1]))[: len(region)]
    return region[new], node[new], size[new]


def _pairs(regions: DataFrame, first: int, count: int) -> DataFrame:
    """Pairs of nodes in one region with different labels, of which one is a pivot, and whose brief sketches are close,
    with the number of their shingles.

    A region's nodes have a fixed order; pivots are the ones from ``first`` on, and each meets those after it.
    """
    buckets = bucket_count(regions.sparkSession)

    def meet(table: pa.Table) -> pa.Table:
        region, node, size, label = (table[name].to_numpy() for name in ("region", "node", "size", "label"))
        order = np.lexsort((node, region))
        region, node, size, label = region[order], node[order], size[order], label[order]
        brief = unpack(table["brief"], np.uint64).reshape(-1, BRIEF // 64)[order]
        opens = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        sizes = np.diff(np.append(opens, len(region)))
        start, place = np.repeat(opens, sizes), np.arange(len(region)) - np.repeat(opens, sizes)
        found = [np.zeros((0, 3), np.int64)]
        other = np.arange(len(region))
        for pivot in range(first, first + count):
            other = other[place[other] > pivot]
            if not len(other):
                break
            own = start[other] + pivot
            small, large = np.minimum(size[own], size[other]), np.maximum(size[own], size[other])
            met = np.flatnonzero((label[own] != label[other]) & (5 * small >= 4 * large))
            for part in np.split(met, range(COMPARED, len(met), COMPARED)):
                left, right = own[part], other[part]
                close = _near(brief[left], brief[right], size[left] + size[right])
                found.append(np.stack([node[left], node[right], size[left] + size[right]], axis=1)[close])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "shingles": pairs[:, 2]})

    dealt = regions.withColumn("bucket", F.pmod(F.xxhash64("region"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInArrow(meet, "a long, b long, shingles long").distinct()


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches don't differ by more than sets with a similarity of 0.8 can."""
    for batch in batches:
        left, right = (unpack(batch[name], np.uint64).reshape(-1, SKETCH // 64) for name in ("left", "right"))
        yield batch.select(["a", "b"]).filter(pa.array(_near(left, right, batch["shingles"].to_numpy())))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets have a similarity of 0.8 or more."""
    for batch in batches:
        keep = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
            both = len(left) + len(right) - len(np.union1d(left, right))
            keep.append(100 * both >= 80 * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs with ``value`` of both their nodes, as left and right."""
    one = pairs.join(table.select(F.col("node").alias("a"), F.col(value).alias("left")), "a")
    return one.join(table.select(F.col("node").alias("b"), F.col(value).alias("right")), "b").select(*pairs.columns, "left", "right")


def near_duplicate_groups(documents: DataFrame, sketch_bits: int = 28) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

    Jaccard distance is a metric. Pivots are single shingles: a set is nearest to those it holds, and the
    rarest one is its own region. Sets within distance 0.2 share at least four fifths of the larger one, so
    replicating a set to the pivots in its first fifth, rarest first, brings every such pair together in
    some region. Inside a region, sets themselves become pivots, one after another: what is linked to a
    pivot is one group and needs no more comparisons, the rest meets the next pivots, until only one group
    is left. Before two sets are compared exactly, sketches exclude most pairs: a bit for each of 4096 parts
    of all shingles tells whether a set has an odd number there, so that sets differ by at least as many
    shingles as their sketches by bits.

    Returns doc_id, n_shingles (size of the set) and component_id: the smallest doc_id that links lead to,
    directly or through others. A text without words has an empty set and links with nothing; with fewer than
    5 words its whole sequence is one shingle. Rows that repeat a doc_id each get a row. Rows with a null
    doc_id link with nothing and have a null component_id. Other columns are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = stored(documents.mapInArrow(_described, "doc_id long, n_shingles long, node long, sketch binary, brief binary"))
    documents = documents.where("doc_id is not null")
    regions = _regions(documents, sketch_bits)
    empty = documents.sparkSession.createDataFrame([], "a long, b long")
    nodes = described.select("node", "sketch", "brief").dropDuplicates(["node"])

    links, labels = empty, empty.toDF("node", "label")
    first, count = 0, 1
    while True:
        known = regions.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        if first:
            # A region of one group, or without nodes left to be pivots, stays closed: later rounds leave it out.
            mixed = known.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
            open_regions = mixed.where((F.col("low") != F.col("high")) & (F.col("n") > first + 1)).select("region")
            known = stored(known.join(open_regions, "region", "left_semi"))
            if known.isEmpty():
                break
            regions = known.drop("label")
            nodes = stored(nodes.join(regions.select("node").distinct(), "node", "left_semi"))
        pairs = _pairs(known.join(nodes.select("node", "brief"), "node"), first, count)
        close = stored(_beside(pairs, nodes, "sketch").mapInArrow(_may_link, "a long, b long"))
        found = stored(_beside(close, _sets_of(documents, close), "shingles").mapInArrow(_linked, "a long, b long")) if not close.isEmpty() else close
        if not found.isEmpty():
            links = links.unionAll(found)
            labels = connected_components(links)
        first, count = first + count, 8 * count if first else MORE_PIVOTS
    grouped = described.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    found = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("smallest"))
    return grouped.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce(found, "doc_id").alias("component_id"))


def _sets_of(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, shingles) of the nodes in these pairs, shingles as packed keys."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = frequent_keys(nodes, lambda batch: iter([mix(batch["node"].to_numpy().view(np.uint64))]), least=1, bits=26)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for _, texts in slices(batch["text"], SLICE_BYTES):
                sets = _Sets(texts)
                for i in np.flatnonzero(maybe_frequent(wanted.value, mix(sets.node))).tolist():
                    found.setdefault(int(sets.node[i].view(np.int64)), sets.key[sets.bounds[i] : sets.bounds[i + 1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], names=["node", "shingles"])

    found = stored(documents.select("text").mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"]))
    wanted.destroy()
    return found


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
