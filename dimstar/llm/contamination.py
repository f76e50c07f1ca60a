"""Benchmark decontamination: passages of test items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.storage import numbered
from dimstar.llm.words import SPACE, Words, mix, run_keys, slices, split_words

SEEDS = ("11010111", "11110000101", "1101111", "1100010111", "1011001101")
"""Word positions that a seed compares (1) and ignores (0).

Together they hit every overlap of 13 words with up to 2 substitutions, and of 20 words with up to 4.
"""
SHORT_WORDS = 12
"""Items of fewer words are found by runs of their words instead: seeds don't fit, or miss some substitutions."""
MIN_WORDS = 13
MIN_SIMILARITY = 0.8
SLAB_WORDS = 2_000_000
"""Words of test items that are held in memory at once; more are matched in several passes."""

#: Words are letters, digits and characters beyond ASCII; case is ignored.
_GAP = SPACE | (np.arange(256) < 0x80) & ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])


def _seed_hits(words: Words, seed: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the seed fits into a text, and its hash there."""
    size = len(words.key) - len(seed) + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for offset in (i for i, used in enumerate(seed) if used == "1"):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words.key[offset : offset + size]
    at = np.flatnonzero(words.left()[:size] >= len(seed))
    return at, mix(total[at], number)


class _Items:
    """Test items, indexed by the hashes of their seeds."""

    def __init__(self, ids: np.ndarray, texts: pa.Array) -> None:
        self.ids, self.words = ids, split_words(texts, lower=True, space=_GAP)
        found = [_seed_hits(self.words, seed, i) for i, seed in enumerate(SEEDS)]
        place, key = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(key, kind="stable")
        self.place, self.key = place[order], key[order]
        self.item = self.words.text_of()
        self.bits = np.uint64(64 - max(16, (8 * len(key)).bit_length()))
        self.filter = np.zeros(1 << (64 - int(self.bits)), bool)
        self.filter[self.key >> self.bits] = True

    def alignments(self, words: Words) -> np.ndarray:
        """Distinct (text, item, shift) at which some seed of an item and of a text agree.

        A shift is the place of a text's word less that of the item's word it is laid on.
        """
        rows, text_of = [np.zeros((0, 3), np.int64)], words.text_of()
        for i, seed in enumerate(SEEDS):
            at, key = _seed_hits(words, seed, i)
            near = self.filter[key >> self.bits]
            at, key = at[near], key[near]
            low, high = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
            n = high - low
            entry = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            place, at = self.place[entry], np.repeat(at, n)
            rows.append(np.unique(np.stack([text_of[at], self.item[place], at - place], axis=1), axis=0))
        return np.unique(np.concatenate(rows), axis=0)

    def overlap(self, words: Words, text: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """Longest stretch on this alignment with enough equal words: start in text, length, equal words."""
        low, high = self.words.bounds[item], self.words.bounds[item + 1]
        needed = min(MIN_WORDS, high - low)
        low, high = max(low, words.bounds[text] - shift), min(high, words.bounds[text + 1] - shift)
        equal = self.words.key[low:high] == words.key[low + shift : high + shift]
        sums = np.concatenate([[0], np.cumsum(equal)])
        gain = sums - MIN_SIMILARITY * np.arange(len(sums))
        # For each end the earliest start with no larger gain: running minima fall, so they can be searched.
        lowest = np.minimum.accumulate(gain)
        start = len(lowest) - np.searchsorted(lowest[::-1], gain + 1e-9, "right")
        start = np.minimum(start, np.arange(len(sums)))
        end = int(np.argmax(np.arange(len(sums)) - start))
        start = int(start[end])
        if end - start < needed:
            return None
        return int(low + shift + start - words.bounds[text]), end - start, int(sums[end] - sums[start])


class _ShortItems:
    """Test items of fewer than SHORT_WORDS words, indexed by runs of neighbouring words.

    An item of n words may differ from a text in n // 5 of them. Cut into one run more than that, it has a
    run without a difference wherever it stands.
    """

    def __init__(self, words: Words) -> None:
        self.words = words
        found: dict[int, list[np.ndarray]] = {}
        for n in range(1, SHORT_WORDS):
            items, runs = np.flatnonzero(words.counts == n), n // 5 + 1
            for start, end in pairwise(i * n // runs for i in range(runs + 1)):
                if len(items):
                    found.setdefault(end - start, []).append(np.stack([items, np.full(len(items), start)], axis=1))
        self.runs = {}
        for length, parts in found.items():
            item, start = np.concatenate(parts).T
            key = run_keys(words.key, length)[words.bounds[item] + start]
            order = np.argsort(key, kind="stable")
            self.runs[length] = key[order], item[order], start[order]

    def overlaps(self, words: Words) -> dict[tuple[int, int], tuple[int, int, int]]:
        """The best place of each (text, item): start in text, length, equal words."""
        rows, text_of = [np.zeros((0, 2), np.int64)], words.text_of()
        for length, (known, item, start) in self.runs.items():
            key = run_keys(words.key, length)
            low, high = np.searchsorted(known, key, "left"), np.searchsorted(known, key, "right")
            at = np.flatnonzero(high > low)
            n = (high - low)[at]
            entry = np.arange(n.sum()) + np.repeat(low[at] - np.cumsum(n) + n, n)
            begin, text, found = np.repeat(at, n) - start[entry], np.repeat(text_of[at], n), item[entry]
            # A run may reach into the next text; then the whole item does too.
            inside = (begin >= words.bounds[text]) & (begin + self.words.counts[found] <= words.bounds[text + 1])
            rows.append(np.stack([begin, found], axis=1)[inside])
        begin, item = np.unique(np.concatenate(rows), axis=0).T
        size, equal = self.words.counts[item], np.zeros(len(item), np.int64)
        for i in range(SHORT_WORDS - 1):
            left = np.flatnonzero(size > i)
            equal[left] += words.key[begin[left] + i] == self.words.key[self.words.bounds[item[left]] + i]
        good = equal >= MIN_SIMILARITY * size - 1e-9
        begin, item, size, equal = begin[good], item[good], size[good], equal[good]
        text = text_of[begin]
        order = np.lexsort((-begin, equal))  # The best place of a pair comes last and stays.
        values = np.stack([begin - words.bounds[text], size, equal], axis=1)[order]
        return dict(zip(zip(text[order].tolist(), item[order].tolist()), map(tuple, values.tolist())))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents (doc_id, text) with test items (item_id, text).

    An overlap lays an item's words on a document's without gaps and has at least 13 words (or the whole
    item, if that is shorter) of which 80 % are equal; case and punctuation don't count. Spaced seeds,
    which skip some positions, find the places to verify in spite of substituted words; items of fewer than
    12 words are found by an unchanged run of theirs.

    Returns doc_id, item_id, first_word and n_words (in the document, of the longest overlap of the pair)
    and n_equal. Null and empty texts overlap with nothing; rows that repeat an id are compared each, and
    the longest overlap is returned.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    n_words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    slabs = int(n_words // SLAB_WORDS) + 1
    context = documents.sparkSession.sparkContext

    def against(slab: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slabs)) == slab).toArrow()
        shared = context.broadcast((table["item_id"].to_numpy(), table["text"].combine_chunks()))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Items(*shared.value)
            short = _ShortItems(index.words)
            for batch in batches:
                for at, texts in slices(batch["text"]):
                    words, best = split_words(texts, lower=True, space=_GAP), {}
                    for text, item, shift in index.alignments(words).tolist():
                        found = index.overlap(words, text, item, shift)
                        if found and found[1] > best.get((text, item), (0, 0))[1]:
                            best[text, item] = found
                    best |= short.overlaps(words)
                    if best:
                        pairs, values = np.array(list(best)), np.array(list(best.values()))
                        ids = batch["doc_id"].take(pa.array(at + pairs[:, 0]))
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array(index.ids[pairs[:, 1]]), *(pa.array(values[:, i]) for i in range(3))],
                            names=["doc_id", "item_id", "first_word", "n_words", "n_equal"],
                        )

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            match, "doc_id long, item_id long, first_word long, n_words long, n_equal long"
        )

    found = reduce(DataFrame.unionAll, map(against, range(slabs)))
    longest = F.max(F.struct("n_words", "n_equal", (-F.col("first_word")).alias("before"))).alias("longest")
    return found.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("longest.before")).alias("first_word"), "longest.n_words", "longest.n_equal"
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no test item. Each row is judged by its own text, whatever its doc_id."""
    rows = numbered(documents)
    found = find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_row"))
    return rows.join(found.distinct(), "_row", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the items and places."""
    return find_contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
