"""Spelling variants: words that differ from a much commoner word by one character."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm.storage import stored
from dimstar.llm.words import mix

LETTERS = "a-zÀ-ÿ"
HELD_BYTES = 16 << 20
"""Words that a task holds while it counts, about."""
LONGEST = 64
"""Words of this many characters and more share a length class."""
BLOCKS = 1 << 12
"""64-bit blocks in one Bloom filter."""
WORDS_PER_FILTER = BLOCKS * 4
"""16 bits a word: about one absent word in 200 passes."""
FILTERS_SENT = 1 << 11
"""Filters broadcast at once, at most: 64 MB, enough for 33 million words."""
WORDS_PER_TASK = 100_000
PROBED = 1 << 14
"""Characters whose edits are probed together."""
EDITS = "key long, other long, at int, code int"

_BASE = 0x9E3779B97F4A7C15
_STEP_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_ALPHABET = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint32)


def count_words(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """(word, n) of the letter runs of every ``text``, A-Z in lower case, with ``least_length`` characters or more."""
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = Counter(), 0
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                # Only A-Z have a lower case in bytes.
                before = len(seen)
                runs = run.findall((text.as_py() or b"").lower().decode())
                seen.update(runs)
                held += (len(seen) - before) * 100 + max(map(len, runs), default=0)
                if held > HELD_BYTES:
                    yield rows(seen)
                    seen, held = Counter(), 0
        yield rows(seen)

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Characters:
    """The characters of a batch of words in one array, with what is needed to hash edited words.

    The hash of a word adds up its characters' values times a power of their place, so that of an edited
    word follows from the sums before and after the edit.
    """

    def __init__(self, words: pa.Array) -> None:
        texts = words.to_pylist()
        self.code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.length = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.cumsum(self.length) - self.length
        self.word = np.repeat(np.arange(len(texts)), self.length)
        place = np.arange(len(self.code)) - self.first[self.word]
        powers = np.full(int(self.length.max(initial=1)), _BASE, np.uint64)
        powers[:1] = 1
        self.power = np.multiply.accumulate(powers)[place]
        self.upto = np.cumsum(_value(self.code) * self.power)
        self.before = np.append(np.uint64(0), self.upto)[self.first]
        self.total = np.append(np.uint64(0), self.upto)[self.first + self.length] - self.before

    def keys(self) -> np.ndarray:
        return mix(self.total)

    def without(self, at: np.ndarray) -> np.ndarray:
        """Keys of the words without the characters at these indexes."""
        word = self.word[at]
        left = self.upto[at] - _value(self.code[at]) * self.power[at] - self.before[word]
        right = self.total[word] - (self.upto[at] - self.before[word])
        return mix(left + right * _STEP_BACK)

    def replaced(self, at: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Keys of the words with these characters at these indexes."""
        return mix(self.total[self.word[at]] + (_value(code) - _value(self.code[at])) * self.power[at])


def _value(code: np.ndarray) -> np.ndarray:
    return mix(code.astype(np.uint64), 3)


def _bits(keys: np.ndarray) -> np.ndarray:
    """The five bits that a key sets in its block."""
    more, out = mix(keys, 5), np.zeros(len(keys), np.uint64)
    for shift in range(0, 30, 6):
        out |= np.uint64(1) << (more >> np.uint64(shift) & np.uint64(63))
    return out


class _Shards:
    """Where the Bloom filters of each length class lie in the row of all filters."""

    def __init__(self, words_by_class: dict[int, int]) -> None:
        self.count = np.zeros(LONGEST + 1, np.int64)
        for length, n in words_by_class.items():
            self.count[length] = -(-n // WORDS_PER_FILTER)
        self.first = np.cumsum(self.count) - self.count
        self.total = int(self.count.sum())

    def filter_of(self, keys: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The filter that holds a word of this key and length, -1 where no word has that length."""
        length = np.minimum(length, LONGEST)
        part = (keys >> np.uint64(32)) * self.count[length].astype(np.uint64) >> np.uint64(32)
        return np.where(self.count[length] > 0, self.first[length] + part.astype(np.int64), -1)


def _keyed(words: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _Characters(batch["word"]).keys()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    return words.select("word", "n").mapInArrow(add, "word string, n long, key long")


def _filters(words: DataFrame, shards: _Shards, first: int) -> np.ndarray:
    """The Bloom filters from number ``first`` on that are broadcast together, one per row."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            number = shards.filter_of(keys, batch["length"].to_numpy())
            here = (number >= first) & (number < first + FILTERS_SENT)
            yield pa.RecordBatch.from_arrays([pa.array(number[here]), pa.array(keys[here].view(np.int64))], names=["number", "key"])

    def build(table: pa.Table) -> pa.Table:
        keys, blocks = table["key"].to_numpy().view(np.uint64), np.zeros(BLOCKS, np.uint64)
        np.bitwise_or.at(blocks, (keys & np.uint64(BLOCKS - 1)).astype(np.int64), _bits(keys))
        return pa.table({"number": table["number"][:1], "blocks": pa.array([blocks.tobytes()], pa.binary())})

    placed = words.select("key", F.length("word").alias("length")).mapInArrow(place, "number long, key long")
    out = np.zeros((min(FILTERS_SENT, shards.total - first), BLOCKS), np.uint64)
    for row in placed.groupBy("number").applyInArrow(build, "number long, blocks binary").toLocalIterator():
        out[row.number - first] = np.frombuffer(row.blocks, np.uint64)
    return out


def _edits_found(words: DataFrame, shards: _Shards, first: int, filters: Broadcast) -> DataFrame:
    """(key, other, at, code): words and the keys of edited forms of theirs that pass these filters.

    The form has the character ``code`` at place ``at``, or none there where that is 0.

    Of two near words one gives the other by a deletion, or by a character of higher code; that way alone
    is probed.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = _Characters(batch["word"])
            keys = chars.keys()
            for at in np.split(np.arange(len(chars.code)), range(PROBED, len(chars.code), PROBED)):
                # In a run of one character, every deletion gives the same word.
                distinct = at[(at == chars.first[chars.word[at]]) | (chars.code[at] != chars.code[at - 1])]
                found = [passing(distinct, 0, chars.without(distinct), chars.length[chars.word[distinct]] - 1)]
                for code in _ALPHABET:
                    lower = at[chars.code[at] < code]
                    found.append(passing(lower, code, chars.replaced(lower, np.full(len(lower), code)), chars.length[chars.word[lower]]))
                index, code, other = map(np.concatenate, zip(*found, strict=True))
                word = chars.word[index]
                columns = keys[word].view(np.int64), other.view(np.int64), (index - chars.first[word]).astype(np.int32), code
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["key", "other", "at", "code"])

    def passing(at: np.ndarray, code: int, keys: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number = shards.filter_of(keys, length) - first
        here = np.flatnonzero((number >= 0) & (number < len(filters.value)))
        keys, bits = keys[here], _bits(keys[here])
        hit = filters.value[number[here], (keys & np.uint64(BLOCKS - 1)).astype(np.int64)] & bits == bits
        return at[here[hit]], np.full(np.count_nonzero(hit), code, np.int32), keys[hit]

    return words.select("word").mapInArrow(probe, EDITS)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n) of (word, n) rows that differ by one inserted, deleted or replaced character.

    Each pair is there in both directions. Words are distinct and consist of the letters that ``count_words``
    finds. Edited forms are looked up in Bloom filters, one set for each length; only those that pass are
    joined with the vocabulary, by key, and compared with it letter by letter. A vocabulary too large for
    one broadcast is worked through in several, by length.
    """
    keyed = stored(_keyed(words))
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    by_class = {row.length: row.n for row in keyed.groupBy(length).agg(F.count("*").alias("n")).collect()}
    shards = _Shards(by_class)
    context, passed = keyed.sparkSession.sparkContext, []
    spread = keyed.repartition(1 + sum(by_class.values()) // WORDS_PER_TASK, "key")
    for first in range(0, shards.total, FILTERS_SENT):
        filters = context.broadcast(_filters(keyed, shards, first))
        passed.append(stored(_edits_found(spread, shards, first, filters)))
        filters.destroy()
    edits = reduce(DataFrame.unionAll, passed, keyed.sparkSession.createDataFrame([], EDITS))
    edited = F.concat(
        F.substring("word", F.lit(1), F.col("at")), F.when(F.col("code") > 0, F.char("code")).otherwise(""),
        F.substr("word", F.col("at") + 2),
    )
    others = keyed.select(F.col("key").alias("other"), F.col("word").alias("other_word"), F.col("n").alias("other_n"))
    pairs = edits.join(others, "other").join(keyed, "key").where(F.col("other_word") == edited)
    pairs = stored(pairs.select("word", "n", F.col("other_word").alias("other"), "other_n").distinct())
    return pairs.unionAll(pairs.select("other", "other_n", "word", "n"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form of which each word is a variant, for distinct (word, n) rows.

    A word's ``form`` is the commonest word near it (of equally common ones the first in code-point order),
    if that is at least ``ratio`` times as common, else null; ``root`` is where following the forms ends.
    Returns word, form, root, n, ``n_near`` (words near it) and ``form_n``.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the steps taken; forms get commoner by ``ratio``, so paths are short.
        roots = stored(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root").select("word", F.col("next").alias("root"))
        if further.isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of (text) rows by the form of which they are variants, as ``group_variants`` does.

    A word is a run of the letters a-z and U+00C0-U+00FF, A-Z in lower case, of ``least_length`` characters
    or more that occurs ``least_count`` times or more. Null and empty texts have none; repeated rows count
    each; a table without such words gives no rows.
    """
    return group_variants(stored(count_words(documents, least_length).where(F.col("n") >= least_count)), ratio)
