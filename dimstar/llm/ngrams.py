"""A Katz backoff language model of word pairs, and document scores under it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.packed import Arrays, bucket_count, bucket_of, packed_exchange
from dimstar.llm.sketches import frequent_keys, maybe_frequent
from dimstar.llm.storage import stored
from dimstar.llm.words import mix, slices, split_words

DISCOUNTED = 5
"""Good-Turing discounts apply to so many of the lowest counts of each order."""
HEAVY_ENTRIES = 1 << 19
"""Words, and pairs, that each task holds in memory: the most frequent ones. The others are joined."""
START, END = np.uint64(1), np.uint64(2)
_TABLE_BITS = 21


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the tokens of all texts, each text's words then END; each token's predecessor; bounds."""
    words = split_words(texts, lower=True)
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = words.key
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(before, 3) * np.uint64(0x9E3779B97F4A7C15) + tokens, 5)


def _sum_equal(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second, n = first[order], second[order], n[order]
    at = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)])
    return first[at], second[at], np.add.reduceat(n, at) if len(at) else n


def count_ngrams(documents: DataFrame, min_pair_count: int = 1, sketch_bits: int = 28) -> DataFrame:
    """Exact counts of all words, and of all pairs that occur ``min_pair_count`` times or more.

    Returns (before, word, n) with keys as longs; ``before`` is 0 for a word alone. Where rare pairs aren't
    wanted, pairs are first counted in a sketch, so that those aren't shuffled.
    """

    def pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in slices(batch["text"]):
            tokens, before, _ = _tokens(texts)
            yield _pair_keys(before, tokens)

    frequent = frequent_keys(documents.select("text"), pairs, min_pair_count, sketch_bits) if min_pair_count > 1 else None
    buckets = bucket_count(documents.sparkSession)

    def send(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Arrays]]:
        found = []
        for _, texts in slices(batch["text"]):
            tokens, before, bounds = _tokens(texts)
            often = maybe_frequent(frequent.value, _pair_keys(before, tokens)) if frequent else slice(None)
            alone = np.append(tokens, np.full(len(bounds) - 1, START))
            first, second = np.append(np.zeros_like(alone), before[often]), np.append(alone, tokens[often])
            found.append(_sum_equal(first, second, np.ones(len(first), np.int64)))
        if found:
            first, second, n = _sum_equal(*map(np.concatenate, zip(*found, strict=True)))
            yield bucket_of(_pair_keys(first, second), buckets), {"before": first, "word": second, "n": n}

    def receive(arrays: Arrays) -> pa.Table:
        first, second, n = _sum_equal(arrays["before"], arrays["word"], arrays["n"])
        kept = (first == 0) | (n >= min_pair_count)
        return pa.table({"before": first[kept].view(np.int64), "word": second[kept].view(np.int64), "n": n[kept]})

    types = {"before": np.uint64, "word": np.uint64, "n": np.int64}
    return packed_exchange(documents.select("text"), send, types, receive, "before long, word long, n long")


def discounts(counts_of_counts: dict[int, int], lowest: int) -> dict[int, float]:
    """Good-Turing factor for the lowest counts: what a count is worth, over itself; 1 for higher ones.

    Where too few n-grams have a count for a sensible estimate, half an occurrence is taken off.
    """
    found = {}
    for r in range(lowest, lowest + DISCOUNTED):
        own, above = counts_of_counts.get(r, 0), counts_of_counts.get(r + 1, 0)
        factor = (r + 1) * above / (r * own) if own else 0
        found[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return found


@dataclass
class BackoffModel:
    """Tables of what each word and each pair adds to the log10 probability of a text.

    A token that backs off costs log p(word) plus the backoff weight of the word before it. As every word
    is once a token and once such a context, both are one number per word. A pair that was seen often
    enough adds the difference to its own estimate.
    """

    entries: DataFrame
    """(is_pair, key, n, value)"""
    train_tokens: int
    vocabulary: int
    unknown: float
    """Value of words that the training texts don't hold."""
    start: float
    """Backoff weight of the start of a text."""
    lowest_heavy: dict[bool, int]
    """Least count of the words and pairs that tasks hold in memory."""


def _factor(counts: dict[int, float]) -> F.Column:
    table = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))
    return F.coalesce(F.try_element_at(table, F.col("n").cast("int")), F.lit(1.0)) if counts else F.lit(1.0)


def train_backoff_model(documents: DataFrame, min_pair_count: int = 1, sketch_bits: int = 28) -> BackoffModel:
    """Learn from the texts of all ``documents``; a null text is an empty one.

    p(word | before) is the pair's discounted count over (count of ``before`` + 1) if the pair is kept, else
    the backoff weight of ``before`` times p(word). Weights are what makes the probabilities of all known
    words and of one unknown word sum to 1 after every context. Pairs seen less than ``min_pair_count`` times
    are left to the backoff; by default every pair is kept.
    """
    counts = stored(count_ngrams(documents, min_pair_count, sketch_bits).withColumn("is_pair", F.col("before") != 0), "is_pair")
    start = int(START)
    ordinary = F.col("is_pair") | (F.col("word") != start)
    histogram = counts.where(ordinary).groupBy("is_pair", "n").agg(F.count("*").alias("kinds")).collect()
    of_words, of_pairs = ({r.n: r.kinds for r in histogram if r.is_pair == kind} for kind in (False, True))
    total, vocabulary = sum(n * kinds for n, kinds in of_words.items()), sum(of_words.values())
    word_factors, pair_factors = discounts(of_words, 1), discounts(of_pairs, min_pair_count)
    seen = sum(n * kinds * word_factors.get(n, 1.0) for n, kinds in of_words.items())
    # One more unseen event keeps something for unknown words even where nothing is discounted.
    unknown = 1 - seen / (total + 1)

    words = counts.where(~F.col("is_pair")).select("word", "n", (_factor(word_factors) * F.col("n") / (total + 1)).alias("p"))
    pairs = counts.where("is_pair").select("before", "word", F.col("n").alias("pair_n"), (_factor(pair_factors) * F.col("n")).alias("worth"))
    known = pairs.join(words.select("word", "p"), "word")
    contexts = known.groupBy("before").agg(F.sum("worth").alias("worth"), F.sum("p").alias("p"))
    weighted = words.join(contexts.select(F.col("before").alias("word"), "worth", F.col("p").alias("covered")), "word", "left")
    weight = F.log10((1 - F.col("worth") / (F.col("n") + 1)) / (1 - F.col("covered")))
    weighted = weighted.select("word", "n", "p", F.coalesce(weight, F.lit(0.0)).alias("weight"), F.col("worth").isNotNull().alias("has_pairs"))
    contexts = weighted.where("has_pairs").select(F.col("word").alias("before"), F.col("n").alias("before_n"), "weight")
    gains = known.join(contexts, "before").select(
        F.lit(True).alias("is_pair"), "before", "word", F.col("pair_n").alias("n"),
        (F.log10(F.col("worth") / (F.col("before_n") + 1)) - F.col("weight") - F.log10("p")).alias("value"),
    )
    values = weighted.select(F.lit(False).alias("is_pair"), F.lit(0).cast("long").alias("before"), "word", "n", (F.log10("p") + F.col("weight")).alias("value"))
    entries = stored(values.unionByName(gains).mapInArrow(_keyed, "is_pair boolean, key long, n long, value double"), "is_pair")
    start_row = weighted.where(F.col("word") == start).first()

    def lowest(histogram: dict[int, int]) -> int:
        left, least = HEAVY_ENTRIES, max(histogram, default=0) + 1
        for n in sorted(histogram, reverse=True):
            left -= histogram[n]
            if left < 0:
                break
            least = n
        return least

    return BackoffModel(
        entries, total, vocabulary, float(np.log10(unknown)), start_row.weight if start_row else 0.0, {False: lowest(of_words), True: lowest(of_pairs)}
    )


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a pair's two keys by one."""
    for batch in batches:
        before, word = (batch[name].to_numpy().view(np.uint64) for name in ("before", "word"))
        key = np.where(before == 0, word, _pair_keys(before, word)).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["is_pair"], pa.array(key), batch["n"], batch["value"]], names=["is_pair", "key", "n", "value"])


class _Heavy:
    """Entries by key, in a table with two places per key; the few that find none are left out."""

    def __init__(self, key: np.ndarray, n: np.ndarray, value: np.ndarray) -> None:
        order = np.argsort(n, kind="stable")
        key, n, value = key[order], n[order], value[order]
        self.row = np.full(1 << _TABLE_BITS, len(key), np.int32)
        self.key, self.n, self.value = np.append(key, np.uint64(0)), np.append(n, 0), np.append(value, 0.0)
        rows = np.arange(len(key), dtype=np.int32)
        self.row[self._place(key, 0)] = rows
        rows = rows[self.row[self._place(key, 0)] != rows]
        second = self._place(key[rows], 1)
        free = self.row[second] == len(key)
        self.row[second[free]] = rows[free]

    @staticmethod
    def _place(key: np.ndarray, number: int) -> np.ndarray:
        return (key >> np.uint64(64 - _TABLE_BITS - number * _TABLE_BITS) & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and whether it is there."""
        row = self.row[self._place(key, 0)]
        missing = np.flatnonzero(self.key[row] != key)
        row[missing] = self.row[self._place(key[missing], 1)]
        return row, self.key[row] == key


def score_documents(documents: DataFrame, model: BackoffModel) -> DataFrame:
    """Score the whole text of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens that the training texts hold), base_score (log10 probability
    under add-one word frequencies) and score (that of the backoff model). A null or empty text is one end
    token. Each row gets its own result; other columns are left out.

    Frequent words and pairs are looked up in memory that is bounded by HEAVY_ENTRIES; the rest of each
    document's words, and the pairs that may be in the table, are joined with it.
    """
    spark = documents.sparkSession
    heavy = {}
    for is_pair, least in model.lowest_heavy.items():
        kind = model.entries.where(F.col("is_pair") == is_pair)
        table = kind.where(F.col("n") >= least).select("key", "n", "value").toArrow()
        heavy[is_pair] = [table[name].to_numpy() for name in ("key", "n", "value")]
        heavy[is_pair] = _Heavy(heavy[is_pair][0].view(np.uint64), *heavy[is_pair][1:])
    shared = spark.sparkContext.broadcast((heavy[False], heavy[True]))
    in_table = frequent_keys(model.entries.where("is_pair").select("key"), lambda batch: iter([batch["key"].to_numpy().view(np.uint64)]), least=1, bits=26)
    scale, unknown, start = np.log10(model.train_tokens + model.vocabulary + 1), model.unknown, model.start

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        following = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, texts in slices(batch["text"]):
                tokens, before, bounds = _tokens(texts)
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                total = lambda values, n=len(texts), text=text: np.bincount(text, values, minlength=n)
                row, found = words.find(tokens)
                pair = _pair_keys(before, tokens)
                pair_row, pair_found = pairs.find(pair)
                score = total(words.value[row] * found + pairs.value[pair_row] * pair_found) + start
                # Words not in memory count as unknown until the join finds them; the end of a text is no context.
                base = total(np.log10(words.n[row] * found + 1) - scale)
                known = total((words.n[row] > 0) & found)
                score += total(~found) * unknown
                open_pairs = np.flatnonzero(~pair_found & maybe_frequent(in_table.value, pair))
                open_words = np.flatnonzero(~found)
                key = np.concatenate([mix(np.arange(following, following + len(texts)).astype(np.uint64)), tokens[open_words], pair[open_pairs]])
                rows = np.concatenate([np.arange(len(texts)), text[open_words], text[open_pairs]])
                kind = np.repeat(np.array([0, 1, 2], np.int8), [len(texts), len(open_words), len(open_pairs)])
                padded = lambda values, n=len(rows): pa.array(np.append(values, np.zeros(n - len(values), values.dtype)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(following + rows), batch["doc_id"].take(pa.array(at + rows)), pa.array(kind), pa.array(key.view(np.int64)),
                        padded(np.diff(bounds)), padded(known.astype(np.int64)), padded(base), padded(score),
                    ],
                    names=["row", "doc_id", "kind", "key", "n_tokens", "n_known", "base_score", "score"],
                )
                following += len(texts)

    schema = "row long, doc_id long, kind byte, key long, n_tokens long, n_known long, base_score double, score double"
    looked_up = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, schema)
    entries = model.entries.select(F.when(F.col("is_pair"), 2).otherwise(1).cast("byte").alias("kind"), "key", "n", "value")
    joined = looked_up.join(entries, ["kind", "key"], "left")
    word, hit = F.col("kind") == 1, F.col("value").isNotNull()
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + (word & hit).cast("long")).alias("n_known"),
        F.sum(F.col("base_score") + F.when(word & hit, F.log10(F.col("n") + 1)).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.when(hit, F.col("value") - F.when(word, unknown).otherwise(0.0)).otherwise(0.0)).alias("score"),
    ).drop("row")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents under a model of the six sevenths that are not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_backoff_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
