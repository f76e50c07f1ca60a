"""Language identification of words, spans and documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.llm.words import Words, slices, split_words

GRAM_BITS = 16
SWITCH_PENALTY = 12.0
"""Log-odds that a change of language between two words must gain."""
SCRIPT_SHARE = 0.01
"""A language is a candidate for words in scripts that hold this share of its words."""

#: First UTF-8 bytes of letters, from and to, by script; 0 is for bytes that tell nothing.
SCRIPTS = {
    "latin": (1, [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)]),
    "greek": (2, [(0xCD, 0xCF)]),
    "cyrillic": (3, [(0xD0, 0xD4)]),
    "hebrew": (4, [(0xD6, 0xD7)]),
    "arabic": (5, [(0xD8, 0xDD)]),
    "south asian": (6, [(0xE0, 0xE0)]),
    "kana and han": (7, [(0xE3, 0xE9)]),
    "hangul": (8, [(0xEA, 0xED)]),
}
_SCRIPT_OF = np.zeros(256, np.uint8)
for _number, _ranges in SCRIPTS.values():
    for _low, _high in _ranges:
        _SCRIPT_OF[_low : _high + 1] = _number
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[0x41:0x5B] += 0x20


def _grams(words: Words) -> np.ndarray:
    """Hash of the three bytes that end at each byte, A-Z as a-z."""
    data = _FOLDED[words.data]
    code = data * np.uint32(0x9E3779B1)
    code[1:] += data[:-1] * np.uint32(0x85EBCA77)
    code[2:] += data[:-2] * np.uint32(0xC2B2AE3D)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    return code >> np.uint32(32 - GRAM_BITS)


def _scripts(words: Words) -> np.ndarray:
    """Script of each word: that of its letters, 0 without any."""
    if not len(words.start):
        return np.zeros(0, np.uint8)
    return np.maximum.reduceat(_SCRIPT_OF[words.data], words.start)


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples and the scripts of each language."""

    languages: list[str]
    gram_scores: np.ndarray
    """One row per triple hash, one column per language."""
    in_script: np.ndarray
    """Whether each script, by row, is a candidate for each language."""
    commonest: str = "und"
    """The language of most training words, for letters of no known script."""

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word in every language; words in other scripts score as badly as can be."""
        grams, scores = _grams(words), np.empty((len(words.start), len(self.languages)), np.float32)
        for i in range(len(self.languages)):
            sums = np.concatenate([[0], np.cumsum(self.gram_scores[grams, i], dtype=np.float64)])
            scores[:, i] = sums[words.end] - sums[words.start]
        scripts = _scripts(words)
        scores[~self.in_script[scripts]] = -1e6
        scores[scripts == 0] = 0
        return scores


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Learn from (text, lang) rows; rows with a null lang or text are left out.

    Counts of letter triples by language are summed over all rows. The model holds 2**16 numbers per
    language, whatever the size of the corpus.
    """
    size = 1 << GRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for at, texts in slices(batch["text"]):
                words = split_words(texts)
                inside = np.zeros(len(words.data) + 1, np.int8)
                inside[words.start] += 1
                inside[words.end] -= 1
                inside = np.cumsum(inside[:-1]).astype(bool)
                grams, scripts, text_of = _grams(words), _scripts(words), words.text_of()
                own = langs[at : at + len(texts)]
                byte_text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
                for lang in set(own):
                    mine = own == lang
                    found = np.concatenate([np.bincount(grams[inside & mine[byte_text]], minlength=size), np.bincount(scripts[mine[text_of]], minlength=16)])
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])], names=["lang", "cell", "n"])

    known = documents.where("lang is not null and text is not null").select("text", "lang")
    cells = known.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = cells["lang"].to_numpy()
    languages = sorted(set(names.tolist()))
    counts = np.zeros((size + 16, len(languages)))
    counts[cells["cell"].to_numpy(), np.searchsorted(languages, names.astype(str)) if languages else []] = cells["n"].to_numpy()
    grams = counts[:size] + 0.5
    scripts = counts[size:] / np.maximum(counts[size + 1 :].sum(axis=0), 1)
    commonest = languages[int(counts[size:].sum(axis=0).argmax())] if languages else "und"
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts >= SCRIPT_SHARE, commonest)


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Most likely language of each word, when each change within a text costs ``penalty``.

    Viterbi's recursion runs over all texts of a batch at once, longest first, a word position at a time.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, counts = bounds[:-1][order], counts[order]
    stay = np.empty(scores.shape, bool)
    switch = np.empty(len(scores), np.int16)
    best = np.zeros((len(counts), scores.shape[1]))
    active = np.searchsorted(-counts, -np.arange(1, (counts[0] if len(counts) else 0) + 1), "right")
    for step, n in enumerate(active.tolist()):
        at, now = first[:n] + step, best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        keep = now >= switched
        stay[at], switch[at] = keep, top
        np.maximum(now, switched, out=now)
        now += scores[at]
    labels = np.empty(len(scores), np.int16)
    state = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        labels[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], switch[at])
    return labels


def label_languages(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add the language of each text and of its spans.

    ``lang_pred`` is the language of most letters, ``und`` if the text is null or has no letter or if the
    model has no language; ``score`` is that language's share of the letters' bytes (0 for ``und``).
    ``spans`` lists (lang, first_word, n_words) in order. Columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "spans")
    learned = documents.sparkSession.sparkContext.broadcast(model)
    at_text = documents.columns.index("text")
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))]
    arrow_span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = learned.value
        names = pa.array([*found.languages, "und"], pa.string())
        for batch in batches:
            for at, texts in slices(batch.column(at_text)):
                words = split_words(texts)
                scripts = _scripts(words)
                if found.languages:
                    labels = label_words(found.word_scores(words), words.bounds, penalty)
                else:
                    labels = np.zeros(len(scripts), np.int16)
                text = words.text_of()
                size = (words.end - words.start) * (scripts > 0)
                width = len(found.languages) + 1
                totals = np.bincount(text * width + labels, weights=size, minlength=len(texts) * width).reshape(-1, width)
                letters = totals.sum(axis=1)
                best = np.where(letters > 0, totals.argmax(axis=1), width - 1)
                score = np.where(best < width - 1, totals.max(axis=1) / np.maximum(letters, 1), 0.0)
                opens = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1]))[: len(labels)])
                spans = pa.StructArray.from_arrays(
                    [names.take(pa.array(labels[opens])), pa.array(opens - words.bounds[text[opens]]), pa.array(np.diff(np.append(opens, len(labels))))],
                    fields=list(arrow_span),
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, words.bounds).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, names.take(pa.array(best)), pa.array(score), lists],
                    names=[*batch.schema.names, "lang_pred", "score", "spans"],
                )

    labelled = documents.mapInArrow(label, T.StructType([*documents.schema.fields, *added]))
    placed = F.when(F.col("lang_pred") == "und", model.commonest).otherwise(F.col("lang_pred"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return labelled.withColumns({
        "lang_pred": F.when(has_letter, placed).otherwise("und"), "score": F.when(has_letter, F.col("score")).otherwise(0.0),
    })


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a model learned from the four fifths that are not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(documents.where(~held_out))
    found = label_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
