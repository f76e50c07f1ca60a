"""Quality classification from weak labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.llm.words import Words, run_hash, slices, split_words

ASPECTS = ("junk", "toxic")
FEATURE_BITS = 20
SAMPLE_ROWS = 3_000
"""Rows per kind (junk, toxic, neither, unlabelled) that the scorers learn from, at most."""
GOOD, BAD, SILENT = 0, 1, 2

#: English nouns that hardly mean anything but an insult. Words with a common plain sense are left to learned lists.
INSULTS = """
airhead arsehole asshole bastard bitch blockhead bonehead bozo buffoon cretin crybaby cunt dickhead dimwit dipshit dirtbag
dolt doofus dork douchebag dullard dumbass dunce dweeb fuckwit halfwit idiot ignoramus imbecile jackass jerk knucklehead
lowlife moron motherfucker nincompoop nitwit numbskull numpty pillock plonker schmuck scumbag shithead simpleton sleazebag
slut tosser twat twerp twit wanker weirdo whore wimp
""".split()

#: Style measures, by what they vote: good below the first bound, bad from the second on, else silent.
STYLE = {
    "repeated": (0.03, 0.15),
    "undiverse": (0.5, 0.85),
    "symbols": (0.15, 0.5),
    "marked": (0.1, 0.3),
    "shouted": (0.15, 0.5),
}
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xF5)])
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~!"))


def _style(words: Words) -> np.ndarray:
    """The style measures of each text, one column each, between 0 and 1 for ordinary text."""
    n, text = np.maximum(words.counts, 1), words.text_of()
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])
    again = np.append(False, (words.key[1:] == words.key[:-1]) & (text[1:] == text[:-1]))[: len(text)]
    short = words.key % np.uint64(1024)
    kinds = np.bincount(np.unique(text * 1024 + short.astype(np.int64)) // 1024, minlength=len(n))
    expected = 1024 * (1 - np.exp(-n / 1024))
    marked = np.maximum.reduceat(_SYMBOL[words.data].view(np.uint8), words.start) if len(text) else np.zeros(0)
    return np.stack([
        np.bincount(text, again, minlength=len(n)) / n, 1 - kinds / expected, per_text(_SYMBOL[words.data]) / n,
        np.bincount(text, marked, minlength=len(n)) / n, per_text(_UPPER[words.data]) / np.maximum(per_text(_LETTER[words.data]), 1),
    ], axis=1)


def _features(words: Words, style: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features as (text, number): words, their first five bytes, and style measures in steps."""
    starts = run_hash(words.data, words.start, np.minimum(words.end, words.start + 5), lower=True)
    text = words.text_of()
    steps = np.minimum(style * 10, 20).astype(np.uint64) + np.arange(style.shape[1], dtype=np.uint64) * np.uint64(32)
    size = np.uint64(64 - FEATURE_BITS)
    number = np.concatenate([words.key >> size, (starts ^ np.uint64(0x5555 << 48)) >> size, steps.ravel()]).astype(np.int64)
    return np.concatenate([text, text, np.repeat(np.arange(len(style)), style.shape[1])]), number


def _distinct(text: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text << FEATURE_BITS) + number)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, prior: float = 0.2, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Fit how each labeller votes on good and on bad texts, without knowing which are which.

    ``votes`` has a row per distinct pattern of votes and ``counts`` how many texts show it. Expectation-
    maximisation alternates between the probability that a pattern's texts are bad and each labeller's
    vote frequencies given that. Returns those probabilities and the frequencies (labeller, class, vote).
    """
    bad = (votes == BAD).sum(axis=1) / np.maximum((votes != SILENT).sum(axis=1), 1)
    bad = np.clip(2 * bad, 0.02, 0.98) if len(votes) else bad
    shown = (votes[:, :, None] == np.arange(3)).astype(float)
    rates = np.full((votes.shape[1], 2, 3), 1 / 3)
    for _ in range(rounds):
        for label, weight in enumerate((1 - bad, bad)):
            total = np.einsum("p,plv->lv", weight * counts, shown) + 0.01
            rates[:, label] = total / total.sum(axis=1, keepdims=True)
        share = (bad @ counts + prior) / (counts.sum() + 1)
        # Silence says nothing about a text, only votes do.
        gain = np.log(rates[:, 1, :SILENT] / rates[:, 0, :SILENT])
        odds = np.einsum("plv,lv->p", shown[:, :, :SILENT], gain) + np.log(share / (1 - share))
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad, rates


def fit_linear(text: np.ndarray, number: np.ndarray, target: np.ndarray, rounds: int = 300, sparsity: float = 1e-3) -> np.ndarray:
    """Weights of a logistic scorer for soft targets; the last one is the constant. Most weights end at 0.

    Without texts to learn from, nothing is known to be bad, and every text scores as good.
    """
    fitted = np.zeros((1 << FEATURE_BITS) + 1)
    if not len(target):
        fitted[-1] = -30
        return fitted
    # A slope is at most the share of texts with the feature, so rare features keep a weight of 0: only the others are fitted.
    often = np.bincount(number, minlength=1 << FEATURE_BITS) > sparsity * len(target)
    used, chosen = np.flatnonzero(often), often[number]
    text, number = text[chosen].astype(np.int64), (np.cumsum(often) - 1)[number[chosen]]
    size, n = len(used), len(target)
    weights, ahead, constant, momentum = np.zeros(size), np.zeros(size), 0.0, 1.0
    frequency = np.bincount(number, minlength=size) / n
    step = 1 / (0.25 * np.maximum(frequency, 20 / n) * 8)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(text, ahead[number], minlength=len(target)) + constant, -30, 30))) - target
        slope = np.bincount(number, error[text], minlength=size) / n
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        constant -= error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        restart = (ahead - new) @ (new - weights) > 0
        ahead = new if restart else new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, 1.0 if restart else following
    fitted[used], fitted[-1] = weights, constant
    return fitted


@dataclass
class QualityModel:
    """Linear scorers, and what the labellers were found to be worth."""

    weights: np.ndarray
    """One row per aspect."""
    accuracies: dict[str, np.ndarray]


def _style_votes(style: np.ndarray) -> np.ndarray:
    low, high = np.array(list(STYLE.values())).T
    return np.where(style >= high, BAD, np.where(style < low, GOOD, SILENT))


class _Lexicons:
    """Features of insults: a given word list, and two lists learned from labelled rows."""

    def __init__(self, lists: list[np.ndarray]) -> None:
        self.flags = np.zeros((len(lists), 1 << FEATURE_BITS), bool)
        for flags, features in zip(self.flags, lists, strict=True):
            flags[features] = True

    def votes(self, text: np.ndarray, number: np.ndarray, n: int) -> np.ndarray:
        hits = np.stack([np.bincount(text[flags[number]], minlength=n) for flags in self.flags], axis=1)
        # The given list speaks for a text only where no learned one can, else nothing would.
        filled = self.flags.any(axis=1)
        speaks = filled & ((np.arange(len(filled)) > 0) | ~filled[1:].any())
        return np.where(hits > 0, BAD, np.where(speaks, GOOD, SILENT))


def _insult_features() -> np.ndarray:
    plurals = [word + ("es" if word.endswith(("s", "h")) else "s") for word in INSULTS]
    words = split_words(pa.array([" ".join(INSULTS + plurals)]), lower=True)
    return (words.key >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _telling(text: np.ndarray, number: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Features that toxic texts have and hardly any clean one, too often for chance.

    Most words of a language are rare, so some stand in a few toxic texts only by accident. A feature counts if
    less than one of all features would be spread so unevenly if toxic and clean texts drew from the same words.
    """
    count = lambda chosen: np.bincount(number[chosen[text]], minlength=1 << FEATURE_BITS)
    in_toxic, in_clean = count(toxic), count(clean)
    both = in_toxic + in_clean
    share = in_toxic.sum() / max(both.sum(), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = in_toxic * np.log(in_toxic / (both * share)), in_clean * np.log(in_clean / (both * (1 - share)))
    # Chernoff's bound: such a spread has a probability of at most exp(-surprise).
    surprise = sum(map(np.nan_to_num, terms))
    often = in_toxic / max(toxic.sum(), 1) > 50 * (in_clean + 0.1) / max(clean.sum(), 1)
    return np.flatnonzero(often & (surprise > np.log(max(np.count_nonzero(both), 1))))


def _sample(documents: DataFrame, labels: DataFrame | None) -> pa.Table:
    """Texts to learn from, up to SAMPLE_ROWS of each kind, with their labels (null without)."""
    by_hash = F.xxhash64("doc_id")
    plain = documents.select("doc_id", "text").withColumns({"quality": F.lit(None).cast("int"), "toxic": F.lit(None).cast("int")})
    parts = [plain.orderBy(by_hash).limit(SAMPLE_ROWS)]
    if labels is not None:
        labels = labels.select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int"))
        for kind in ("quality = 0", "toxic = 1", "quality = 1 and toxic = 0"):
            chosen = labels.where(kind).orderBy(by_hash).limit(SAMPLE_ROWS)
            parts.append(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                words = split_words(texts, lower=True)
                style = _style(words)
                text, number = _distinct(*_features(words, style))
                bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(number.astype(np.int32))), pa.array(list(style), pa.list_(pa.float64())),
                        *(batch[name].slice(at, len(texts)) for name in ("quality", "toxic")),
                    ],
                    names=["features", "style", "quality", "toxic"],
                )

    schema = "features array<int>, style array<double>, quality int, toxic int"
    return pa.concat_tables([part.mapInArrow(describe, schema).toArrow() for part in parts])


def train_quality_model(documents: DataFrame, labels: DataFrame | None = None) -> QualityModel:
    """Learn to recognise junk and toxic texts of (doc_id, text).

    Heuristic labellers vote on every document: five on style for junk, three word lists for toxicity. How
    far each can be trusted is estimated from the counts of all vote patterns. Known labels (doc_id, quality,
    toxic) are one more labeller where given, and two of the word lists are learned from them. The scorers
    learn the known labels, and the resulting probabilities of other texts, on a sample of at most SAMPLE_ROWS rows of each kind.
    """
    sample = _sample(documents, labels)
    lists = sample["features"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    # The driver holds these once, in 4 bytes each.
    text, number = np.repeat(np.arange(len(sample), dtype=np.int32), sizes), lists.flatten().to_numpy()
    sample = sample.drop_columns(["features"])
    known = {name: np.nan_to_num(sample[name].to_numpy().astype(float), nan=-1) for name in ("quality", "toxic")}
    toxic, clean, half = known["toxic"] == 1, (known["toxic"] == 0), np.arange(len(sample)) % 2 == 0
    lexicons = _Lexicons([_insult_features(), *(_telling(text, number, toxic & part, clean & part) for part in (half, ~half))])
    style = np.array(sample["style"].to_pylist(), float).reshape(-1, len(STYLE))
    human = {"junk": np.select([known["quality"] == 0, known["quality"] == 1], [BAD, GOOD], SILENT), "toxic": np.select([toxic, clean], [BAD, GOOD], SILENT)}
    own = {"junk": _style_votes(style), "toxic": lexicons.votes(text, number, len(sample))}
    shared = documents.sparkSession.sparkContext.broadcast(lexicons)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch["text"]):
                words = split_words(texts, lower=True)
                measured = _style(words)
                votes = {"junk": _style_votes(measured), "toxic": shared.value.votes(*_features(words, measured), len(texts))}
                for aspect, found in votes.items():
                    patterns, counts = np.unique(found, axis=0, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([aspect] * len(counts)), pa.array(["".join(map(str, row)) for row in patterns.tolist()]), pa.array(counts)],
                        names=["aspect", "votes", "n"],
                    )

    # At most 3 to the power of the number of labellers rows come back, whatever the corpus.
    patterns = documents.select("text").mapInArrow(vote, "aspect string, votes string, n long").groupBy("aspect", "votes").agg(F.sum("n").alias("n")).collect()
    weights, accuracies = [], {}
    for aspect in ASPECTS:
        rows = np.array([[*map(int, r.votes), SILENT] for r in patterns if r.aspect == aspect], int).reshape(-1, own[aspect].shape[1] + 1)
        counts = np.array([r.n for r in patterns if r.aspect == aspect], float)
        seen = np.column_stack([own[aspect], human[aspect]])
        bad, accuracies[aspect] = estimate_accuracies(np.concatenate([rows, seen]), np.append(counts, np.ones(len(seen))))
        # What a label says of its text counts more than what labellers say of texts like it.
        target = np.select([human[aspect] == BAD, human[aspect] == GOOD], [1.0, 0.0], bad[len(rows) :])
        # A first fit picks the features, a second one weighs them without its pull towards 0.
        picked = fit_linear(text, number, target)[number] != 0
        weights.append(fit_linear(text[picked], number[picked], target, sparsity=5e-5))
    return QualityModel(np.array(weights), accuracies)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the probabilities ``junk`` and ``toxic`` of each whole text, and ``keep``: both are below one half.

    A null or empty text has no fault (0 and 0). Columns of these names are replaced.
    """
    documents = documents.drop(*ASPECTS, "keep")
    shared, at_text = documents.sparkSession.sparkContext.broadcast(model.weights), documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for at, texts in slices(batch.column(at_text)):
                words = split_words(texts, lower=True)
                text, number = _features(words, _style(words))
                used = (weights[:, number] != 0).any(axis=0)
                text, number = _distinct(text[used], number[used])
                odds = [np.bincount(text, own[number], minlength=len(texts)) + own[-1] for own in weights]
                found = [np.where(words.counts > 0, 1 / (1 + np.exp(-np.clip(x, -30, 30))), 0.0) for x in odds]
                keep = np.max(found, axis=0) < 0.5
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, *map(pa.array, found), pa.array(keep)], names=[*batch.schema.names, *ASPECTS, "keep"]
                )

    added = [*(T.StructField(aspect, T.DoubleType()) for aspect in ASPECTS), T.StructField("keep", T.BooleanType())]
    return documents.mapInArrow(score, T.StructType([*documents.schema.fields, *added]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Junk and toxicity of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(documents, train_quality_model(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))).drop("text")
