"""Backoff scores against a model computed word by word, and its normalisation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from dimstar.llm import ngrams
from dimstar.llm.ngrams import discounts, score_documents, train_backoff_model


class Reference:
    """The same model with dictionaries."""

    def __init__(self, texts, least):
        self.words, self.pairs, self.contexts = Counter(), Counter(), Counter()
        for text in texts:
            tokens = [*(text or "").lower().split(), None]
            self.words.update(tokens)
            self.pairs.update(zip(["<start>", *tokens], tokens))
            self.contexts.update(["<start>", *tokens[:-1]])
        self.pairs = {p: n for p, n in self.pairs.items() if n >= least}
        self.total = sum(self.words.values())
        self.word_factors, self.pair_factors = discounts(Counter(self.words.values()), 1), discounts(Counter(self.pairs.values()), least)

    def word(self, word):
        if word not in self.words:
            return 1 - sum(self.word(w) for w in self.words)
        n = self.words[word]
        return self.word_factors.get(n, 1) * n / (self.total + 1)

    def after(self, before, word):
        share = lambda p: self.pair_factors.get(self.pairs[p], 1) * self.pairs[p] / (self.contexts[before] + 1)
        if (before, word) in self.pairs:
            return share((before, word))
        followers = [p for p in self.pairs if p[0] == before]
        return self.word(word) * (1 - sum(map(share, followers))) / (1 - sum(self.word(p[1]) for p in followers))

    def score(self, text):
        tokens = [*(text or "").lower().split(), None]
        return sum(math.log10(self.after(a, b)) for a, b in zip(["<start>", *tokens], tokens))


@pytest.mark.parametrize("heavy", [1 << 20, 4])
def test_scores(spark, monkeypatch, heavy):
    monkeypatch.setattr(ngrams, "HEAVY_ENTRIES", heavy)
    draw = random.Random(9)
    words = [f"W{i}" for i in range(25)]
    text = lambda: " ".join(draw.choices(words, [1 / (i + 1) for i in range(25)], k=draw.randrange(12)))
    train = [text() for _ in range(150)] + [None, ""]
    tested = [text() + draw.choice(["", " never", " seen\tbefore"]) for _ in range(40)] + [None, "", " "]
    frame = lambda rows: spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, score int")
    model = train_backoff_model(frame(train), 3, sketch_bits=12)
    reference = Reference(train, 3)
    assert (model.train_tokens, model.vocabulary) == (reference.total, len(reference.words))
    for before in ["w0", "w3", "<start>", "w24"]:
        assert math.isclose(sum(reference.after(before, w) for w in [*reference.words, "never"]), 1)
    found = {r.doc_id: r for r in score_documents(frame(tested), model).collect()}
    assert len(found) == len(tested)
    for i, text in enumerate(tested):
        tokens = [*(text or "").lower().split(), None]
        assert found[i].n_tokens == len(tokens)
        assert found[i].n_known == sum(t in reference.words for t in tokens)
        base = sum(math.log10((reference.words[t] + 1) / (reference.total + len(reference.words) + 1)) for t in tokens)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
        assert math.isclose(found[i].score, reference.score(text), rel_tol=1e-9)


def test_pairs_seen_once_count(spark):
    train = ["red fox runs", "red fox sleeps", "old dog runs", "old dog sleeps", "old fox"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    reference, tested = Reference(train, 1), ["old fox runs", "red dog sleeps", "dog runs red"]
    found = {r.doc_id: r.score for r in score_documents(frame(tested), train_backoff_model(frame(train))).collect()}
    for i, text in enumerate(tested):
        assert math.isclose(found[i], reference.score(text), rel_tol=1e-9)


def test_empty_tables_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    nothing = train_backoff_model(spark.createDataFrame([], schema), sketch_bits=10)
    rows = score_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema), nothing).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 0), (3, 0), (3, 0)]
    assert score_documents(spark.createDataFrame([], schema), nothing).collect() == []
