"""Language identification: held-out accuracy, mixed texts and odd rows."""

from __future__ import annotations

import itertools

import numpy as np

from dimstar.llm.languages import label_languages, label_words, train_language_model, document_languages


def test_held_out_accuracy(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_spans_and_odd_rows(spark):
    english, german, russian = "the cat sat on the mat with that hat ", "der hund und die katze schlafen nicht ", "кошка спит на большом диване "
    train = [(english * 20, "en"), (german * 20, "de"), (russian * 20, "ru"), (None, "en"), ("x", None)]
    model = train_language_model(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    texts = [english * 3 + german * 3 + russian, None, "", "12 !? 7", "·", english * 30_000]
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = sorted(label_languages(frame, model).collect(), key=lambda r: r.doc_id)
    assert [s.lang for s in rows[0].spans] == ["en", "de", "ru"]
    assert [s.n_words for s in rows[0].spans] == [27, 21, 5]
    assert [r.lang_pred for r in rows[1:]] == ["und", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert label_languages(frame.limit(0), model).collect() == []
    nothing = train_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in label_languages(frame, nothing).collect()} == {"und"}


def test_labels_are_the_best_path():
    draw = np.random.default_rng(0)
    bounds = np.cumsum([0, 5, 0, 3, 6, 1])
    scores = draw.normal(size=(bounds[-1], 3)) * 2
    labels = label_words(scores, bounds, 1.5)
    value = lambda path, part: part[range(len(path)), list(path)].sum() - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            best = max(value(path, scores[a:b]) for path in itertools.product(range(3), repeat=b - a))
            assert np.isclose(value(labels[a:b].tolist(), scores[a:b]), best)
