"""Quality scores: held-out accuracy, recovered accuracies and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dimstar.llm.quality import BAD, GOOD, SILENT, estimate_accuracies, score_quality, train_quality_model


def test_held_out_labels(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = train_quality_model(documents, labels.where(~held_out))
    scored = score_quality(documents, model)
    assert scored.columns == [*documents.columns, "junk", "toxic", "keep"]
    rows = scored.join(labels.where(held_out).withColumnRenamed("toxic", "is_toxic"), "doc_id").select("keep", "quality", "is_toxic").toPandas()
    clean = (rows.quality == 1) & (rows.is_toxic == 0)
    assert rows.keep[clean].mean() > 0.98
    assert (~rows.keep[rows.quality == 0]).mean() > 0.95
    assert (~rows.keep[rows.is_toxic == 1]).mean() > 0.9


def test_insults_are_found_without_labels(spark):
    # Made up for the test.
    draw = np.random.default_rng(2)
    plain = [f"word{i}" for i in range(300)]
    insults = ["imbecile", "nitwit", "scumbag", "dimwits"]
    text = lambda i: " ".join([*draw.choice(plain, 30), *([insults[i // 10 % 4]] if i % 10 == 0 else [])])
    documents = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string")
    rows = score_quality(documents, train_quality_model(documents)).select("doc_id", "toxic").collect()
    assert {r.doc_id for r in rows if r.toxic > 0.5} == set(range(0, 1000, 10))


def test_rare_words_and_copies_do_not_mark_toxic_texts(spark):
    # Made up for the test: each text draws from very many rare words, and some toxic texts stand there in 20 near copies.
    draw = np.random.default_rng(4)
    text = lambda: [f"w{i}" for i in draw.integers(0, 60_000, 250)]
    rows = [(" ".join(text()), 0) for _ in range(1600)]
    for i in range(1200):
        words = [*text(), f"insult{i % 4}"]
        rows += [(" ".join([*words, f"copy{j}"]), 1) for j in range(20 if i % 60 == 0 else 1)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    labels = frame.where("doc_id % 3 != 0").selectExpr("doc_id", "1 as quality", "toxic")
    scored = score_quality(frame.withColumnRenamed("toxic", "is_toxic"), train_quality_model(frame.select("doc_id", "text"), labels)).toPandas()
    assert scored.keep[scored.is_toxic == 0].mean() > 0.98
    assert (~scored.keep[scored.is_toxic == 1]).mean() > 0.98


def test_accuracies_are_recovered():
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.65])
    votes = np.where(draw.random((len(truth), 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random(votes.shape) < 0.2] = SILENT
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, rates = estimate_accuracies(patterns, counts)
    for labeller, expected in enumerate(right):
        for label in (GOOD, BAD):
            found = rates[labeller, label]
            assert abs(found[label] / (found[GOOD] + found[BAD]) - expected) < 0.05


def test_odd_rows(spark):
    schema = "doc_id long, text string, keep string"
    frame = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, " ", "x"), (None, "plain words here", "x"), (4, "!! " * 90_000, "x")], schema)
    for documents in (frame, frame.limit(0)):
        model = train_quality_model(documents)
        rows = score_quality(frame, model).collect()
        assert len(rows) == 5
        assert all(r.keep and r.junk == 0 for r in rows[:3])
    assert score_quality(frame.limit(0), model).collect() == []
    # Of the two models, the last learned from an empty table: it knows of nothing bad.
    assert all(r.keep and r.junk < 0.01 and r.toxic < 0.01 for r in score_quality(frame, model).collect())
