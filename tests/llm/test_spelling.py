"""Spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dimstar.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] == b[:i] and b[i + 1 :] == a[i + (len(a) == len(b)) :] for i in range(len(b)))


def compared(texts, least_length, least_count, ratio):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    around = {w: [o for o in counts if near(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in around.items() if found}
    form = {w: o for w, o in best.items() if counts[o] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("filters_sent", [1 << 11, 4])
def test_matches_all_pairs(spark, monkeypatch, filters_sent):
    monkeypatch.setattr(spelling, "FILTERS_SENT", filters_sent)
    monkeypatch.setattr(spelling, "PROBED", 1000)
    draw, texts = random.Random(4), [None, "", " \n", "İİstanbul", "a" * 70 + " " + "a" * 71 + " " + "a" * 69 + "b"]
    letters = "abeé×ÿzÀ"
    for _ in range(60):
        word = "".join(draw.choice(letters) for _ in range(draw.choice([1, 2, 3, 5, 7, 63, 64, 65])))
        copies = 300
        while copies:
            texts += [word.capitalize() if draw.random() < 0.3 else word, f"{word}-{word}"] * (copies // 3) + [word] * (copies % 3)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :] or "a", word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]])
            copies //= draw.choice([2, 6, 9])
    draw.shuffle(texts)
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(5)
    for least_length, least_count, ratio in ((1, 1, 5), (2, 3, 2)):
        found = spelling.spelling_variants(frame, least_length, least_count, ratio)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == compared(texts, least_length, least_count, ratio)


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 200_000
    texts = [long] * 6 + [long[1:]] + ["x" * 300_000]
    found = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), least_count=1)
    assert {(r.n, r.n_near, len(r.root)) for r in found.collect()} == {(6, 1, 400_000), (1, 1, 400_000), (1, 0, 300_000)}
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([("one two",)], "text string")).collect() == []
