"""Token counts and packing, against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from dimstar.llm.byte_bpe import ByteBPE
from dimstar.llm.packing import choose_cuts, pack_documents
from dimstar.llm.token_counts import count_tokens

# Made-up texts: each joins characters on which tokenizers differ about where a word begins.
PARTS = ["a", "word", " ", "  ", "\n", "\t", "é", " ", "　", "▁", "'s", "12", "...", "\r\n", "<s>", "</s>", "<|endoftext|>", "Zebra.", "語", " ", "x y", "\x1f", "\x85", "!"]


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(14))) for _ in range(n)]
    return [None, "", " ", "   ", "\n", " a", "a ", "word " * 9000, "y" * 30_000, *texts]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_whole_texts(spark):
    import sentencepiece

    texts = odd_texts(3000)
    model = tokenizer_file("piece_bpe_32k.model")
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(frame, model).collect()} == expected
    assert count_tokens(frame.limit(0), model).collect() == []


@pytest.mark.parametrize("size", [64, 2048])
def test_pieces_hold_each_id_once(spark, size):
    from tokenizers import Tokenizer

    texts = odd_texts(1500)
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 1, size).collect()
    documents: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: r.start):
        documents.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(texts):
        pieces = documents[i]
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for row in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(row.sequence_id, []).append(row)
    used = []
    for pieces in sequences.values():
        lengths = [p.length for p in pieces]
        assert [p.offset for p in pieces] == np.cumsum([0, *lengths])[:-1].tolist()
        used.append(sum(lengths))
        assert used[-1] <= size
    if size == 2048:
        padding = sum(0 if n.bit_count() == 1 else size - n for n in used)
        assert padding < 0.02 * sum(used)


def test_very_long_white_space():
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    with open(file, "rb") as source:
        encode = ByteBPE(source.read()).encode
    library = Tokenizer.from_file(file)
    for space in (" ", "\n", " \u3000"):
        run = space * (2_000_000 // len(space))
        for text in (run, f"a{run}", f"{run}b", f"a{run}b {run}!{run}<|endoftext|> c"):
            assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_cuts_are_cheapest():
    draw = random.Random(1)
    for _ in range(200):
        places = np.cumsum([draw.randrange(1, 9) for _ in range(draw.randrange(1, 25))])
        penalties = np.array([draw.choice([0, 2, 5]) for _ in places])
        best = {0: 0}
        for place, penalty in zip(places.tolist(), penalties.tolist(), strict=True):
            best[place] = min(c + 12 - (place - p) for p, c in best.items() if place - p <= 12) + penalty
        cuts = choose_cuts(places, penalties, 12)
        cost = dict(zip(places.tolist(), penalties.tolist(), strict=True))
        assert sum(12 - (b - a) + cost[b] for a, b in zip([0, *cuts], cuts)) == best[places[-1]]


def test_empty_table_packs_to_nothing(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"), 1).collect() == []
