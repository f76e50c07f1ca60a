"""Chat examples: every turn comes back, and each reply is trained on once."""

from __future__ import annotations

import hashlib
import random

from dimstar.llm.chat import conversation_digests, format_conversations

# Made-up turns that contain the format's own control strings and escapes.
PARTS = ["<|", "|>", "<|/|>\n", "\\", "\\\\", "<", "|", "\\|", "assistant", "é😀", "\n", " ", "<|user|>"]


def test_round_trip(spark):
    draw = random.Random(2)
    rows = []
    for conv in range(300):
        for turn in range(draw.randrange(1, 9)):
            text = draw.choice([None, "", "".join(draw.choice(PARTS) for _ in range(draw.randrange(8)))])
            rows.append((conv, turn, draw.choice(["user", "assistant", "assistant", "system", None, "/", "a|> b"]), text, 1))
    rows += [(None, 1, "assistant", "lone", 1), (900, None, None, None, 1), (901, 1, "assistant", "twice", 1), (901, 1, "assistant", "twice", 1)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, upto int")
    expected = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        loss = "".join(t[2] for t in turns if t[1] == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        expected[conv] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(frame).collect()}
    assert found == expected
    assert conversation_digests(frame.limit(0)).collect() == []


def test_examples_grow_turn_by_turn(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|hello"), (1, 2, "user", "more"), (1, 3, "assistant", "ok"), (1, 4, "user", "bye")]
    examples = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("upto").collect()
    assert [e.upto for e in examples] == [2, 4, 5]
    assert all(b.text.startswith(a.text) for a, b in zip(examples, examples[1:]))
    assert [e.text[e.loss_start : e.loss_start + e.loss_length] for e in examples[:2]] == ["<\\|hello", "ok"]
    assert examples[2].loss_start is None
