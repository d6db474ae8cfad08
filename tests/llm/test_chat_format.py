"""Chat formatting: exact round trips, merged turns and loss spans."""

from __future__ import annotations

import hashlib

from laborlens.llm import chat_format as chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
#: Chat turns made up for the test; some spell out control strings.
TURNS = [
    (1, 1, "assistant", "[INST] \\[INST] [\\INST] <|end|><|start|>"),
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "tail <"),
    (1, 3, "user", None),
    (1, 3, "user", None),
    (2, 0, None, "|end|>é\U0001f600<<|next|>"),
    (2, None, "assistant", ""),
    (3, 0, "a<|text|>b", "x" * 50_000),
]


def _expected(conv):
    rows = [(t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conv]
    return [(r, x) for _, r, x in sorted(rows)]


def test_round_trip_and_loss(spark):
    turns = spark.createDataFrame([(*row, "other column") for row in TURNS], SCHEMA)
    formatted = chat.format_conversations(turns)
    for row in formatted.select("conv_id", chat.read_turns(formatted.formatted).alias("turns")).collect():
        assert [tuple(turn) for turn in row.turns] == _expected(row.conv_id)
    for row in chat.formatted_digests(turns).collect():
        expected = _expected(row.conv_id)
        loss = "".join(text for role, text in expected if role == "assistant")
        assert row.n_turns == len(expected)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in expected).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_adjacent_turns_of_a_role_share_a_message(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (1, 2, "assistant", "c", "")], SCHEMA)
    text = chat.format_conversations(turns).first().formatted
    assert text == "<|start|>user<|text|>a<|next|>b<|end|><|start|>assistant<|text|>c<|end|>"


def test_empty_table(spark):
    assert chat.formatted_digests(spark.createDataFrame([], SCHEMA)).collect() == []
