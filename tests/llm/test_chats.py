"""Formatted chats read back as they were; all chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventlens.llm import chats

TURNS = "conv_id long, turn long, role string, text string, piece string"


def test_neighbouring_turns_share_one_mark(spark):
    rows = [(1, 2, "assistant", "b", ""), (1, 0, "user", "a </turn>", ""), (1, 1, "assistant", None, ""), (None, 0, "user", "x", "")]
    row, = chats.format_chats(spark.createDataFrame(rows, TURNS)).collect()
    assert row.text == "<turn user>a <\\/turn></turn>\n<turn assistant><turn>b</turn>\n"
    assert [row.text[s.start:s.start + s.length] for s in row.loss] == ["", "b"]


@pytest.mark.parametrize("piece_turns", [3, 256])
def test_chats_come_back(spark, piece_turns):
    rng = random.Random(7)
    pieces = ["<turn>", "</turn>\n", "\\", "<", "<\\turn", "<turn user>", "turn", "é", "😀", "\n", " ", "ok", "/"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 12)):
            text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
            rows.append((conv, turn - 2, rng.choice(["user", "assistant", "a tool>", "", None]), text, "x"))
    rows += [(50, None, "user", "first", ""), (50, 0, "user", "x" * 100_000, ""), (50, 0, "assistant", None, ""),
             (50, 0, "user", "x" * 100_000, "")]
    formatted = chats.format_chats(spark.createDataFrame(rows, TURNS).repartition(7), piece_turns=piece_turns)
    whole = {}
    for r in formatted.orderBy("conv_id", "piece").collect():
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.text
    got = {r.conv_id: r for r in chats.summarize_chats(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((-99 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        turns = [turn[1:] for turn in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert list(chats.read_piece(whole[conv])) == turns
        assert whole[conv].count("<turn ") == sum(i == 0 or turns[i - 1][0] != turns[i][0] for i in range(len(turns)))
        r = got[conv]
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(turns), len(loss), len(whole[conv]))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_no_turns_no_text(spark):
    none = chats.format_chats(spark.createDataFrame([], TURNS))
    assert none.count() == 0 and chats.summarize_chats(none).count() == 0
