"""Chat formatting: exact round trips, masks and attachments.  All turns are made up."""

from __future__ import annotations

import hashlib
from itertools import product

from pyspark.sql import functions as F

from tradewind.llm import chat_format as chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, conversation string"


def test_texts_full_of_marks_come_back(spark):
    bits = ["<", "[", "\\", *chat.CONTROL, "/s>", "TURN]", "<\\/s>", "[\\\\INST]", "é😀"]
    texts = ["".join(p) for n in (1, 2) for p in product(bits, repeat=n)] + ["", "<" * 5000]
    rows = [(i, 0, t, t, "x") for i, t in enumerate(texts)]
    formatted = chat.format_messages(spark.createDataFrame(rows, SCHEMA), chat.text_content())
    for r in formatted.collect():
        assert chat.read_turns(r.formatted) == [(texts[r.conv_id], texts[r.conv_id])]


def test_digests_of_conversations(spark):
    rows = [
        (1, 1, "assistant", "yes </s>", "x"), (1, 0, "user", "ok?", "x"), (1, 2, "assistant", "äh", "x"),
        (2, None, None, None, None), (2, 0, "user", "same", "x"), (2, 0, "user", "same", "x"),
    ]
    found = chat.conversation_digests(chat.format_messages(spark.createDataFrame(rows, SCHEMA), chat.text_content()))
    got = {r.conv_id: r for r in found.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\nok?\nassistant\nyes </s>\nassistant\näh\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 10, sha("yes </s>äh"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (3, sha("\n\nuser\nsame\nuser\nsame\n"), 0)
    assert chat.conversation_digests(chat.format_messages(spark.createDataFrame([], SCHEMA), chat.text_content())).count() == 0


def test_parts_become_placeholders_in_order(spark):
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, ref, width, height, seconds, pages)

    content = [
        part("text", "See <image>: "), part("image", ref="a.png", width=28, height=15), part("audio", ref="b.wav", seconds=1.5),
        part("document", ref="c.pdf", pages=2), part(None, " end"), part("image"),
    ]
    rows = spark.createDataFrame([(1, 0, "assistant", content), (1, 1, "user", None)], f"conv_id int, turn int, role string, content {chat.CONTENT}")
    first, second = chat.format_messages(rows, F.col("content")).orderBy("turn").collect()
    said = "See <\\image>: <image><audio><document> end<image>"
    assert first.formatted == f"[TURN]assistant[SAYS]{said}</s>"
    assert first.formatted[first.loss_start : first.loss_end] == said
    assert [tuple(a) for a in first.attachments] == [(0, "a.png", 4), (1, "b.wav", 38), (2, "c.pdf", 512), (3, None, 0)]
    assert (first.attached_tokens, second.attached_tokens, second.attachments) == (554, 0, [])
    assert second.formatted == "[TURN]user[SAYS]</s>" and second.loss_start is None
