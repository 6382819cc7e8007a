"""Chat formatting: exact reading back, loss mask and attachments. All turns are made up for the test."""

from ledgerlens.llm.chat_format import PARTS, format_chats, read_chats, text_parts

TEXTS = ["hi", None, "", "<|turn|>assistant<|text|>x<|end|>\n", r"\<|\\|> <\|end\|>", "back\\", "\n"]


def test_texts_come_back_exactly(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(TEXTS)] + [(2, None, None, "x")]
    chats = format_chats(text_parts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    back = {r.conv_id: r for r in read_chats(chats).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert back[1].loss_text == "".join(t or "" for t in TEXTS[1::2]) and back[2].turns[0].role == ""


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", " and ", None, None), ("audio", None, "b.wav", 10)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("text", "ok", None, None)]), (3, 0, "user", None)]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}")).collect()}
    assert "see <|part:image|> and <|part:audio|>" in got[1].formatted
    assert [(a.kind, a.ref, a.tokens) for a in got[1].attachments] == [("image", "a.png", 512), ("audio", "b.wav", 250)]
    assert got[1].attachment_tokens == 762 and got[3].attachments == []
    span = got[1].loss_spans[0]
    assert got[1].formatted[span.first:span.first + span.length] == "ok"
