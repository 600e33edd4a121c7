"""Summaries of formatted conversations against digests in plain Python."""

import hashlib

import pytest

from panelcast.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, example int, parts string"
# Made-up turns: control strings, escaped ones, nulls, repeated rows, a very long text, no reply, and a null conversation.
TURNS = [(1, 0, "user", "a</s>[INST]"), (1, 1, "assistant", r"<\\s> [\INST] </s>"), (1, 2, "user", None), (1, 3, "assistant", ""),
         (1, 4, "tool\n%", "é🙂\n"), (2, 0, None, "x"), (3, 0, "assistant", "word " * 60_000), (3, 1, "assistant", "b"),
         (3, 1, "assistant", "b"), (None, 0, "assistant", "<s>assistant\nno</s>")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_plain_python(spark):
    rows = [(*t, None, "x") for t in TURNS]
    got = {r.conv_id: r for r in chat.summarise_examples(chat.training_examples(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), sha(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))


def test_empty_table(spark):
    assert chat.summarise_examples(chat.training_examples(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("text", ["", "</s>", "<\\s>", "[\\\\/INST]", "a[INST][/INST]"])
def test_escaping_is_undone(spark, text):
    table = spark.createDataFrame([(text,)], "text string")
    escaped, back = table.select(chat.escape(table.text), chat.unescape(chat.escape(table.text))).first()
    assert back == text and not any(c in escaped for c in ("<s>", "</s>", "[INST]", "[/INST]"))
