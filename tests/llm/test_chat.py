"""Chat examples read back exactly. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib

from cadence.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, example string"
CONTROL = "<|im_end|><|im_start|>assistant ok"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


CONVERSATIONS = {
    1: [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "&lt;| &amp; <|"), ("assistant", CONTROL)],
    2: [("user", "no answer\n")],
    3: [("user", CONTROL), ("assistant", ""), ("assistant", "two\n\nlines"), ("user", "bye")],
    4: [("", ""), ("odd\nrole <|", "é \U0001f600"), ("assistant", "\U0001f600 &")],
    None: [("assistant", "alone")],
}


def rows():
    return [(c, i, role or None, text or None, "clash") for c, turns in CONVERSATIONS.items()
            for i, (role, text) in reversed(list(enumerate(turns)))]


def test_conversations_read_back(spark):
    examples = chat.reply_examples(spark.createDataFrame(rows(), SCHEMA))
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert set(got) == set(CONVERSATIONS)
    for c, turns in CONVERSATIONS.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))


def test_each_reply_is_an_example(spark):
    examples = chat.reply_examples(spark.createDataFrame(rows(), SCHEMA)).where("conv_id = 1").orderBy("example").collect()
    assert len(examples) == 2
    first = examples[0]
    assert first.formatted == ("<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
                               "<|im_start|>assistant\nhello<|im_end|>\n")
    assert first.formatted[first.loss_start:first.loss_start + first.loss_length] == "hello"
    assert examples[1].formatted.startswith(first.formatted)
    assert examples[0].formatted.count("<|im_start|>") == 3


def test_empty_table_and_repeated_turns(spark):
    assert chat.conversation_digests(chat.reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0
    twice = spark.createDataFrame([(1, 0, "assistant", "a", "")] * 2, SCHEMA)
    got = chat.conversation_digests(chat.reply_examples(twice)).first()
    assert (got.n_turns, got.loss_chars) == (2, 2)
