"""Formatting of conversations for training on the assistant's replies.

Every assistant turn becomes an example of its own: all preceding turns are its
context, and only that reply is trainable. Turns after the last reply, or a
conversation without one, give one more example in which nothing is trainable, so
that no turn is lost.

A turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. In roles and texts ``&`` is written as ``&amp;`` and ``<|`` as
``&lt;|``; in roles a line feed is ``&#10;``. So no text can end its turn or begin
another, and :func:`unescape` gives the exact text back.

Turns are ordered by number, then role and text, nulls first. Null roles and texts
count as empty, repeated turns stay, and a null conversation id is a conversation.
Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLIES = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    for written, meant in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of the rows ``(conv_id, turn, role, text)``: ``conv_id``,
    ``example`` from 1, ``formatted``, and the trainable code points
    ``loss_start`` (from 0) and ``loss_length``."""
    empty = F.lit("")
    role = F.replace(escape(F.coalesce(turns["role"], empty)), F.lit("\n"), F.lit("&#10;"))
    written = turns.select("conv_id", F.struct(
        turns["turn"], role.alias("role"), escape(F.coalesce(turns["text"], empty)).alias("text")).alias("turn"))
    conversations = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # The number of turns in each example; the last holds all turns.
    ends = F.array_union(
        F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == REPLIES, i + 1)), lambda n: n.isNotNull()),
        F.array(F.size("turns")))
    examples = conversations.select("conv_id", "turns", F.posexplode(ends).alias("example", "n_turns"))
    reply = F.element_at("turns", F.col("n_turns"))
    formatted = F.array_join(F.transform(
        F.slice("turns", 1, F.col("n_turns")),
        lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END))), "")
    length = F.when(reply["role"] == REPLIES, F.char_length(reply["text"])).otherwise(0)
    return (examples.select("conv_id", (F.col("example") + 1).alias("example"), formatted.alias("formatted"),
                            length.cast("long").alias("loss_length"))
            .select("conv_id", "example", "formatted",
                    (F.char_length("formatted") - len(END) - F.col("loss_length")).alias("loss_start"),
                    "loss_length"))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` pairs of a formatted example, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn, i: i > 0)

    def parts(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.char_length(role) + 2,
                           F.char_length(turn) - F.char_length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parts)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its examples: ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (all trainable text in order) and
    ``formatted_chars``."""
    reply = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("text")))).alias("replies"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    read = read.select("conv_id", read_turns(F.col("longest")).alias("turns"),
                       F.array_join("replies.text", "").alias("loss"), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
