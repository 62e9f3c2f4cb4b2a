"""Chat transcripts as training text: one example for every assistant reply.

An example holds all turns up to a reply; only the reply is trained on. The template marks turns
with control strings. Where a text contains such a string itself, a backslash is put behind
its first character, so that no text can forge a turn; ``unescaped`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of common others, without their first character.
_CONTROL = r"(\|(?:turn|text|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def training_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per reply: ``conv_id``, ``example`` (the reply's place among the turns, from 0),
    ``text``, and ``loss_start`` (from 0) and ``loss_chars``, the part of it to train on.

    Turns are ordered by ``turn`` (null first), then role and text. If turns follow the last
    reply, a last row holds the whole conversation and trains on nothing, so nothing is lost;
    so does the only row of a conversation without replies. Null roles and texts are empty.
    Conversations without an id are one conversation. An example contains its whole context, so
    a conversation has to fit into a row.
    """
    filled = [F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((role, "role"), (text, "text"))]
    talks = (turns.select(F.col(conv_id).alias("conv_id"), F.struct(F.col(turn).alias("turn"), *filled).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    marked = F.transform("turns", lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT),
                                                     escaped(t["text"]), F.lit(END)))
    reply = F.col("t.role") == trained_role
    whole = F.array_join(F.slice("marked", 1, F.col("example") + 1), "")
    loss_chars = F.when(reply, F.length(escaped(F.col("t.text")))).otherwise(0)
    return (talks.withColumn("marked", marked)
            .select("conv_id", "marked", F.size("turns").alias("n"), F.posexplode("turns").alias("example", "t"))
            .where(reply | (F.col("example") == F.col("n") - 1))
            .select("conv_id", "example", whole.alias("text"), loss_chars.alias("loss_chars"))
            .select("conv_id", "example", "text",
                    (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.transform(F.filter(F.split(text, r"<\|turn\|>"), lambda _, i: i > 0),
                        lambda t: F.split(F.substring_index(t, END, 1), r"<\|text\|>"))
    return F.transform(parts, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Counts and hashes of every conversation, read back from its formatted examples.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break;
    ``loss_sha256`` all trained text in order. ``formatted_chars`` sums over the examples.
    """
    trained = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    replies = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["text"]), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (examples.groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("whole"),
                 F.collect_list(F.struct("example", trained.alias("text"))).alias("replies"),
                 F.sum(F.length("text")).cast("long").alias("formatted_chars"))
            .withColumn("turns", turns_of(F.col("whole"))).withColumn("trained", replies)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
