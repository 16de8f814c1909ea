"""Chat transcripts as training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are context and only
its text may be learnt from. A conversation that does not end with a reply gives one more
example without a reply, so that no turn is lost. Turns are written as

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are escaped (a backslash enters every ``<|``), so a text cannot
open or close a turn, and ``unescaped`` restores it exactly.

Turns are ordered by number, then role, then text; repeated rows stay. A missing role or text
is empty. Turns without a conversation id are one conversation. A conversation is put
together in one task, since its last example holds all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can be read."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text, loss_start, loss_end) per example.

    ``text`` holds the first ``n_turns`` turns. The characters from ``loss_start`` up to
    ``loss_end`` are the reply; both are NULL in an example without one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), head.alias("head"), escaped(text).alias("body"))
    turn = F.struct("turn", "role", "text", F.concat("head", "body", F.lit(END)).alias("all"), F.length("head").alias("before"), F.length("body").alias("size"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns")))
    parts = whole.select("conv_id", "turns", F.explode(ends).alias("n_turns"))
    last = F.get("turns", F.col("n_turns") - 1)
    parts = parts.select(
        "conv_id", "n_turns", last.alias("last"),
        F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n_turns")), lambda t: t["all"]), "").alias("text"),
    )
    start = F.when(F.col("last.role") == "assistant", F.length("text") - F.length("last.all") + F.col("last.before"))
    return parts.select("conv_id", "n_turns", "text", start.alias("loss_start"), (start + F.col("last.size")).alias("loss_end"))


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) that an example's text holds."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")

    def read(turn: Column) -> Column:
        rest = F.substring(turn, len(START) + 1, 2**31 - 1)
        role = F.substring_index(rest, "\n", 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescaped(rest.substr(F.length(role) + 2, F.length(rest))).alias("text"),
        )

    return F.transform(turns, read)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: per conversation the digests of its turns and of all text that is learnt from."""
    reply = F.when(F.col("loss_start").isNotNull(), unescaped(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.array_sort(F.collect_list(F.when(reply.isNotNull(), F.struct("n_turns", reply.alias("text"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    read = read.select("conv_id", "formatted_chars", parsed_turns(F.col("whole")).alias("turns"), F.array_join(F.col("replies.text"), "").alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )
