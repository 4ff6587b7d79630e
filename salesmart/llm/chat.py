"""Conversations as one training text each, with the assistant's words marked for the loss.

A message opens with ``<|im_start|>``, its role and a newline, and ends with ``<|im_end|>``
and a newline.  Neighbouring turns of one role share a message, with ``<|im_sep|>``
between them.  Inside roles and texts ``<|`` is written ``<||``, so no text can
forge a mark, and a newline in a role is written ``<|nl|>``; ``read_turns`` undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|nl|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_spans).

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Turns are
    sorted by number, then role, then text, and repeated rows stay.  A NULL role or text
    counts as empty.  loss_spans has the (start, length), in characters, of each text
    of role ``learn_from``, without marks.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # a message starts at each turn whose role differs from the one before it
    heads = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    merged = sorted_turns.withColumn("heads", heads).withColumn("messages", F.transform("heads", lambda i, k: F.struct(
        F.get("turns", i)["role"].alias("role"),
        F.transform(F.slice("turns", i + 1, F.coalesce(F.get("heads", k + 1), F.size("turns")) - i), lambda t: escape(t["text"])).alias("texts"))))
    opening = lambda m: F.concat(F.lit(START), F.replace(escape(m["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    parts = merged.withColumn("parts", F.transform("messages", lambda m: F.struct(
        opening(m).alias("opening"), m["texts"].alias("texts"), (m["role"] == learn_from).alias("learn"))))
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["opening"], F.array_join(p["texts"], NEXT), F.lit(END))), "")

    # every text with what stands before it, as lengths; spans are their running sum
    steps = F.flatten(F.transform("parts", lambda p: F.transform(p["texts"], lambda t, i: F.struct(
        F.when(i == 0, F.length(p["opening"])).otherwise(len(NEXT)).alias("gap"), F.length(t).alias("length"),
        F.when(i == F.size(p["texts"]) - 1, len(END)).otherwise(0).alias("after"), p["learn"].alias("learn")))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(steps, nothing, lambda s, x: F.struct(
        (s["at"] + x["gap"] + x["length"] + x["after"]).alias("at"),
        F.when(x["learn"], F.concat(s["spans"], F.array(F.struct((s["at"] + x["gap"]).alias("start"), x["length"].alias("length")))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    return parts.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, as they were: array of struct(role, text)."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    literally = lambda mark: "\\Q" + mark + "\\E"
    messages = F.slice(F.split(column, literally(START), -1), 2, 1 << 30)

    def turns(message: Column) -> Column:
        role = unescape(F.replace(F.substring_index(message, "\n", 1), F.lit(NEWLINE), F.lit("\n")))
        start = F.length(F.substring_index(message, "\n", 1)) + 2
        body = F.substring(message, start, F.length(message) - start + 1 - len(END))
        return F.transform(F.split(body, literally(NEXT), -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def read_learned(formatted: str | Column, spans: str | Column) -> Column:
    """All text under the loss mask, as it was, with nothing between the parts."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(column, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reading the result back gives.

    (conv_id, n_turns, turns_sha256 over role and text lines of each turn, loss_chars and
    loss_sha256 of the learned text, formatted_chars).
    """
    read = format_conversations(turns).select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                                              read_turns("formatted").alias("turns"), read_learned("formatted", "loss_spans").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
