"""Training examples from conversations: one per assistant turn, with all turns before it.

In each example only the last reply is trainable; a loss mask gives its place in the text.
Turns are marked by control strings. The same strings inside a text are escaped, and
``read_examples`` gives back the exact turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_LINE_BREAK = "<|n|>"


def escape(text: Column) -> Column:
    """The text without ``<|``: a backslash goes before the bar, also where some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_examples(turns: DataFrame, trainable: str = "assistant") -> DataFrame:
    """Examples from a table of turns: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.

    Returns per example ``conv_id``, ``n_turns``, ``text``, and ``loss_start`` and ``loss_chars``,
    the place of the trainable reply in code points. Turns after the last reply are kept too: the
    whole conversation is then a last example that trains nothing (``loss_chars`` null).

    Turns are ordered by ``turn``, ties by role and text, nulls first. Null roles and texts count as
    empty, repeated rows as repeated turns, and rows without a ``conv_id`` as one conversation. An
    empty table gives no examples. A conversation, with every prefix of it, is built within one task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(_LINE_BREAK)), F.lit("\n"))
    marked = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body")).alias("turn"))
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (F.element_at("turns", i)["role"] == trainable))
    formatted = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    example = whole.select("conv_id", "turns", formatted.alias("formatted"), F.explode(ends).alias("n_turns"))
    reply = F.element_at("turns", F.col("n_turns"))
    before = F.array_join(F.slice("formatted", F.lit(1), F.col("n_turns") - 1), "")
    trains = reply["role"] == trainable
    return example.select(
        "conv_id", "n_turns", F.concat(before, F.element_at("formatted", F.col("n_turns"))).alias("text"),
        F.when(trains, F.length(before) + F.length(reply["head"])).alias("loss_start"),
        F.when(trains, F.length(reply["body"])).alias("loss_chars"))


def read_examples(examples: DataFrame) -> DataFrame:
    """The examples with what their text says: ``turns`` (role and text each) and ``reply``, the text under the loss mask."""
    pieces = F.split("text", r"<\|im_end\|>\n", -1)
    turn = lambda x: F.struct(
        unescape(F.replace(F.substring(x, F.lit(len(START) + 1), F.instr(x, "\n") - len(START) - 1), F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(x, F.instr(x, "\n") + 1, F.length(x))).alias("text"))
    return examples.withColumns({
        "turns": F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn),
        "reply": unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))})


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trained text and size.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed for each turn) come from the
    longest example, ``loss_chars`` and ``loss_sha256`` from all replies in order, and
    ``formatted_chars`` counts the code points of all examples.
    """
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = read_examples(examples).select(
        "conv_id", F.size("turns").cast("long").alias("n"), F.sha2(spoken, 256).alias("sha"), "reply", F.length("text").alias("chars"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("n", "reply")))), lambda r: r["reply"]), "")
    return found.groupBy("conv_id").agg(
        F.max("n").alias("n_turns"), F.max_by("sha", "n").alias("turns_sha256"), replies.alias("loss"), F.sum("chars").alias("formatted_chars")
    ).select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
