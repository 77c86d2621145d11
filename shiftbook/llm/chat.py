"""Chat formatting: one training example for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The template writes ``<|turn|>role<|says|>text<|end|>`` for each turn.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What a tokenizer could take for control: ``<|``, ``<s>``, ``</s>``,
#: ``[INST]`` and ``[/INST]``, also where marks were put into them before.
CONTROL = r"([<\[])(!*)(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Puts one ``!`` after the first character of each control string."""
    return F.regexp_replace(text, CONTROL, "$1!$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace("(!*)", "!(!*)"), "$1$2")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """``conversations`` as examples that train one assistant reply each.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, then role and text, and a null
    role or text is empty. Each assistant turn gives an example: ``context``
    holds all turns before it and the opening of its own, ``reply`` its text
    and the end mark. Only the reply's text is trainable, ``reply_chars`` long.
    Turns after the last assistant turn give one more example without a reply,
    so that no turn is lost. ``example`` counts a conversation's examples from
    0 by the place of their last turn.
    """
    blank = F.lit("")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    parts = whole.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("is_reply"),
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))).alias("openings"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"),
    )
    count = F.size("texts")
    last = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("is_reply", i) | (i == count))
    examples = parts.select("*", F.posexplode(last).alias("example", "last"))
    before = F.zip_with(
        F.slice("openings", 1, F.col("last") - 1),
        F.slice("texts", 1, F.col("last") - 1),
        lambda opening, text: F.concat(opening, text, F.lit(END)),
    )
    opening, text = F.element_at("openings", F.col("last")), F.element_at("texts", F.col("last"))
    trains = F.element_at("is_reply", F.col("last"))
    return examples.select(
        "conv_id",
        "example",
        F.concat(F.array_join(before, ""), opening, F.when(trains, "").otherwise(F.concat(text, F.lit(END)))).alias("context"),
        F.when(trains, F.concat(text, F.lit(END))).alias("reply"),
        F.when(trains, F.length(text)).alias("reply_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, SAYS, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` all trainable text without anything between.
    """
    formatted = F.concat("context", F.coalesce("reply", F.lit("")))
    loss = unescape(F.substring(F.col("reply"), F.lit(1), F.col("reply_chars")))
    found = examples.groupBy("conv_id").agg(
        F.max_by(formatted, "example").alias("longest"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", loss.alias("loss"))))).alias("losses"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    turns, losses = read_turns(F.col("longest")), F.array_join(F.transform("losses", lambda x: x["loss"]), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select("conv_id", turns.alias("turns"), losses.alias("loss"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
