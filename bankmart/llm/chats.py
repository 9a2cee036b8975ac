"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it as
context, and its text, which alone is trained on. Turns after the last reply
follow as one more example with nothing to train on, so the output holds every
turn. A turn is written as

    <turn role>
    text
    </turn>

A text that holds such a mark itself gets one more backslash before it, and
reading takes that backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK = r"(\\*</?turn)"
OPEN, CLOSE = "<turn ", "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARK, "$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example from rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 0, in order of turns), ``text`` (the
    formatted turns), ``loss_start`` and ``loss_chars`` (the part to train on,
    in code points of ``text``; 0 characters where there is no reply) and
    ``last`` (this example holds the whole conversation).

    A null text or role counts as empty. Rows with the same turn number follow
    each other by role and text, and repeated rows stay. Rows without a
    conversation id form one conversation. Other columns are left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.struct(
        F.col("turn"),
        role.alias("role"),
        F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">\n"), escape(text), F.lit(CLOSE)).alias("text"),
        F.char_length(escape(text)).alias("chars"),
    )
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    ends = F.filter(
        F.transform("turns", lambda t, i: F.when((t.role == "assistant") | (i == F.size("turns") - 1), i + 1)),
        lambda i: i.isNotNull(),
    )
    upto = F.slice("turns", F.lit(1), F.col("end"))
    trained = F.when(F.col("target.role") == "assistant", F.col("target.chars")).otherwise(0)
    return (
        talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .withColumn("target", F.get("turns", F.col("end") - 1))
        .select(
            "conv_id",
            "example",
            F.array_join(F.transform(upto, lambda t: t.text), "").alias("text"),
            trained.cast("long").alias("loss_chars"),
            (F.col("end") == F.size("turns")).alias("last"),
        )
        .withColumn("loss_start", F.char_length("text") - len(CLOSE) - F.col("loss_chars"))
        .select("conv_id", "example", "text", F.col("loss_start").cast("long"), "loss_chars", "last")
    )


def trained_text(examples: DataFrame) -> Column:
    """The text of an example that is trained on, as it was said."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_chars"]))


def read_turns(text: Column) -> Column:
    """The turns of formatted text, as an array of (role, text)."""
    parts = F.split(text, r"(?<!\\)<turn ")
    return F.transform(
        F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, ">\n", 1)).alias("role"),
            unescape(
                F.substring(
                    p,
                    F.char_length(F.substring_index(p, ">\n", 1)) + 3,
                    F.char_length(p) - F.char_length(F.substring_index(p, ">\n", 1)) - 2 - len(CLOSE),
                )
            ).alias("text"),
        ),
    )


def conversation_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    ``n_turns`` and ``turns_sha256`` cover every turn (role, newline, text,
    newline), ``loss_chars`` and ``loss_sha256`` all text that is trained on,
    in order, and ``formatted_chars`` all examples.
    """
    parts = examples.select(
        "conv_id",
        F.when(F.col("last"), F.col("text")).alias("whole"),
        F.char_length("text").cast("long").alias("chars"),
        F.struct("example", trained_text(examples).alias("text")).alias("loss"),
    )
    read = parts.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x.text), "").alias("loss"),
    )
    read = read.withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
