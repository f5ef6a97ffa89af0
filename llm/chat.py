"""Conversations as training strings, with a mask of the characters to learn from.

``format_chats`` writes each conversation as one string. A block opens with
``<|turn|>``, the role and ``<|text|>``; later texts of the same role follow
after another ``<|text|>``; ``<|end|>`` closes it:

    <|turn|>user<|text|>Hi<|text|>Are you there?<|end|><|turn|>assistant<|text|>Yes.<|end|>

A text may hold these marks itself. All marks begin with ``<|``, so escaping
puts one backslash more between a ``<`` and a ``|`` that have nothing but
backslashes between them. Other texts stay as they are, and taking one
backslash out again restores every text.

Everything is a Spark expression; each conversation is one output row, so
its turns meet in one place by nature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Keep ``text`` from being read as a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, nulls first; turns with the
    same number by role, then text, so repeated rows stay and reruns agree.
    Null roles and texts count as empty. Rows without a ``conv_id`` form one
    conversation. An empty table gives an empty result.

    ``loss_mask`` covers ``formatted`` from its start as runs of ``chars``
    code points; ``learn`` is true for the texts of the role ``learn_from``.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # a block starts where the role differs from the turn before
    starts = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )
    chats = chats.withColumn("starts", starts)
    blocks = F.transform(
        "starts",
        lambda start, k: F.struct(
            F.get("turns", start - 1)["role"].alias("role"),
            F.transform(
                F.slice("turns", start, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start),
                lambda t: escape(t["text"]),
            ).alias("texts"),
        ),
    )
    chats = chats.withColumn("blocks", blocks)
    formatted = F.array_join(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.lit(TURN), escape(b["role"]), F.lit(TEXT), F.array_join(b["texts"], TEXT), F.lit(END)
            ),
        ),
        "",
    )
    run = lambda chars, learn: F.struct(chars.cast("int").alias("chars"), learn.alias("learn"))
    mask = F.flatten(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.array(run(F.length(escape(b["role"])) + len(TURN), F.lit(False))),
                F.flatten(
                    F.transform(
                        b["texts"],
                        lambda text: F.array(
                            run(F.lit(len(TEXT)), F.lit(False)), run(F.length(text), b["role"] == learn_from)
                        ),
                    )
                ),
                F.array(run(F.lit(len(END)), F.lit(False))),
            ),
        )
    )
    return chats.select("conv_id", formatted.alias("formatted"), mask.alias("loss_mask"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns``, ``learned``.

    ``turns`` is an array of (role, text) as they were given. ``learned`` has
    the texts under the loss mask, each unescaped.
    """
    blocks = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda b: b != "")
    turns = F.flatten(
        F.transform(
            F.transform(blocks, lambda b: F.split(b, r"<\|text\|>", -1)),
            lambda parts: F.transform(
                F.slice(parts, F.lit(2), F.size(parts) - 1),
                lambda text: F.struct(
                    unescape(F.substring(F.get(parts, F.lit(0)), len(TURN) + 1, 2**31 - 1)).alias("role"),
                    unescape(text).alias("text"),
                ),
            ),
        )
    )
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    learned = F.aggregate(
        "loss_mask",
        begun,
        lambda s, m: F.struct(
            (s["at"] + m["chars"]).alias("at"),
            F.when(
                m["learn"],
                F.concat(s["texts"], F.array(unescape(F.substr(F.col("formatted"), s["at"] + 1, m["chars"])))),
            )
            .otherwise(s["texts"])
            .alias("texts"),
        ),
        lambda s: s["texts"],
    )
    return chats.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars``, ``loss_sha256`` (the texts under the
    loss mask, joined) and ``formatted_chars``. Equal digests of two runs, or
    of the source and the result, show that no turn was changed.
    """
    read = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
