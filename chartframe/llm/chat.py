"""Formatting conversations with typed content parts for training.

A turn is a list of parts: text, or a reference to an image, a recording or a document. A
visitor flattens the parts in order. Text is escaped so that it cannot end a turn or start
another; an attachment becomes a numbered placeholder, and its reference and the tokens it
will expand to are recorded. Only the assistant's content is under the loss mask.

    <|start|>role<|text|>content<|end|>

A control string inside a text gets a backslash after its first character, one more if it
has some already, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.llm.arrays import let

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string of this and other chat formats.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
PART = "struct<type:string,text:string,ref:string,tokens:bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2")


def text_part(text: Column) -> Column:
    """A turn's content that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("tokens")).cast(PART))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``parts`` is an array of structs ``type``, ``text``, ``ref`` and ``tokens``; other columns are
    ignored. A part of a type other than text becomes a placeholder, numbered through the
    conversation. Turns are ordered by ``turn``; repeated ones all count, ordered by content.
    Null roles, texts and types are empty, null parts none. Rows without a conversation form
    one of their own.

    Returns ``conv_id``, ``formatted``, ``segments`` (text and whether it is under the loss
    mask; joined they are ``formatted``), ``attachments`` (number, type, ref, tokens) and
    ``expanded_tokens``, the sum of the attachments' tokens.
    """
    none = F.array().cast(f"array<{PART}>")
    parts = F.transform(F.coalesce("parts", none), lambda p: p.cast(PART))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    chats = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    is_text = lambda p: F.coalesce(p["type"], F.lit("")) == "text"

    def visit(state: Column, part: Column) -> Column:
        """Adds one part to (content, attachments seen so far)."""
        n = state["seen"] + F.when(is_text(part), 0).otherwise(1)
        mark = F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(part["type"], F.lit("")), r"[^A-Za-z0-9_]", "_"), F.lit(" "), n.cast("string"), F.lit("|>"))
        content = F.when(is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(mark)
        return F.struct(F.concat(state["content"], F.array(content)).alias("content"), n.alias("seen"))

    counts = F.transform("turns", lambda t: F.size(F.filter(t["parts"], lambda p: ~is_text(p))))

    def segments(before: Column) -> Column:
        def of_turn(t: Column, i: Column) -> Column:
            first = F.struct(F.array().cast("array<string>").alias("content"), F.aggregate(F.slice(before, 1, i), F.lit(0), lambda a, n: a + n).alias("seen"))
            content = F.array_join(F.aggregate(t["parts"], first, visit, lambda s: s["content"]), "")
            piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
            return F.array(
                piece(F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
                piece(content, t["role"] == "assistant"),
                piece(F.lit(END), F.lit(False)),
            )

        return F.flatten(F.transform("turns", of_turn))

    attached = F.filter(F.flatten(F.transform("turns", lambda t: t["parts"])), lambda p: ~is_text(p))
    attachments = F.transform(attached, lambda p, i: F.struct((i + 1).alias("number"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    done = chats.select("conv_id", let(counts, segments).alias("segments"), attachments.alias("attachments"))
    return done.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x["tokens"], F.lit(0))).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, with placeholders left in place."""
    rows = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    halves = lambda x: F.split(F.substring(x, F.lit(len(START) + 1), F.length(x)), r"<\|text\|>")
    return F.transform(rows, lambda x: let(halves(x), lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of text-only conversations, taken from their formatted form.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask.
    """
    chats = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    chats = chats.withColumn("turns", read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
