"""Quality rules on documents: repetition inside a text and boilerplate across a host.

A line is boilerplate on a host if too many different documents of that host carry it. Such
lines are removed, and a document that loses most of its words is rejected. Lines are
compared by a hash of their normal form: lower case, single spaces and, in lines that hold
letters, digits as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.arrays import WHITE_SPACE, let, positions, words
from chartframe.llm.tables import stored
from chartframe.sources.tables import read_table

SYMBOLS = "#*$%&|<>"


def repeated_words(tokens: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]).eqNullSafe(True) | (F.get(s, k + 1)["h"] == x["h"]).eqNullSafe(True)),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, first, lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")), lambda a: a["n"])

    def windows(w: Column) -> Column:
        return F.transform(positions(F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    distinct = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    return let(tokens, lambda w: let(windows(w), distinct)).cast("long")


def text_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def line_hash(line: Column) -> Column:
    plain = F.when(line.rlike(r"\p{L}"), F.regexp_replace(F.lower(line), r"\d", "0")).otherwise(line)
    return F.xxhash64(F.trim(F.regexp_replace(plain, WHITE_SPACE, " ")))


def base_rules(docs: DataFrame) -> DataFrame:
    """Adds counts of words, symbols and repetition, and whether they fail the base rules."""
    text = F.coalesce("text", F.lit(""))
    lines = let(text_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counts = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    return (
        docs.withColumn("_words", counts)
        .withColumns(
            {
                "n_words": F.col("_words.n"),
                "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": lines.cast("long"),
                "n_repeat_words": F.col("_words.repeated"),
            }
        )
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .drop("_words")
    )


def line_rules(docs: DataFrame, least_documents: int = 20, host_share: float = 0.01, least_left: float = 0.5) -> DataFrame:
    """Applies the base rules and removes lines that are frequent on a host.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the host); other columns are ignored. A
    line is removed if more than ``least_documents`` different texts of its host have it, and
    more than ``host_share`` of them. A document is kept if it passes the base rules and
    ``least_left`` of its words remain. Null texts are empty and fail; null hosts are one host;
    repeated rows are judged alike and count as one document.

    Returns a row per input row: ``doc_id``, ``source``, the base columns, ``removed_words``,
    ``kept`` and ``clean_text``, the text without the removed lines.
    """
    docs = docs.select("doc_id", "text", "source")
    text = F.col("text")
    lines = F.transform(text_lines(text), lambda x: F.struct(line_hash(x).alias("line"), F.size(words(x)).alias("words")))
    rows = docs.select(F.xxhash64("source").alias("host"), F.xxhash64("text").alias("body"), F.posexplode(lines).alias("at", "found"))
    rows = stored(rows.select("host", "body", "at", "found.*").distinct(), "lines")
    sizes = rows.groupBy("host").agg(F.count_distinct("body").alias("documents"))
    often = rows.groupBy("host", "line").agg(F.count_distinct("body").alias("n")).where(F.col("n") > least_documents)
    often = often.join(sizes, "host").where(F.col("n") > host_share * F.col("documents")).select("host", "line")
    lost = rows.join(often, ["host", "line"]).groupBy("host", "body").agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))

    judged = base_rules(docs).withColumns({"host": F.xxhash64("source"), "body": F.xxhash64("text")})
    judged = judged.join(lost, ["host", "body"], "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    left = F.col("n_words") - F.col("removed_words")
    keeps = lambda x: ~F.coalesce(F.array_contains(F.col("removed_lines"), line_hash(x)), F.lit(False))
    return judged.withColumns(
        {
            "kept": ~F.col("base_failed") & (left >= least_left * F.col("n_words")),
            "clean_text": F.array_join(F.filter(F.split("text", "\n"), keeps), "\n"),
        }
    ).drop("host", "body", "text", "removed_lines")


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and verdict of every document."""
    judged = line_rules(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")
