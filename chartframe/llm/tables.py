"""Intermediate tables, bounded key filters and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.session import fresh_path

FILTER_BITS = 1 << 24


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of executors.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_large(df: DataFrame, kind: str) -> DataFrame:
    """Like ``stored``, for tables that grow with the corpus: joins with them shuffle both sides.

    Ids and hashes take up many times their file size in memory. By the size of its files Spark
    would take such a table for a small one, gather it on the driver and send it to every executor.
    """
    return stored(df, kind).hint("merge")


def likely_members(df: DataFrame, key: str, keys: DataFrame, others: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one column of ``keys``, and a few others.

    The keys are hashed into a bitmap of fixed size (two megabytes), which is broadcast;
    false positives only cost work, so an exact join must follow. Its use is to keep the
    bulk of a large table out of that join's shuffle. ``others`` gives the remaining rows instead.
    """

    def slot(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1

    bits = (
        keys.select(slot(F.col(keys.columns[0])).alias("s"))
        .groupBy(F.bitmap_bucket_number("s").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("_bits"))
    )
    at = F.bitmap_bit_position(slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.shiftright(byte, 0).bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
    return (
        df.withColumn("_at", F.bitmap_bucket_number(slot(F.col(key))))
        .join(F.broadcast(bits), F.col("_at") == F.col("_bucket"), "left" if others else "inner")
        .where(~F.coalesce(hit, F.lit(False)) if others else hit)
        .select(*df.columns)
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): every linked id with its smallest partner.

    Each round sends every node to the neighbour of least hash (or itself) and contracts the
    links accordingly. The order is random with respect to the ids, so chains shrink by a
    constant factor a round. Returns (id, component), component being the smallest id.
    """
    edges = stored_large(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        to = F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(F.col("a"))
        step = stored_large(least.select(F.col("a").alias("node"), to.alias("to")), "steps")
        if roots is None:
            roots = step.select(F.col("node").alias("id"), F.col("to").alias("root"))
        else:
            roots = roots.join(step, F.col("root") == F.col("node"), "left").select("id", F.coalesce("to", "root").alias("root"))
        roots = stored_large(roots, "roots")
        moved = edges.join(step, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b")
        moved = moved.join(step, F.col("b") == F.col("node")).select("a", F.col("to").alias("b"))
        edges = stored_large(moved.where("a <> b").distinct(), "links")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
