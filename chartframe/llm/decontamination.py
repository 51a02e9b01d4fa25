"""Finding benchmark items inside documents.

Items are short and documents can be long, so what counts is containment: the share of an
item's distinct five-word shingles that occur in the document. Items are partitioned by size.
Each partition keeps a bottom-k MinHash sketch per item, its k smallest shingle hashes, with
k just above the number of shingles that an item of that size may miss. A document that
contains an item then holds at least one shingle of its sketch, so the search misses
nothing. Exact containment decides on the documents found. An item of fewer than five words
is searched by its whole word sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.arrays import let, positions
from chartframe.llm.tables import likely_members, stored
from chartframe.sources.tables import read_table

WORDS = 5
#: Items searched at a time; their shingles are broadcast.
BLOCK_ITEMS = 20_000


def shingles(text: Column, shorter: tuple[int, ...] = ()) -> Column:
    """Distinct hashes of all runs of five words: lower-cased letters and digits.

    ``shorter`` adds the runs of these sizes too.
    """

    def of_size(w: Column, n: int) -> Column:
        return F.transform(positions(F.size(w) - n + 1), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(n))))

    runs = lambda w: F.concat(*(of_size(w, n) for n in (WORDS, *shorter)))
    return F.array_distinct(let(F.split(plain(text), " "), runs))


def plain(text: Column) -> Column:
    """Lower-cased letters and digits, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def word_count(text: Column) -> Column:
    return F.when(plain(text) == "", 0).otherwise(F.size(F.split(plain(text), " ")))


def item_shingles(text: Column) -> Column:
    """An item's shingles; fewer than five words are one, hashed as a run of that size."""
    whole = lambda w, n: F.array(F.xxhash64(*(F.get(w, k) for k in range(n))))
    short = lambda w: F.coalesce(*[F.when(F.size(w) == n, whole(w, n)) for n in range(1, WORDS)])
    return F.when(word_count(text) < WORDS, let(F.split(plain(text), " "), short)).otherwise(shingles(text))


def sketch(hashes: Column, percent: int) -> Column:
    """The smallest hashes of an item, as many as its size partition asks for.

    A partition holds the sizes from a power of two up to the next.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size(hashes))) + 1) - 1
    return F.slice(F.sort_array(hashes), 1, (F.floor(largest * (100 - percent) / 100) + 1).cast("int"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds ``percent`` of the item's shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Case and punctuation do not matter. An item of fewer than five words is found
    wherever these words follow each other. That can be chance, so ``item_words`` tells the words of
    an item's shortest text. Null texts, items without words and rows without an id match nothing. Repeated ids
    count as one document or item with all its texts. Also returns ``shared`` and
    ``item_shingles``, the two counts. Items are searched in blocks, so that what is
    broadcast stays bounded.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.where("item_id is not null").select("item_id", word_count(F.col("text")).alias("item_words"), item_shingles(F.col("text")).alias("hashes"))
    items = items.where("item_words > 0").groupBy("item_id").agg(
        F.min("item_words").alias("item_words"), F.collect_set("item_words").alias("sizes"), F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("hashes")
    )
    items = stored(items, "items")
    sizes = items.select(F.explode("sizes").alias("n")).where(F.col("n") < WORDS).distinct().collect()
    shorter = tuple(sorted(r.n for r in sizes))
    blocks = -(-items.count() // BLOCK_ITEMS)
    held = docs.select("doc_id", F.explode(shingles(F.col("text"), shorter)).alias("hash"))
    found = None
    for k in range(max(blocks, 1)):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))) == k)
        probes = block.select(F.explode(sketch(F.col("hashes"), percent)).alias("hash")).distinct()
        likely = stored(held.join(F.broadcast(probes), "hash").select("doc_id").distinct(), "candidates")
        near = likely_members(docs, "doc_id", likely).select("doc_id", F.explode(shingles(F.col("text"), shorter)).alias("hash"))
        members = block.select("item_id", "item_words", F.size("hashes").cast("long").alias("item_shingles"), F.explode("hashes").alias("hash"))
        shared = near.join(F.broadcast(members), "hash").groupBy("doc_id", "item_id", "item_words", "item_shingles").agg(F.count_distinct("hash").alias("shared"))
        shared = shared.where(100 * F.col("shared") >= percent * F.col("item_shingles"))
        found = shared if found is None else found.unionByName(shared)
    return found.select("doc_id", "item_id", "shared", "item_shingles", "item_words")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
