"""Phrases whose words stand together far more often than apart, by prefix-free parsing.

Texts are cut into overlapping chunks wherever the content triggers a cut, so repeated passages
give the same chunks wherever they stand. Equal chunks are counted once and form a dictionary.
Phrases are then counted inside the distinct chunks, each with its chunk's frequency. A chunk
goes on for three words after the next cut, so no phrase is cut through, and only phrases that
start before that cut belong to it, so each occurrence counts once.

Phrases of three and four words are counted only where all their pairs of words are frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.llm.tables import stored
from chartframe.llm.words import BASE, LOWER, chunks, mix, prefix_hashes, ragged, string_hashes, word_bounds
from chartframe.sources.tables import read_table

LONGEST = 4
#: One in so many pairs of words starts a chunk.
TRIGGER = 16
#: Size of the filter of frequent words and pairs (8 MB), whatever their number. The fuller it is,
#: the more rare phrases are counted in vain.
FILTER_BITS = 1 << 26
#: Words of chunks that are counted together before they leave a task.
WORDS_AT_ONCE = 1 << 20
PLAIN = LOWER.copy()
PLAIN[[ord(c) for c in ".,;:!?"]] = 10


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings data[start:end]."""
    lengths = ends - starts
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, lengths)])])


def parsed(docs: DataFrame) -> DataFrame:
    """The dictionary: distinct chunks by ``lang``, their frequency ``n`` and how many words they own.

    A chunk's words are joined by single spaces. The words after the ``own`` first ones are
    those with which the next chunk starts.
    """

    def parse(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch):
                data = PLAIN[data]
                starts, ends, ranges = word_bounds(data, bounds)
                if not len(starts):
                    continue
                breaks = np.r_[0, np.cumsum((data >= 10) & (data <= 13))]
                first = np.ones(len(starts) + 1, bool)
                first[1:-1] = breaks[starts[1:]] != breaks[ends[:-1]]
                first[ranges] = True
                h = string_hashes(prefix_hashes(data), starts, ends)
                cut = first.copy()
                cut[: len(h) - 1] |= mix(h[:-1] * BASE + h[1:]) % np.uint64(TRIGGER) == 0
                begin = np.flatnonzero(cut)
                piece_end = np.flatnonzero(first)
                own = np.diff(begin)
                begin, stop = begin[:-1], begin[1:]
                last = np.minimum(stop + LONGEST - 1, piece_end[np.searchsorted(piece_end, begin, side="right")])
                # Words with one space after each, so that a chunk is a slice.
                lengths = ends - starts
                spaced = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
                at = np.cumsum(lengths + 1) - lengths - 1
                spaced[ragged(at, lengths)] = data[ragged(starts, lengths)]
                after = at + lengths
                owner = np.searchsorted(ranges, begin, side="right") - 1
                lang = part.column("lang").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([lang, pa.array(own.astype(np.int32)), slices(spaced, at[begin], after[last - 1])], names=["lang", "own", "chunk"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return rows.mapInArrow(parse, "lang string, own int, chunk string").groupBy("lang", "own", "chunk").agg(F.count("*").alias("n"))


class Phrases:
    """All phrases of up to four words that the chunks of some batches own."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        part, data, bounds = next(whole(table.to_batches()[0]))
        self.data = data
        self.starts, self.ends, ranges = word_bounds(data, bounds)
        counts = np.diff(ranges)
        chunk = np.repeat(np.arange(len(counts)), counts)
        self.left = np.repeat(ranges[1:], counts) - np.arange(len(chunk))
        self.owned = np.arange(len(chunk)) - np.repeat(ranges[:-1], counts) < part.column("own").to_numpy()[chunk]
        self.n = part.column("n").to_numpy()[chunk]
        langs = part.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        salt = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], np.uint64)
        self.lang, self.names = langs.indices.to_numpy()[chunk], langs.dictionary
        self.words = string_hashes(prefix_hashes(data), self.starts, self.ends) ^ salt[self.lang]

    def hashes(self, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words from each word on; wrong where ``left`` is less."""
        h = np.zeros(len(self.words), np.uint64)
        for k in range(size):
            h = h * BASE + np.r_[self.words[k:], np.zeros(min(k, len(h)), np.uint64)]
        return mix(h + np.uint64(size))


def whole(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch with its chunks' bytes, in one piece."""
    text = batch.column("chunk")
    bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    yield batch, np.frombuffer(text.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    """Batches of dictionary rows put together until they hold about ``WORDS_AT_ONCE`` words."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += batch.column("chunk").nbytes // 6
        if size > WORDS_AT_ONCE:
            yield Phrases(held)
            held, size = [], 0
    if held:
        yield Phrases(held)


def summed(h: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes, the sum of their numbers and a place of each."""
    order = np.argsort(h)
    h, n = h[order], n[order]
    first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]][: len(h)])
    return h[first], np.add.reduceat(n, first) if len(h) else n, order[first]


def frequent_filter(dictionary: DataFrame, least: int) -> np.ndarray:
    """A bitmap with a bit for every word and pair of words that occurs ``least`` times, and a few others."""

    def count(batches):
        for found in gathered(batches):
            for size in (1, 2):
                use = found.owned & (found.left >= size)
                h, n, _ = summed(found.hashes(size)[use], found.n[use])
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], names=["h", "n"])

    slot = F.pmod("h", F.lit(FILTER_BITS)) + 1
    frequent = dictionary.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(slot.alias("s"))
    parts = frequent.groupBy(F.bitmap_bucket_number("s").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits"))
    rows = parts.toPandas()  # at most FILTER_BITS in all
    bits = np.zeros((-(-FILTER_BITS // 32768), 4096), np.uint8)
    for part, part_bits in zip(rows["part"], rows["bits"]):
        bits[part - 1] = np.frombuffer(part_bits, np.uint8)
    return bits.ravel()


def phrase_counts(dictionary: DataFrame, least: int) -> DataFrame:
    """Phrases of one to four words that occur ``least`` times or more: ``lang``, ``phrase``, ``size``, ``f``."""
    bits = frequent_filter(dictionary, least)

    def is_frequent(h: np.ndarray) -> np.ndarray:
        slot = (h.view(np.int64) % FILTER_BITS).astype(np.int64)
        return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def count(batches):
        for found in gathered(batches):
            single, pair = is_frequent(found.hashes(1)), is_frequent(found.hashes(2)) & (found.left >= 2)
            use = found.owned & single
            for size in range(1, LONGEST + 1):
                if size > 1:
                    # The pair that starts size - 2 words on must be frequent too.
                    use = use & np.r_[pair[size - 2 :], np.zeros(min(size - 2, len(pair)), bool)] & (found.left >= size)
                at = np.flatnonzero(use)
                _, n, where = summed(found.hashes(size)[at], found.n[at])
                at = at[where]
                phrase = slices(found.data, found.starts[at], found.ends[at + size - 1])
                yield pa.RecordBatch.from_arrays([found.names.take(pa.array(found.lang[at])), phrase, pa.array(np.full(len(at), size)), pa.array(n)], names=["lang", "phrase", "size", "n"])

    rows = dictionary.mapInArrow(count, "lang string, phrase string, size long, n long")
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how their words stick together.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored. A-Z are
    lower-cased. Phrases do not go across ``.,;:!?`` or line breaks; words are separated by spaces
    and tabs. Null and empty texts have no words, and repeated rows all count.

    A phrase that occurs ``a`` times, ``least`` or more, can be cut in two parts that occur ``l``
    and ``r`` times. Its ``score`` is two million times a / (l + r), rounded down, for the cut at
    which this is lowest, the first such one. Phrases inside a longer one that occurs
    ``contained`` per cent as often are left out. Ties go to the more frequent phrase, then to
    the order of bytes. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's words) and ``score``.
    """
    dictionary = stored(parsed(docs), "chunks")
    counts = stored(phrase_counts(dictionary, least), "phrase-counts")
    longer = counts.where("size > 1").withColumn("w", F.split("phrase", " "))

    run = lambda w, start, n: F.array_join(F.slice(w, start, n), " ")
    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), "w", F.explode(F.sequence(F.lit(1), (F.col("size") - 1).cast("int"))).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run("w", F.lit(1), F.col("k")).alias("first"), run("w", F.col("k") + 1, F.size("w")).alias("rest"))
    of_part = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    cuts = cuts.join(of_part("first", "l"), ["lang", "first"]).join(of_part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a AS decimal(20, 0)) div (cast(l AS decimal(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, cast(size AS int) - 1), m -> transform(sequence(1, cast(size AS int) - m + 1), i -> array_join(slice(w, i, m), ' '))))"))
    inside = longer.where("size > 2").select("lang", F.col("f").alias("around"), inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"around IS NULL OR 100 * cast(around AS decimal(20, 0)) < {contained} * cast(a AS decimal(20, 0))"))

    total = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(total, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
