"""Text quality by a language model of trusted text.

The model is an interpolated n-gram model over the bytes of a text with modified Kneser-Ney
discounts, so it needs no vocabulary and serves all languages alike. Every n-gram of the trusted
texts is in it. A model of up to ``SENT_GRAMS`` n-grams is sent to every task, and texts are rated
where they are read. The tables of a larger one stay in Spark, dealt by the two bytes before the
last: an n-gram, its shorter forms and all their contexts then lie in one partition. The documents
are dealt into parts, each part asks these partitions once for every different n-gram it has, and
the answers come back to its texts. Both ways give the same perplexities. A text passes if its perplexity is no higher than a quantile of the
trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.tables import likely_members, stored, stored_large
from chartframe.llm.words import chunks
from chartframe.sources.tables import read_table

ORDER = 5
#: Orders whose tables every task has: their size is bounded by the number of byte pairs.
SHORT = 2
#: Bytes of text in a part of the documents, on average.
PART_BYTES = 16 << 20
#: N-grams of a model that every task gets whole, in about 50 MB.
SENT_GRAMS = 1 << 21
#: Share of the trusted texts of a language that pass.
QUANTILE = 0.99


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, as one number; line ends stand before a text."""
    found = np.zeros(len(data), np.uint64)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(ORDER):
        earlier = np.full(len(data), 10, np.uint64)
        earlier[k:] = np.where(place[k:] >= k, data[: max(len(data) - k, 0)], 10)
        found |= earlier << np.uint64(8 * k)
    return found


def count_grams(texts: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            for _, data, bounds in chunks(batch):
                found, n = np.unique(grams(data, bounds), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    row = counts.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
    n = [row[f"n{k}"] for k in (1, 2, 3, 4)]
    if not n[0] or not n[1]:
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) if n[k - 1] else k / 2 for k in (1, 2, 3)]


def train(texts: DataFrame) -> tuple[DataFrame, list[list[float]]]:
    """All n-grams (``size``, ``gram``, ``n``) and, shortest first, the discounts of each order.

    ``n`` counts occurrences for the longest n-grams, and the different bytes before the others.
    """
    counts, orders, less = stored(count_grams(texts), "gram-counts"), [], []
    for k in range(ORDER, 0, -1):
        orders.append(counts.select(F.lit(k).alias("size"), "gram", "n"))
        less.append(discounts(counts))
        if k > 1:
            counts = stored(counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1).alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
    return reduce(DataFrame.unionAll, orders), less[::-1]


def shares(size: np.ndarray, gram: np.ndarray, n: np.ndarray, less: list[list[float]]) -> list[tuple[np.ndarray, ...]]:
    """Per order, shortest first: n-grams, their discounted shares, contexts and what these leave over."""
    model = []
    for k, off in enumerate(less, 1):
        of_size = size == k
        order = np.argsort(gram[of_size])
        known, count = gram[of_size][order], n[of_size][order]
        contexts, of = np.unique(known >> 8, return_inverse=True)
        total, taken = np.bincount(of, count, len(contexts)), np.array(off)[np.minimum(count, 3) - 1]
        model.append((known, (count - taken) / total[of], contexts, np.bincount(of, taken, len(contexts)) / total))
    return model


def look_up(table: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
    if not len(table):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], missing)


def log_probability(model: list[tuple[np.ndarray, ...]], gram: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each n-gram's last byte after the others."""
    p = np.full(len(gram), 1 / 256)
    for k, (known, share, contexts, left) in enumerate(model, 1):
        short = gram & ((1 << 8 * k) - 1)
        p = look_up(known, share, short, 0.0) + look_up(contexts, left, short >> 8, 1.0) * p
    return np.log(p)


def look_up_grams(wanted: DataFrame, counts: DataFrame, less: list[list[float]], partitions: int) -> DataFrame:
    """Adds ``log_p`` to the n-grams that each part of the documents has (``part``, ``gram``)."""
    short = counts.where(F.col("size") <= SHORT).toPandas()
    short = [short[c].to_numpy(np.int64) for c in ("size", "gram", "n")]

    def answer(batches):
        known, model = [short], None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("size", "gram", "n")]
            asked = columns[0] > ORDER
            if not asked.all():
                known.append([c[~asked] for c in columns])
            if asked.any():
                model = model or shares(*map(np.concatenate, zip(*known)), less)
                gram = columns[1][asked]
                yield pa.RecordBatch.from_arrays([pa.array(columns[2][asked]), pa.array(gram), pa.array(log_probability(model, gram))], names=["part", "gram", "log_p"])

    asking = wanted.select(F.lit(ORDER + 1).alias("size"), "gram", F.col("part").alias("n"))
    rows = counts.where(F.col("size") > SHORT).unionByName(asking)
    before_last = F.shiftrightunsigned("gram", 8).bitwiseAND(0xFFFF)
    return rows.repartition(partitions, before_last).sortWithinPartitions("size").mapInArrow(answer, "part long, gram long, log_p double")


def rate_texts(batch: pa.RecordBatch, answers: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Perplexities of the texts; ``answers`` gives sorted n-grams, all of those asked for, and their ``log_p``."""
    for rows, data, bounds in chunks(batch):
        gram = grams(data, bounds).view(np.int64)
        known, log_p = answers(gram)
        n = np.diff(bounds)
        # Each text is summed up by itself, so equal texts get exactly the same value.
        sums = np.bincount(np.repeat(np.arange(len(n)), n), log_p[np.searchsorted(known, gram)], len(n))
        value = pa.array(np.exp(-sums / np.maximum(n, 1)), mask=n == 0)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("lang"), value], names=["doc_id", "lang", "perplexity"])


def add_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity per byte of every text: ``doc_id``, ``lang`` and ``perplexity`` (null if empty)."""
    counts, less = train(trusted)
    if counts.count() <= SENT_GRAMS:
        return rate_by_sent_model(docs, counts, less)
    return rate_by_parts(docs, counts, less)


def rate_by_sent_model(docs: DataFrame, counts: DataFrame, less: list[list[float]]) -> DataFrame:
    """Rates texts where they are read, by a model that every task has."""
    table = counts.toArrow()
    model = shares(*(table[c].to_numpy().astype(np.int64) for c in ("size", "gram", "n")), less)

    def answers(gram):
        different = np.unique(gram)
        return different, log_probability(model, different)

    def rate(batches):
        for batch in batches:
            yield from rate_texts(batch, answers)

    return docs.select("doc_id", "lang", "text").mapInArrow(rate, "doc_id long, lang string, perplexity double")


def rate_by_parts(docs: DataFrame, counts: DataFrame, less: list[list[float]]) -> DataFrame:
    """Rates texts by a model of any size, whose tables and answers are shuffled."""

    def different_grams(part):
        found = [np.unique(grams(data, bounds)) for batch in part.to_batches() for _, data, bounds in chunks(batch)]
        found = np.unique(np.concatenate(found)).view(np.int64)
        return pa.table({"part": np.full(len(found), part["part"][0].as_py()), "gram": found})

    def rate(part, answers):
        order = np.argsort(answers["gram"].to_numpy())
        known = answers["gram"].to_numpy()[order], answers["log_p"].to_numpy()[order]
        return pa.Table.from_batches([rated for batch in part.to_batches() for rated in rate_texts(batch, lambda gram: known)])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)
    parts = docs.select("doc_id", "lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(partitions)).alias("part")).groupBy("part")
    answers = look_up_grams(parts.applyInArrow(different_grams, "part long, gram long"), counts, less, partitions)
    return parts.cogroup(answers.groupBy("part")).applyInArrow(rate, "doc_id long, lang string, perplexity double")


def trusted_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Texts of the documents with these ids; only those that a filter of ids leaves in doubt are shuffled."""
    likely = likely_members(docs.select("doc_id", "text").where("doc_id is not null"), "doc_id", trusted_ids)
    others = stored_large(likely.select("doc_id").join(trusted_ids, "doc_id", "left_anti").distinct(), "other-ids")
    if others.isEmpty():
        return likely
    # Spark would move an anti join before the filter, and so shuffle all texts.
    doubtful = likely_members(likely, "doc_id", others).join(others.withColumnRenamed("doc_id", "other"), F.col("doc_id") == F.col("other"), "left")
    return likely_members(likely, "doc_id", others, others=True).unionByName(doubtful.where("other is null").drop("other"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Judges every text by a model of the documents whose ``doc_id`` is in ``trusted_ids``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. A language without
    trusted texts, or null, is held to the highest limit of the others. Empty and null texts have
    no perplexity and are not kept; without any trusted text, all others are.

    Returns a row per input row: ``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept``.
    """
    trusted_ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    rated = stored(add_perplexity(docs, trusted_texts(docs, trusted_ids)), "perplexities")
    limits = rated.join(trusted_ids, "doc_id", "left_semi").groupBy("lang").agg(F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("limit"))
    limits = stored(limits, "limits")
    highest = limits.agg(F.max("limit")).first()[0]
    joined = rated.join(limits, "lang", "left").withColumn("limit", F.coalesce("limit", F.lit(highest).cast("double")))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
    return joined.select("doc_id", "lang", "perplexity", "limit", kept.alias("kept"))


def model_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document by a model of those labelled as good."""
    labels = read_table(spark, data_dir, "labels")
    return judge_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))
