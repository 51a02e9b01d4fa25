"""Toxicity scores from boosted trees over a few dense features of a text.

The features are densities: of insults, of insults near a second-person word, of capitals, of
exclamation and of obfuscated words. Insults come from a short list and from labelled texts:
every word and every word beginning of three to six bytes gets the log-odds of standing in a
toxic text. The trees' output is calibrated by isotonic regression on texts they have not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.tables import stored
from chartframe.llm.words import HASHED_BYTES, LOWER, chunks, prefix_hashes, string_hashes, word_bounds
from chartframe.sources.tables import read_table

#: Labelled texts used for training at most; hashes of their ids decide which.
TRAINING_TEXTS = 20_000
#: Entries of the learned lexicon at most, those of the strongest evidence.
LEXICON_ENTRIES = 50_000
#: Log-odds from which a word counts as an insult.
STRONG = 2.0
#: Words on either side within which a second-person word makes an insult personal.
NEAR = 5
BEGINNINGS = (3, 4, 5, 6)

#: Insults of four languages that need no learning.
INSULTS = (
    "idiot idiots moron morons stupid dumb loser losers pathetic worthless scum trash garbage disgusting clown bastard bitch asshole fool "
    "idiota estúpido estúpida imbécil basura asqueroso asquerosa payaso inútil "
    "idiote stupide imbécile débile ordure connard salaud dégoûtant clown minable "
    "dumm dumme dummkopf trottel abschaum müll widerlich wertlos versager arschloch"
).split()
#: Second-person words of the same languages.
SECOND_PERSON = "you your yours yourself u ur tú tu tus ti usted ustedes vosotros vos te toi ton ta tes vous votre vos du dich dir dein deine deinen ihr euch euer sie ihnen".split()

#: Letters for the digits and signs that stand for them; other ASCII signs part words.
PLAIN = LOWER.copy()
PLAIN[[c for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$*'"]] = 32
PLAIN[[ord(c) for c in "013457@$"]] = [ord(c) for c in "oieastas"]
LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
SIGN = np.array([chr(c) in "0123456789@$*" for c in range(256)])
FEATURES = ("insults", "listed", "strongest", "personal", "second_person", "capitals", "exclamation", "obfuscation", "size")


def word_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings, one column each, and each text's words."""
    plain = PLAIN[data]
    starts, ends, ranges = word_bounds(plain, bounds)
    sums = prefix_hashes(plain)
    whole = string_hashes(sums, starts, ends)
    parts = [string_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    return whole, np.stack([whole, *parts], axis=1), ranges


def hashes_of(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    data = np.frombuffer(b"".join(raw), np.uint8)
    bounds = np.cumsum([0, *map(len, raw)])
    return np.unique(string_hashes(prefix_hashes(data), bounds[:-1], bounds[1:]))


def has(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values in the sorted table, -1 for those that are not there."""
    if not len(table):
        return np.full(values.shape, -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def learn_lexicon(samples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of telling words and beginnings, and their log-odds in three versions.

    The second and third leave out one toxic and one harmless text. They serve to rate the
    training texts themselves, each without its own label.
    """

    def count(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch):
                _, parts, ranges = word_parts(data, bounds)
                owner = np.repeat(np.arange(len(part)), np.diff(ranges))
                toxic = part.column("toxic").to_numpy()
                both = np.stack([parts.ravel(), np.repeat(owner, parts.shape[1]).astype(np.uint64)])
                both = both[:, np.lexsort(both[::-1])]
                once = np.ones(both.shape[1], bool)
                once[1:] = (both[:, 1:] != both[:, :-1]).any(axis=0)
                h, of = both[0, once], both[1, once].astype(np.int64)
                new = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
                sums = [np.add.reduceat(v, new) if len(new) else new for v in (toxic[of], 1 - toxic[of])]
                yield pa.RecordBatch.from_arrays([pa.array(h[new].view(np.int64)), *(pa.array(s.astype(np.int64)) for s in sums)], names=["part", "toxic", "harmless"])

    totals = {r.toxic: r["count"] for r in samples.groupBy("toxic").count().collect()}
    n, m = totals.get(1, 0), totals.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (n + 1)) - F.log((F.col("harmless") + 0.5) / (m + 1))
    counts = samples.select("text", "toxic").mapInArrow(count, "part long, toxic long, harmless long").groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
    best = counts.withColumn("odds", odds).where("toxic >= 3 and odds > 1").orderBy(F.desc(F.col("toxic") * F.col("odds")), "part").limit(LEXICON_ENTRIES).toPandas()
    parts = best["part"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(parts)
    t, c = (best[k].to_numpy(float)[order] for k in ("toxic", "harmless"))
    rate = lambda t, c: np.log((t + 0.5) / (n + 1)) - np.log((np.maximum(c, 0) + 0.5) / (m + 1))
    return parts[order], np.maximum(np.stack([rate(t, c), rate(t - 1, c), rate(t, c - 1)]), 0)


def add_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], kept: str) -> DataFrame:
    """Adds ``features`` to the columns in the schema ``kept``; ``toxic`` (or null) is the known label."""
    listed, persons = hashes_of(INSULTS), hashes_of(SECOND_PERSON)
    names = [c.split()[0] for c in kept.split(", ")]

    def rate(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch, size=HASHED_BYTES):
                whole, parts, ranges = word_parts(data, bounds)
                n = np.diff(ranges)
                owner = np.repeat(np.arange(len(n)), n)
                label = part.column("toxic").to_pandas().map({1: 1, 0: 2}).fillna(0).to_numpy(np.int64)
                at = has(lexicon[0], parts)
                row, column = np.nonzero(at >= 0)
                weight = np.zeros(parts.shape)
                weight[row, column] = lexicon[1][label[owner[row]], at[row, column]]
                weight = weight.max(axis=1, initial=0)
                insult = has(listed, whole) >= 0
                hit = (weight >= STRONG) | insult
                you = np.r_[0, np.cumsum(has(persons, whole) >= 0)]
                place = np.arange(len(whole))
                near = you[np.minimum(place + NEAR + 1, ranges[1:][owner])] - you[np.maximum(place - NEAR, ranges[:-1][owner])] > 0
                total = lambda v: np.bincount(owner, v, len(n))
                strongest = np.zeros(len(n))
                np.maximum.at(strongest, owner[hit], weight[hit])

                letters = LETTER[data]
                hidden = np.zeros(len(data), bool)
                hidden[1:-1] = SIGN[data[1:-1]] & letters[:-2] & letters[2:]
                span = lambda v: np.diff(np.r_[0, np.cumsum(v)][bounds])
                some = np.maximum(n, 1)
                columns = [
                    total(weight * hit) / some,
                    total(insult) / some,
                    strongest,
                    total(hit & near) / some,
                    np.diff(you[ranges]) / some,
                    span((data >= 65) & (data <= 90)) / np.maximum(span(letters), 1),
                    span((data == 33) | (data == 63)) / some,
                    span(hidden) / some,
                    np.log1p(n),
                ]
                values = pa.array(np.stack(columns, axis=1).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(columns)), values)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), lists], names=[*names, "features"])

    return docs.select(*dict.fromkeys([*names, "text", "toxic"])).mapInArrow(rate, f"{kept}, features array<double>")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` between 0 and 1, higher the likelier it is toxic.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. ``labelled`` has ``text`` and
    ``toxic`` (0 or 1, rows with null are ignored); at most about ``TRAINING_TEXTS`` of them train
    the model. A null text is empty. If the labels lack either class there is nothing to tell
    apart, and every score is the share of toxic ones. Returns ``doc_id`` and ``score``.
    """
    labelled = labelled.select("text", F.col("toxic").cast("long").alias("toxic"), F.xxhash64("text").alias("pick")).where("toxic in (0, 1)")
    samples = stored(labelled.orderBy("pick", "toxic").limit(TRAINING_TEXTS), "labelled-texts").repartition(8, "pick")
    share = samples.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return docs.select("doc_id", F.lit(share).alias("score"))
    lexicon = learn_lexicon(samples)
    known = stored(add_features(samples, lexicon, "pick long, toxic long"), "toxicity-features")
    known = known.select("toxic", array_to_vector("features").alias("features"), (F.pmod("pick", F.lit(4)) == 0).alias("aside"))

    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("not aside"))
    rated = lambda df: trees.transform(df).withColumn("margin", vector_to_array("probability")[1])
    scale = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(rated(known.where("aside")))
    rows = add_features(docs.select("doc_id", "text", F.lit(None).cast("long").alias("toxic")), lexicon, "doc_id long")
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scale.transform(rated(rows.withColumn("features", array_to_vector("features")))).select("doc_id", score.alias("score"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their label; a document labelled twice counts as toxic if either label says so.

    Only ids that the bounded training sample can use are joined, chosen by the hash of the id.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def held_out(doc_id):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model trained without the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = score_toxicity(docs, labelled_texts(docs, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
