"""Finding credentials in texts by patterns and by how random a string looks.

Three patterns find assignments of passwords and keys, cloud access keys and long
hexadecimal strings. Two character-pair Markov models, one of secrets and one of ordinary
words, then judge every other long token by its log-likelihood ratio. The models are trained
from labelled samples; by default what the patterns find is a secret, and the other tokens
of a sample of documents are ordinary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.arrays import let, positions, running_totals
from chartframe.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
KINDS = ("assign", "access", "hex", "random")
#: Documents whose tokens train the model of ordinary strings.
TRAINING_DOCUMENTS = 2000
#: Mean log-likelihood ratio of a pair of characters from which a token counts as random.
LEAST_RATIO = 0.5


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Matches as structs (start, kind, end, found); start and end count code points.

    The parts between matches and the matches themselves alternate, so their lengths give
    the positions.
    """

    def place(parts: Column, found: Column) -> Column:
        lengths = F.transform(found, lambda m, i: (F.length(F.get(parts, i)) + F.length(m)).cast("long"))

        def one(before: Column) -> Column:
            start = lambda i: F.get(before, i) + F.length(F.get(parts, i))
            return F.transform(
                found,
                lambda m, i: F.struct(start(i).alias("start"), F.lit(kind).alias("kind"), (start(i) + F.length(m)).alias("end"), m.alias("found")),
            )

        return let(running_totals(lengths), one)

    located = let(F.split(text, pattern, -1), lambda parts: let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: place(parts, found)))
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast("array<struct<start:bigint,kind:int,end:bigint,found:string>>"))


def pattern_spans(text: Column) -> Column:
    """What the three patterns find, leftmost and without overlaps for each."""
    long_value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12
    return F.concat(F.filter(spans(text, ASSIGN, 0), long_value), spans(text, ACCESS, 1), spans(text, HEX, 2))


def pairs(token: Column) -> Column:
    return F.transform(positions(F.length(token) - 1), lambda i: F.substring(token, i + 1, F.lit(2)))


def labelled_tokens(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Training samples (token, secret) from at most ``limit`` documents of each class.

    A hash of the text picks the documents, so their order and partitions change nothing.
    """
    picked = lambda df: df.orderBy(F.xxhash64("text")).limit(limit)
    texts = docs.select("text").where("text is not null")
    marked = picked(texts.where(F.col("text").rlike(f"{ASSIGN}|(?-i:{ACCESS}|{HEX})")))
    secret = marked.select(F.explode(pattern_spans(F.col("text"))).alias("s")).select(
        F.when(F.col("s.kind") == 0, F.regexp_extract("s.found", ASSIGN, 2)).otherwise(F.col("s.found")).alias("token"), F.lit(True).alias("secret")
    )
    plain = picked(texts).select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("token"))
    plain = plain.where(~F.col("token").rlike(f"{ACCESS}|{HEX}") & ~(F.col("token").rlike("[0-9]") & (F.length("token") >= 12)))
    return secret.unionByName(plain.withColumn("secret", F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, secret against ordinary.

    Row by row over ``ALPHABET``. Unseen pairs count as evenly spread, so without any secret
    sample the first model is that of uniformly random strings.
    """
    counts = samples.select("secret", F.explode(pairs(F.col("token"))).alias("pair")).groupBy("secret", "pair").count()
    seen = {(r.secret, r.pair): r["count"] for r in counts.collect()}
    ratios = []
    for a in ALPHABET:
        sums = {s: sum(seen.get((s, a + b), 0) for b in ALPHABET) + len(ALPHABET) for s in (True, False)}
        for b in ALPHABET:
            ratios.append(sum(sign * math.log((seen.get((s, a + b), 0) + 1) / sums[s]) for s, sign in ((True, 1), (False, -1))))
    return ratios


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    return let(table, lambda t: F.aggregate(positions(F.length(token) - 1), F.lit(0.0), lambda a, i: a + F.get(t, code(i + 1) * len(ALPHABET) + code(i + 2)))) / (
        F.length(token) - 1
    )


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Adds ``secrets``: all spans (start, kind, end, found) in order of start and kind.

    ``docs`` has ``text``; all its columns are kept, an older ``secrets`` is replaced. ``kind``
    is an index into ``KINDS``. A token is added as random unless a pattern found all of it, so
    one that goes on after a hexadecimal part is found whole. Null and empty texts have no spans; without any text nothing is trained.
    """
    ratios = train(labelled_tokens(docs) if samples is None else samples)
    text = F.coalesce("text", F.lit(""))

    def with_random(base: Column) -> Column:
        free = lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
        return F.concat(base, F.filter(spans(text, TOKEN, 3), lambda s: (mean_ratio(s["found"], ratios) >= least_ratio) & free(s)))

    return docs.withColumn("secrets", F.sort_array(let(pattern_spans(text), with_random)))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans by one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(a: Column, s: Column) -> Column:
        piece = F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(mark))
        return F.struct(F.when(s["start"] >= a["at"], piece).otherwise(a["out"]).alias("out"), F.greatest(a["at"], s["end"]).alias("at"))

    rest = lambda a: F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(text)


def span_list(found: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each pattern and the places of all secrets."""
    found = find_secrets(read_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
