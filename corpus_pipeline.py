"""From a table of documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written before the next
one reads it. All but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.decontamination import contained_items
from chartframe.llm.ngram_join import similar_documents
from chartframe.llm.packing import pack
from chartframe.llm.secrets import find_secrets, redact
from chartframe.llm.tables import stored, stored_large
from chartframe.llm.tokens import tokenizer_definition
from chartframe.llm.toxicity import labelled_texts, score_toxicity
from chartframe.sources.tables import read_table

TOXIC = 0.7


def by_text(docs: DataFrame) -> DataFrame:
    """The texts with a 64-bit hash of each as its id, for verdicts that depend on the text alone."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def without_texts(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose text is not among those with these hashes."""
    rejected = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.xxhash64(docs["text"]) == rejected["_rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the limit for toxicity.

    Each row is judged by its own text, also where its id is null or repeated. Null and empty texts
    are judged as texts without words.
    """
    scores = score_toxicity(by_text(docs), labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return without_texts(docs, scores.where(F.col("score") >= TOXIC))


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of similar ones.

    Rows without an id are compared too and give way to those with one. Different texts of a
    repeated id are judged apart. Texts without words are similar to nothing, so all of them stay.
    Equal rows can only be told apart by a number, so the documents are written once with one.
    """
    rows = stored_large(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), size=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
    groups = stored_large(groups, "similar-rows")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first"))
    later = groups.join(first, "component_id").where("row <> first").select("row")
    return rows.join(later, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of five words or more; shorter ones can be chance.

    Each row is searched by itself, also where its id is null or repeated. Null and empty texts stay.
    """
    leaks = contained_items(by_text(docs), read_table(spark, data_dir, "benchmark")).where("item_words >= 5")
    return without_texts(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret.

    Repeated rows all stay, and null texts stay null.
    """
    found = find_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    return found.select(F.col("doc").withField("text", redact(F.col("text"), F.col("secrets"))).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4,096 in which every source keeps its share.

    Every row is packed, repeated ones too; a null text is empty and gives its end token.
    """
    return pack(docs, tokenizer_definition("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; every stage reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
