"""Bulk text completion: a caller-supplied model applied to a prompt column on the executors.

The model is built once per partition by ``model_factory`` (so clients,
tokenizers or sessions are not re-created per row) and called on each prompt
of an Arrow batch; each row gets a reply or an error, never both. Task retries
may repeat calls, so the job writes replies out before anything uses them.

``complete_once`` sends equal prompts once and keeps every answer in a store, so
a run that was stopped goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.session import fresh_path

Model = Callable[[str], str]


def batch_complete(
    df: DataFrame,
    prompt: str,
    model_factory: Callable[[], Model],
    key: str = "request_id",
    threads: int = 1,
) -> DataFrame:
    """(key, reply, error) per row of ``df``; a failing or null prompt yields an error.

    ``threads`` calls run at once in each partition, on the one model it built.
    """
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, reply string, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def answer(text: str | None) -> tuple[str | None, str | None]:
            if text is None:
                return None, "no prompt"
            try:
                return model(text), None
            except Exception as exc:
                return None, f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(threads) as pool:
            for pdf in batches:
                answers = list(pool.map(answer, pdf[prompt]))
                yield pd.DataFrame({key: pdf[key], "reply": [a[0] for a in answers], "error": [a[1] for a in answers]})

    return df.select(key, prompt).mapInPandas(run, schema)


ANSWERS = "prompt string, reply string, error string"


def stored_answers(spark: SparkSession, store: str) -> DataFrame:
    """The answers kept so far; none if the store does not exist yet."""
    try:
        return spark.read.schema(ANSWERS).parquet(store)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ANSWERS)


def complete_once(
    prompts: DataFrame,
    model_factory: Callable[[], Model],
    store: str,
    calls_at_once: int = 32,
    prompts_per_write: int = 10_000,
) -> DataFrame:
    """One reply or error for each distinct text in the column ``prompt``, kept in the folder ``store``.

    Prompts that already have an answer there are not sent again. At most ``calls_at_once`` calls
    run at a time over all executors. Answers are written after about every ``prompts_per_write``
    prompts, so a stop costs no more calls than that. Null prompts are not sent.
    """
    spark = prompts.sparkSession
    new = prompts.select("prompt").where("prompt is not null").distinct().join(stored_answers(spark, store), "prompt", "left_anti")
    path = fresh_path(spark, "prompts")
    new.write.parquet(path)
    new = spark.read.parquet(path)
    rounds = -(-new.count() // prompts_per_write)
    tasks = max(1, min(calls_at_once, spark.sparkContext.defaultParallelism))
    for k in range(rounds):
        part = new.where(F.pmod(F.xxhash64("prompt"), F.lit(rounds)) == k).repartition(tasks)
        answers = batch_complete(part.withColumn("_text", F.col("prompt")), "_text", model_factory, "prompt", calls_at_once // tasks)
        answers.write.mode("append").parquet(store)
    return stored_answers(spark, store)


def keyword_table_model(keywords: dict[str, list[str]], tables: list[str]) -> Callable[[], Model]:
    """A deterministic offline stand-in for a table-choice model.

    It answers with the catalog table whose keywords occur most often in the
    prompt, its list of tables aside (ties to catalog order), which lets the bulk path run end to end
    without a hosted model.
    """

    def factory() -> Model:
        def answer(text: str) -> str:
            low = text.replace(", ".join(tables), "").lower()
            scores = [(sum(1 for k in keywords.get(t, []) if k in low), -i, t) for i, t in enumerate(tables)]
            return max(scores)[2]

        return answer

    return factory
