"""The model-call log as a stream: daily call statistics kept current.

Repeated ``reply_id`` rows are dropped by a streaming de-duplication keyed by
``reply_id`` (its state lives in the checkpoint), then a streaming aggregation
per (day, model, stage) keeps running sums. No watermark is set, so a row that
arrives hours or days late still counts on the day of its own ``replied_at``;
the aggregation state holds one row per (day, model, stage) and stays small.
Each trigger writes the complete result as a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.session import fresh_path
from chartframe.sources.tables import table_files
from chartframe.streaming.versions import VersionedResult

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("replied_at", T.TimestampNTZType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)


def running_stats(calls: DataFrame) -> DataFrame:
    """Streaming-friendly sums per (day, model, stage); the ratios are taken on output."""
    unique = calls.dropDuplicates(["reply_id"])
    return unique.groupBy(F.to_date("replied_at").alias("day"), "model", "stage").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("reply").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retried"),
        F.sum("latency_ms").alias("_latency_sum"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def finish_stats(sums: DataFrame) -> DataFrame:
    return sums.select(
        "day",
        "model",
        "stage",
        "calls",
        "failed",
        (F.col("failed") / F.col("calls")).alias("failure_rate"),
        "retried",
        (F.col("_latency_sum") / F.col("calls")).alias("mean_latency_ms"),
        "max_latency_ms",
    )


def stream_reply_stats(
    spark: SparkSession, source_dir: str, result: VersionedResult, checkpoint: str, glob: str = "*.parquet",
    files_per_batch: int = 1000,
):
    calls = (
        spark.readStream.schema(REPLY_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        result.write(finish_stats(batch), epoch)

    return (
        running_stats(calls)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reply_stream_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the log stream to completion and return the latest published statistics."""
    base = root or fresh_path(spark, "reply_stream")
    result = VersionedResult(spark, f"{base}/result")
    query = stream_reply_stats(spark, table_files(data_dir, "model_replies"), result, f"{base}/checkpoint", glob="*")
    query.awaitTermination()
    return result.read()
