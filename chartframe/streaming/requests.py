"""Chart requests as a stream, routed to a catalog table as they arrive.

Routing is a projection (keyword counts as column expressions), so the stream
is stateless; the Parquet file sink with a checkpoint commits each micro-batch
exactly once, and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartframe.operators.requests import keyword_lists, route
from chartframe.session import fresh_path
from chartframe.sources.tables import read_table, table_files

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("app", T.StringType()),
        T.StructField("instruction", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("graphtype", T.StringType()),
    ]
)


def stream_routing(
    spark: SparkSession, source_dir: str, keywords: dict[str, list[str]], sink: str, checkpoint: str,
    glob: str = "*.parquet", files_per_batch: int = 1000,
):
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return (
        route(requests, keywords)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def request_stream_routing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Route the request table as a stream and return the routed rows written so far."""
    base = root or fresh_path(spark, "request_stream")
    keywords = keyword_lists(read_table(spark, data_dir, "route_keywords"))
    query = stream_routing(
        spark, table_files(data_dir, "chart_requests"), keywords, f"{base}/routed", f"{base}/checkpoint", glob="*"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/routed")
