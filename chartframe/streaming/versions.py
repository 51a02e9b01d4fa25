"""Results published by a stream as immutable versions named in an append-only log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedResult:
    """Each write lands in a new folder; the log row that names it makes it current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def write(self, df: DataFrame, version: int) -> None:
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(version, path)], "version bigint, path string").coalesce(1).write.mode(
            "append"
        ).parquet(self.log_path)

    def read(self) -> DataFrame:
        try:
            log = self.spark.read.schema("version bigint, path string").parquet(self.log_path)
        except AnalysisException:
            raise RuntimeError("no version has been published yet") from None
        head = log.orderBy(F.col("version").desc()).first()
        if head is None:
            raise RuntimeError("no version has been published yet")
        return self.spark.read.parquet(head.path)
