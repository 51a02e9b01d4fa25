"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_files(data_dir: str, name: str) -> str:
    """Source path of a table for a stream, whether the table is one file or a folder of files.

    A stream takes a plain path for a folder, so the name is given as a pattern that only it matches.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a lookup only after checking that it holds at most ``max_rows`` rows.

    Lookups such as entity or keyword lists are promised not to grow, but the
    promise is checked: a larger side is returned unhinted and Spark plans a
    shuffle join for it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
