"""Ingest: build the catalog tables from raw data and save each one exactly once.

A table that already exists (any letter case) is never refreshed or
overwritten; its rows are returned instead. A stopped run leaves no table
registered, so running again simply completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartframe.operators import features, panel
from chartframe.sources.catalog import save_table, show_table
from chartframe.sources.tables import read_table

# Declared schema of downloaded panel cells (no inference on read).
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField(
            "obs_key",
            T.StructType([T.StructField("country", T.StringType()), T.StructField("year", T.StringType())]),
        ),
        T.StructField("entity_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def ingest(df: DataFrame, name: str, show: bool = True) -> DataFrame:
    """Save ``df`` as table ``name`` if absent, show a preview and the DDL, return the table."""
    table, _ = save_table(df, name)
    if show:
        show_table(df.sparkSession, name)
    return table


def ingest_country_panel(spark: SparkSession, data_dir: str, name: str = "country_panel") -> DataFrame:
    obs = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{data_dir.rstrip('/')}/panel_observations.parquet")
    rows = panel.country_panel(obs, read_table(spark, data_dir, "entity_codes"))
    return ingest(rows, name)


def ingest_feature_table(spark: SparkSession, data_dir: str, name: str = "petal_measures") -> DataFrame:
    return ingest(features.petal_measures(spark, data_dir), name)


def ingest_vine_table(spark: SparkSession, data_dir: str, name: str = "vine_measures") -> DataFrame:
    return ingest(features.vine_measures(spark, data_dir), name)


def ingest_sensor_table(spark: SparkSession, data_dir: str, name: str = "sensor_readings") -> DataFrame:
    return ingest(features.sensor_readings(spark, data_dir), name)
