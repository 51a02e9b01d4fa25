"""The chart service's catalog: the four tables a request can be routed to.

They are derived from the raw tables (the ingest jobs write the same shapes as
managed tables). Catalog order matters: it breaks routing ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartframe.session import fresh_path

# Catalog tables in catalog order.
CATALOG_TABLES = ["petal_measures", "vine_measures", "country_panel", "sensor_readings"]


def catalog_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Lazily built catalog tables, keyed by name in catalog order."""
    from chartframe.operators import features, panel

    return {
        "petal_measures": features.petal_measures(spark, data_dir),
        "vine_measures": features.vine_measures(spark, data_dir),
        "country_panel": panel.load_country_panel(spark, data_dir),
        "sensor_readings": features.sensor_readings(spark, data_dir),
    }


def register_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register the catalog tables as temporary views so generated SQL can name them."""
    tables = catalog_tables(spark, data_dir)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def store_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the catalog tables once below the checkpoint root and register views over them.

    Jobs that run many generated queries against the catalog use this, so every
    query scans the small clean tables instead of deriving them again from the
    raw downloads; the written copy also cuts lineage, so a lost executor costs
    a re-read, not a re-derivation.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = fresh_path(spark, "catalog")
    tables = catalog_tables(spark, data_dir)

    def write(name: str) -> DataFrame:
        path = f"{root}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    # The four writes are independent jobs; submitting them together lets Spark
    # schedule their tasks side by side.
    with ThreadPoolExecutor(len(tables)) as pool:
        stored = dict(zip(tables, pool.map(write, tables)))
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    return stored
