"""Tables published as ordered pages of bounded size.

Rows are numbered without passing through one task: a range partitioning sorts them, each
partition numbers its own rows, and the totals of the partitions before it are added. A table
or group of any size thus falls into full pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.functions.columns import column
from chartframe.operators.documents import finite
from chartframe.session import fresh_path
from chartframe.sources.chart_catalog import catalog_tables

#: Keys that order the rows of each catalog table.
TABLE_ORDER = {"country_panel": ["Country", "Year"]}


def numbered_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """The rows with their position, from 0, in the order of the columns ``order``.

    The sorted rows are written once, since their numbers depend on how they were partitioned.
    """
    path = fresh_path(df.sparkSession, "sorted-rows")
    ordered = df.repartitionByRange(*[column(c) for c in order]).sortWithinPartitions(*[column(c) for c in order])
    # This id holds the partition in its upper bits and the row's place there in the lower 33.
    ordered.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_id", 33))
    totals = rows.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), "_part").withColumn(name, number).drop("_id", "_part", "_start")


def json_record(df: DataFrame) -> Column:
    """A row as one JSON object with all columns; null, NaN and infinite numbers are null."""
    fields = [(finite(column(f.name)) if f.dataType.typeName() in ("double", "float") else column(f.name)).alias(f.name) for f in df.schema.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def record_pages(df: DataFrame, order: list[str], page_size: int) -> DataFrame:
    """Pages of ``page_size`` rows as JSON arrays: ``page``, ``pages``, ``records_count``, ``records``.

    Only the last page may be shorter. A table without rows has no page.
    """
    rows = numbered_rows(df.select(*[column(c) for c in order], json_record(df).alias("_record")), order, "_number")
    row = F.struct("_number", "_record")
    pages = rows.groupBy(F.floor(F.col("_number") / page_size).alias("page")).agg(F.count("*").alias("records_count"), F.sort_array(F.collect_list(row)).alias("_rows"))
    records = F.concat(F.lit("["), F.array_join("_rows._record", ","), F.lit("]"))
    total = F.lit(-(-rows.count() // page_size))
    return pages.select("page", total.cast("long").alias("pages"), "records_count", records.alias("records"))


def fetch_page(spark: SparkSession, path: str, table_name: str, page: int) -> DataFrame:
    """One stored page: the table picks a folder, and the page number a part of its files."""
    return spark.read.parquet(path).where((F.col("table_name") == table_name) & (F.col("page") == page))


def catalog_record_pages(spark: SparkSession, data_dir: str, page_size: int = 1000, out_dir: str | None = None) -> DataFrame:
    """All catalog tables as stored pages of JSON records, which ``fetch_page`` reads one by one."""
    path = out_dir or fresh_path(spark, "record-pages")
    parts = []
    for name, df in catalog_tables(spark, data_dir).items():
        parts.append(record_pages(df, TABLE_ORDER.get(name, ["sample_id"]), page_size).withColumn("table_name", F.lit(name)))
    pages = reduce(DataFrame.unionByName, parts)
    pages.repartitionByRange("table_name", "page").sortWithinPartitions("table_name", "page").write.partitionBy("table_name").parquet(path)
    return spark.read.schema(pages.schema).parquet(path).select("table_name", "page", "pages", "records_count", "records")
