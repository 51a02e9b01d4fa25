"""Staged CSV files whose columns stand in an order of their own.

Every file names its columns in its first line. That line becomes a mapping from column to cell
for the lines of its file, so files of all orders are read in one pass. Lines that cannot be
used are kept in a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.operators.panel import trim_space
from chartframe.session import fresh_path
from chartframe.sources.csv import PANEL_SCHEMA, read_cell, strip_cr
from chartframe.sources.tables import bounded_broadcast, read_table

# A cell up to its comma: quoted stretches, other text, or a quote that is never closed.
_CELL = r'((?:"[^"]*"|[^,"]++|")*+),'


def csv_cells(line: Column) -> Column:
    """All cells of a CSV line without their quotes; commas inside quotes do not split."""
    cells = F.regexp_extract_all(F.concat(strip_cr(line), F.lit(",")), F.lit(_CELL), 1)
    return F.transform(cells, lambda c: F.replace(c, F.lit('"'), F.lit("")))


def bind_by_header(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Data lines with one text column for each of ``columns``, bound by their file's own header.

    ``headed`` tells whether the header holds exactly these columns, in any order, and ``width``
    counts the line's cells. Headers are one row a file, so a file of any size is joined by
    splitting its lines.
    """
    cells = lines.select("file_name", "line_no", "line_id", "line", csv_cells(F.col("line")).alias("cells"))
    headers = cells.where("line_no = 1").groupBy("file_name").agg(F.min_by("cells", "line_id").alias("header"))
    rows = cells.where("line_no > 1").join(headers, "file_name", "left")
    headed = F.coalesce(F.sort_array("header") == F.array(*[F.lit(c) for c in sorted(columns)]), F.lit(False))
    bound = [F.get("cells", F.array_position("header", c).cast("int") - 1).alias(c) for c in columns]
    return rows.select("file_name", "line_no", "line_id", "line", headed.alias("headed"), F.size("cells").alias("width"), *bound)


def check_panel_lines(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """Staged panel lines with their typed cells and ``reason``, null for lines that can be used."""
    year, value = (PANEL_SCHEMA[name].dataType for name in ("Year", "Value"))
    names = entities.select(F.lower(trim_space(F.col("entity_name"))).alias("_key"), F.col("entity_name").alias("_entity"))
    rows = bind_by_header(lines, PANEL_SCHEMA.names).withColumn("_key", F.lower(trim_space(F.col("Country"))))
    rows = rows.join(bounded_broadcast(names), "_key", "left")
    rows = rows.withColumns({"Year": read_cell(F.col("Year"), year), "Value": read_cell(F.col("Value"), value)})
    reason = (
        F.when(~F.col("headed"), "unusable header")
        .when(F.col("width") != len(PANEL_SCHEMA), "wrong number of cells")
        .when(F.col("_entity").isNull(), "unknown country")
        .when(F.col("Year").isNull(), "unreadable year")
        .when(F.col("Value").isNull() | F.isnan("Value") | (F.abs("Value") == float("inf")), "unreadable value")
    )
    return rows.select(F.col("_entity").alias("Country"), "Year", "Value", "file_name", "line_no", "line_id", "line", reason.alias("reason"))


def latest_file_panel(usable: DataFrame) -> DataFrame:
    """One row for each country and year: the value of the last file, and how many lines had one."""
    last = F.max_by(F.struct("Value", "file_name", "line_no"), F.struct("file_name", "line_no", "line_id"))
    cells = usable.groupBy("Country", "Year").agg(last.alias("_last"), F.count("*").alias("lines"))
    return cells.select("Country", "Year", "_last.Value", "_last.file_name", "_last.line_no", "lines")


def staged_panel_import(spark: SparkSession, data_dir: str, checked_dir: str | None = None) -> DataFrame:
    """The clean panel of all staged panel files.

    The checked lines are written once, those in quarantine to the folder ``usable=false``.
    """
    path = checked_dir or fresh_path(spark, "staged-panel-lines")
    lines = read_table(spark, data_dir, "staged_lines").where(F.col("file_name").startswith("drop/panel/"))
    checked = check_panel_lines(lines, read_table(spark, data_dir, "entity_codes")).withColumn("usable", F.col("reason").isNull())
    checked.write.partitionBy("usable").parquet(path)
    return latest_file_panel(spark.read.schema(checked.schema).parquet(path).where("usable"))
