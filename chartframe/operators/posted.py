"""Data of posted charts by column name: wide tables, pie slices and drill-down items.

A posted chart is a header row (position 0) and data rows whose cells are a JSON array, bound to
the header by position. Charts without a header, or with several, cannot be bound and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions import specs as S
from chartframe.functions.columns import column, number
from chartframe.operators.payloads import json_cells
from chartframe.sources.tables import read_table

#: Columns of the wide table of posted rows.
WIDE_COLUMNS = {
    "product": "string",
    "price": "double",
    "amount": "double",
    "genre": "string",
    "rank_MartA": "double",
    "rank_MartB": "double",
    "rank_MartC": "double",
    "YearLabel": "string",
    "Own": "double",
    "Other": "double",
    "Label": "string",
    "value": "double",
}
RANKS = ["rank_MartA", "rank_MartB", "rank_MartC"]


def chart_headers(chart_rows: DataFrame) -> DataFrame:
    """The column names of every chart with exactly one header row: chart_id, header."""
    heads = chart_rows.where(F.col("position") == 0).groupBy("chart_id").agg(F.count("*").alias("n"), F.first("cells").alias("cells"))
    return heads.where("n = 1").select("chart_id", F.from_json("cells", "array<string>").alias("header")).where("header is not null")


def headed_rows(chart_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows with their chart's header and their cells as text."""
    data = chart_rows.where(F.col("position") > 0).select("row_id", "chart_id", "position", json_cells(F.col("cells")).alias("texts"))
    return data.join(headers, "chart_id")


def named_cell(name: str) -> Column:
    """The cell under the first header of this name; null if there is none."""
    return F.get("texts", F.array_position("header", name).cast("int") - 1)


def wide_rows(chart_rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows of all charts that share their header with another chart, as one typed table."""
    headers = chart_headers(chart_rows)
    shared = headers.groupBy("header").agg(F.count("*").alias("charts")).where("charts > 1").select("header")
    rows = headed_rows(chart_rows, headers.join(shared, "header").select("chart_id", "header"))
    typed = [(named_cell(c) if kind == "string" else number(named_cell(c))).alias(c) for c, kind in columns.items()]
    return rows.select("row_id", "chart_id", "position", *typed)


def pie_slices(chart_rows: DataFrame, label: str, value: str) -> DataFrame:
    """Each label's share of its own chart, for charts of just these two columns.

    A chart is drawable if no slice is negative and their sum is above zero; the slices of
    others have no share. Slices are totalled first, so a chart's sum is taken over few rows.
    """
    headers = chart_headers(chart_rows).where(F.col("header") == F.array(F.lit(label), F.lit(value)))
    rows = headed_rows(chart_rows, headers).select("chart_id", named_cell(label).alias(label), number(named_cell(value)).alias("v"))
    slices = rows.where("v is not null").groupBy("chart_id", column(label)).agg(F.sum("v").alias("total"))
    charts = slices.groupBy("chart_id").agg(F.sum("total").alias("whole"), F.min("total").alias("least"))
    drawable = (F.col("least") >= 0) & (F.col("whole") > 0)
    return slices.join(charts, "chart_id").select(
        "chart_id", column(label), "total", F.when(drawable, F.col("total") / F.col("whole")).alias("share"), drawable.alias("drawable")
    )


def selected_items(chart_rows: DataFrame, item: str, bar: str, measures: list[str]) -> DataFrame:
    """The row with the longest bar of every chart that has all these columns.

    Ties go to the smaller position, then the smaller ``row_id``. Returns ``chart_id``, ``row_id``,
    ``title`` and ``cells``, the measures as numbers.
    """
    wanted = F.array(*map(F.lit, [item, bar, *measures]))
    rows = headed_rows(chart_rows, chart_headers(chart_rows).where(F.size(F.array_except(wanted, "header")) == 0))
    found = F.struct("row_id", named_cell(item).alias("title"), F.array(*[number(named_cell(m)) for m in measures]).alias("cells"))
    rows = rows.select("chart_id", "row_id", "position", number(named_cell(bar)).alias("bar"), found.alias("found")).where("bar is not null")
    longest = F.max_by("found", F.struct("bar", -F.col("position"), -F.col("row_id")))
    return rows.groupBy("chart_id").agg(longest.alias("found")).select("chart_id", "found.*")


def chart_documents(chart_rows: DataFrame) -> DataFrame:
    """One JSON document of chart type, data rows and options for every posted chart with a measure.

    The label is the first column whose name contains 'Label', else the first column; measures are
    the others with a number in any row. Data start with the names, and rows keep their order.
    A document holds all rows of its chart, so a chart must fit into a task.
    """
    cells = F.struct("position", "row_id", "texts", F.transform("texts", number).alias("numbers"))
    charts = headed_rows(chart_rows, chart_headers(chart_rows)).groupBy("chart_id", "header").agg(F.array_sort(F.collect_list(cells)).alias("rows"))
    named = F.array_position(F.transform("header", lambda h: h.contains("Label")), True).cast("int")
    charts = charts.where(F.size("header") > 1).withColumn("label", F.greatest(F.coalesce(named, F.lit(0)) - 1, F.lit(0)))
    others = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda i: i != F.col("label"))
    measures = F.filter(others, lambda i: F.exists("rows", lambda r: F.get(r["numbers"], i).isNotNull()))
    charts = charts.withColumn("measures", measures).where(F.size("measures") > 0)
    names = F.transform(F.concat(F.array("label"), "measures"), lambda i: F.get("header", i))

    slices = pie_slices(chart_rows, "Label", "value").groupBy("chart_id").agg((F.every("drawable") & (F.count("*") <= 8)).alias("pie"))
    kind = F.when(F.get("header", F.col("label")).contains("Year"), "LineChart").when(F.col("pie"), "PieChart").otherwise("BarChart")
    charts = charts.join(slices, "chart_id", "left").select("chart_id", "rows", "label", "measures", names.alias("names"), kind.alias("graphtype"))

    def values(r: Column) -> Column:
        label = F.get(r["texts"], F.col("label")).cast("variant")
        return F.concat(F.array(label), F.transform("measures", lambda i: F.get(r["numbers"], i).cast("variant")))

    data = F.concat(F.array(F.transform("names", lambda n: n.cast("variant"))), F.transform("rows", values))
    legend = F.struct(S.default_legend(F.col("graphtype"), F.col("names")).alias("position"))
    options = F.struct(S.default_title(F.col("graphtype"), F.col("names")).alias("title"), legend.alias("legend"))
    document = F.to_json(F.struct("graphtype", data.alias("data"), options.alias("options")), {"ignoreNullFields": "false"})
    return charts.select("chart_id", "graphtype", document.alias("document"))


# ---------------------------------------------------------------------------
# Jobs over the data folder


def chart_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted rows of recurring headers as one wide table."""
    return wide_rows(read_table(spark, data_dir, "chart_rows"), WIDE_COLUMNS)


def posted_pie_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the slices of every posted label and value chart."""
    return pie_slices(read_table(spark, data_dir, "chart_rows"), "Label", "value")


def drilldown_selected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop ranks of the most expensive product of every posted product chart."""
    items = selected_items(read_table(spark, data_dir, "chart_rows"), "product", "price", RANKS)
    shops = F.array(*[F.struct(F.lit(r.removeprefix("rank_")).alias("MartName"), F.get("cells", i).alias("rank")) for i, r in enumerate(RANKS)])
    return items.select("chart_id", "row_id", "title", F.inline(shops))


def posted_chart_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posted chart as a document that can be drawn again without a model."""
    return chart_documents(read_table(spark, data_dir, "chart_rows"))
