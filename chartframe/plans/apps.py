"""The two chart apps run in bulk over whole request tables.

Model replies are read from the recorded call log (the model's final reply per
request and stage), so each step is a join keyed by ``request_id``. Generated
SQL runs on the driver, once per distinct accepted text, as a distributed query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions import specs as S
from chartframe.functions.complete import batch_complete, keyword_table_model
from chartframe.operators import replies as R
from chartframe.operators import requests as Q
from chartframe.plans import sql as plans_sql
from chartframe.session import cut_lineage, fresh_path
from chartframe.sources.catalog import ddl_type
from chartframe.sources.chart_catalog import CATALOG_TABLES, catalog_tables, store_catalog
from chartframe.sources.tables import read_table

SQL_TEMPLATE = (
    "Write one Spark SQL query for the request below. Name every output column, put a column whose "
    "name contains Label first when the chart needs a label, and sort the rows.\n"
    "Request: {instruction}\nTable definition:\n{table_definition}\n"
)
#: Rows of a dataset that one page of column arrays holds.
PAGE_ROWS = 1000

TABLE_TEMPLATE = (
    "Pick the one table that best answers the request. Reply with the table name only.\n"
    "Request: {instruction}\nTables: {tables}\n"
)


def table_definitions(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per catalog table with a CREATE TABLE text built from its schema."""
    rows = []
    for name, df in tables.items():
        cols = ",\n  ".join(f"`{f.name}` {ddl_type(f.dataType)}" for f in df.schema.fields)
        rows.append((name, f"CREATE TABLE {name} (\n  {cols}\n)"))
    return spark.createDataFrame(rows, "table_name string, table_definition string")


def result_sizes(spark: SparkSession, checked: DataFrame) -> DataFrame:
    """How many records the query of each accepted request gives: request_id, result_rows.

    Records are counted once per distinct query, as many requests share one.
    """
    accepted = checked.where(F.col("status") == "ok").select("request_id", "sql")
    sizes = plans_sql.answer_texts(spark, accepted).groupBy("sql").agg(F.count(F.lit(1)).alias("result_rows"))
    return accepted.join(sizes, "sql").select("request_id", "result_rows")


def chart_request_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table-flow request: routed table, SQL prompt, SQL verdict, result size, chart and options."""
    requests = read_table(spark, data_dir, "chart_requests").where(F.col("app") == "table_flow")
    replies = read_table(spark, data_dir, "model_replies")
    tables = store_catalog(spark, data_dir)
    routed = Q.route_requests(spark, data_dir)
    defs = F.broadcast(table_definitions(spark, tables))
    prompts = requests.join(routed, "request_id").join(defs, "table_name").select(
        "request_id",
        "table_name",
        S.render_template(
            SQL_TEMPLATE,
            {"instruction": F.col("instruction"), "table_definition": F.col("table_definition")},
        ).alias("sql_prompt"),
    )
    checked = cut_lineage(plans_sql.check_generated_sql(spark, data_dir))
    sizes = result_sizes(spark, checked)
    specs = Q.parse_specs(R.stage_final(replies, "spec"), requests)
    fallback = Q.recommend(
        routed.join(requests.select("request_id", "instruction", "columns"), "request_id"),
        Q.table_profiles(tables),
    ).select("request_id", F.col("graphtype").alias("_rg"), F.col("columns").alias("_rc"))
    options = Q.options_docs(specs, R.stage_final(replies, "options")).select("request_id", "options")
    out = (
        prompts.join(checked.select("request_id", F.col("status").alias("sql_status")), "request_id", "left")
        .join(sizes, "request_id", "left")
        .join(specs.select("request_id", F.col("status").alias("spec_status"), "graphtype", "columns"), "request_id", "left")
        .join(fallback, "request_id", "left")
        .join(options, "request_id", "left")
    )
    use_spec = F.col("spec_status") == "ok"
    return out.select(
        "request_id",
        "table_name",
        "sql_prompt",
        F.coalesce("sql_status", F.lit("missing")).alias("sql_status"),
        F.coalesce("result_rows", F.lit(0)).cast("bigint").alias("result_rows"),
        F.coalesce("spec_status", F.lit("missing")).alias("spec_status"),
        F.when(use_spec, F.col("graphtype")).otherwise(F.col("_rg")).alias("graphtype"),
        F.when(use_spec, F.col("columns")).otherwise(F.col("_rc")).alias("columns"),
        "options",
    )


def dataset_app_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset-flow request: chosen dataset, the number of its pages, options and bound points."""
    requests = read_table(spark, data_dir, "chart_requests").where(F.col("app") == "dataset_flow")
    replies = read_table(spark, data_dir, "model_replies")
    tables = catalog_tables(spark, data_dir)
    chosen = Q.resolve_tables(R.stage_final(replies, "table")).join(requests.select("request_id"), "request_id")
    page_counts = None
    for name, df in tables.items():
        counted = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.ceil(F.col("rows") / PAGE_ROWS).alias("pages"))
        page_counts = counted if page_counts is None else page_counts.unionByName(counted)
    routed = chosen.where(F.col("status") == "ok").select("request_id", "table_name")
    series = Q.bound_series(R.stage_final(replies, "options"), routed)
    # Every row of a table is a point of each series bound to it, so counting needs no points.
    bound = Q.bindable(series, {name: df.columns for name, df in tables.items()})
    points = bound.groupBy("request_id").agg(F.count("*").alias("series"))
    return (
        chosen.join(F.broadcast(page_counts), "table_name", "left")
        .join(points, "request_id", "left")
        .select(
            "request_id",
            F.col("status").alias("dataset_status"),
            "table_name",
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.coalesce("series", F.lit(0)).cast("bigint").alias("bound_series"),
            F.coalesce(F.col("series") * F.col("rows"), F.lit(0)).cast("bigint").alias("points"),
        )
    )


def batch_complete_requests(spark: SparkSession, data_dir: str, model_factory=None, out_dir: str | None = None) -> DataFrame:
    """Table-choice prompts for every sendable request, completed on the executors and stored.

    Without a caller model, a deterministic keyword model answers. Replies are
    written to a folder before they are returned, so retried tasks cannot make
    later steps see two different answers.
    """
    valid = Q.valid_requests(spark, data_dir)
    prompts = valid.select(
        "request_id",
        S.render_template(
            TABLE_TEMPLATE, {"instruction": F.col("clean"), "tables": F.lit(", ".join(CATALOG_TABLES))}
        ).alias("prompt"),
    )
    if model_factory is None:
        keywords = Q.keyword_lists(read_table(spark, data_dir, "route_keywords"))
        model_factory = keyword_table_model(keywords, CATALOG_TABLES)
    path = out_dir or fresh_path(spark, "completions")
    batch_complete(prompts, "prompt", model_factory).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
