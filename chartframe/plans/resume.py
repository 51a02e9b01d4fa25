"""Continuing chart requests that stopped: the prompt of the stage each one lacks, and its answer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions import specs as S
from chartframe.functions.complete import Model, complete_once, keyword_table_model
from chartframe.operators import replies as R
from chartframe.operators import requests as Q
from chartframe.session import fresh_path
from chartframe.sources.catalog import ddl_type
from chartframe.sources.chart_catalog import CATALOG_TABLES, catalog_tables
from chartframe.sources.tables import read_table

TEMPLATES = {
    "table": "Choose petal_measures, vine_measures, country_panel or sensor_readings: {instruction}",
    "sql": "Write a query on {table}: {instruction}",
    "spec": "Choose ScatterChart, BarChart, PieChart or LineChart for {columns}: {instruction}",
    "options": "Write options for {graphtype} of {columns}: {instruction}",
}
#: The second app asks for options that name their data instead of holding them.
PLACEHOLDER_OPTIONS = "Write options with data placeholders for {table}: {instruction}"


def by_table(values: dict[str, str]) -> Column:
    """The value of the row's ``table_name``."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("table_name")]


def stopped_prompts(requests: DataFrame, replies: DataFrame, keywords: dict[str, list[str]], tables: dict[str, DataFrame]) -> DataFrame:
    """The next prompt of every request that can be sent and is not done: request_id, stage, prompt.

    The table is the one that the model chose, else the one that the request's keywords choose.
    Without chosen columns all columns of the table are named.
    """
    sendable = Q.validate(requests, keep=("app", "columns")).where("problem is null").select("request_id", "app", "columns", "clean")
    stopped = R.outcomes(requests, replies).where("stopped_at is not null").select("request_id", F.col("stopped_at").alias("stage"))
    chosen = Q.resolve_tables(R.stage_final(replies, "table")).select("request_id", F.col("table_name").alias("_chosen"))
    specs = Q.parse_specs(R.stage_final(replies, "spec"), requests).select("request_id", "graphtype", F.col("columns").alias("_drawn"))
    rows = sendable.join(stopped, "request_id").join(Q.route(requests, keywords), "request_id")
    rows = rows.join(chosen, "request_id", "left").join(specs, "request_id", "left").withColumn("table_name", F.coalesce("_chosen", "table_name"))

    definitions = {name: f"{name} ({', '.join(f'`{f.name}` {ddl_type(f.dataType)}' for f in df.schema)})" for name, df in tables.items()}
    every_column = by_table({name: ", ".join(df.columns) for name, df in tables.items()})
    columns = F.when(F.col("stage") == "options", F.col("_drawn")).otherwise(F.col("columns"))
    slots = {
        "instruction": F.col("clean"),
        "table": by_table(definitions),
        "columns": F.coalesce(F.array_join(columns, ", "), every_column),
        "graphtype": F.col("graphtype"),
    }
    prompt = F.when((F.col("stage") == "options") & (F.col("app") == "dataset_flow"), S.render_template(PLACEHOLDER_OPTIONS, slots))
    for stage, template in TEMPLATES.items():
        prompt = prompt.when(F.col("stage") == stage, S.render_template(template, slots))
    return rows.select("request_id", "stage", prompt.alias("prompt"))


def with_leaders(prompts: DataFrame) -> DataFrame:
    """Adds ``leader_id``, the smallest request with the same prompt, whose answer serves them all."""
    return prompts.join(prompts.groupBy("prompt").agg(F.min("request_id").alias("leader_id")), "prompt").select("request_id", "stage", "prompt", "leader_id")


# ---------------------------------------------------------------------------
# Jobs over the data folder


def resume_stopped_requests(
    spark: SparkSession,
    data_dir: str,
    model_factory: Callable[[], Model] | None = None,
    store: str | None = None,
    calls_at_once: int = 32,
) -> DataFrame:
    """Sends the next prompt of every stopped request, equal ones once, and keeps the answers.

    The answers lie in ``store`` by prompt; with the same folder a later run sends only what has
    none yet. Without a caller's model a keyword model answers, which knows tables only.
    """
    keywords = Q.keyword_lists(read_table(spark, data_dir, "route_keywords"))
    requests, replies = read_table(spark, data_dir, "chart_requests"), read_table(spark, data_dir, "model_replies")
    path = fresh_path(spark, "next-prompts")
    with_leaders(stopped_prompts(requests, replies, keywords, catalog_tables(spark, data_dir))).write.parquet(path)
    prompts = spark.read.parquet(path)
    complete_once(prompts, model_factory or keyword_table_model(keywords, CATALOG_TABLES), store or fresh_path(spark, "answers"), calls_at_once)
    return prompts
