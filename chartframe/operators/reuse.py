"""Where model calls can be saved: equal requests, and rules that agree with the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.operators import requests as Q
from chartframe.sources.tables import read_table


def reuse_groups(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Groups of sendable requests that ask for the same thing, and the calls each could save.

    Requests are equal in app, columns, graph type and clean instruction, whose case does not
    matter. The earliest of a group leads it; the calls of the others need not have been made.

    All of this is shuffled as a digest, in bytes: as hexadecimal text it would take twice the room.
    """
    checked = Q.validate(requests, keep=("app", "columns", "graphtype", "submitted_at")).where("problem is null")
    asked = F.to_json(F.struct("app", F.lower("clean").alias("clean"), "columns", "graphtype"), {"ignoreNullFields": "false"})
    keyed = checked.select("request_id", "submitted_at", F.unhex(F.sha2(asked, 256)).alias("asked"))
    groups = keyed.groupBy("asked").agg(
        F.min(F.struct("submitted_at", "request_id"))["request_id"].alias("leader_id"), F.count("*").alias("group_size")
    )
    calls = replies.groupBy("request_id").agg(F.count_distinct("reply_id").alias("calls"))
    saved = F.when(F.col("request_id") == F.col("leader_id"), 0).otherwise(F.coalesce("calls", F.lit(0)))
    return keyed.join(groups, "asked").join(calls, "request_id", "left").select("request_id", "leader_id", "group_size", saved.cast("bigint").alias("saved_calls"))


def agreement(choices: DataFrame) -> DataFrame:
    """How often each rule choice met each model choice, and its share of that rule choice."""
    counts = choices.groupBy("rule_choice", "model_choice").agg(F.count("*").alias("requests"))
    totals = counts.groupBy(F.col("rule_choice").alias("of")).agg(F.sum("requests").alias("all"))
    return counts.join(totals, F.col("rule_choice").eqNullSafe(F.col("of"))).select(
        "rule_choice",
        "model_choice",
        "requests",
        (F.col("requests") / F.col("all")).alias("share"),
        F.col("rule_choice").eqNullSafe(F.col("model_choice")).alias("agree"),
    )


# ---------------------------------------------------------------------------
# Jobs over the data folder


def request_reuse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reuse_groups(read_table(spark, data_dir, "chart_requests"), read_table(spark, data_dir, "model_replies"))


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table and chart choices of the rules against the model's usable ones."""
    stages = {
        "table": (Q.route_requests(spark, data_dir), Q.resolve_table_replies(spark, data_dir), "table_name"),
        "spec": (Q.recommend_chart(spark, data_dir), Q.parse_chart_specs(spark, data_dir), "graphtype"),
    }
    parts = []
    for stage, (rule, model, choice) in stages.items():
        chosen = model.where("status = 'ok'").select("request_id", F.col(choice).alias("model_choice"))
        pairs = chosen.join(rule.select("request_id", F.col(choice).alias("rule_choice")), "request_id")
        parts.append(agreement(pairs).select(F.lit(stage).alias("stage"), "*"))
    return parts[0].unionByName(parts[1])
