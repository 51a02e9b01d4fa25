"""The model-call log: final replies per request and stage, health and cost figures.

Copies of a log row share ``reply_id``. Request-level jobs hash-partition the
log once by ``request_id``; the de-duplication, the per-stage collapse and the
per-request roll-up all reuse that partitioning, so the log is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.sources.tables import read_table

STAGES = ["table", "sql", "spec", "options"]
APPS = ["table_flow", "dataset_flow"]


def distinct_calls(replies: DataFrame, by_request: bool = True) -> DataFrame:
    """One row per ``reply_id``.

    With ``by_request`` the log is first hash-partitioned by ``request_id`` so
    that later request-keyed aggregations need no further shuffle.
    """
    if by_request:
        replies = replies.repartition("request_id")
        keyed = ["request_id", "reply_id"]
    else:
        keyed = ["reply_id"]
    rest = [c for c in replies.columns if c not in keyed]
    return replies.groupBy(*keyed).agg(*[F.first(c).alias(c) for c in rest])


def final_replies(replies: DataFrame) -> DataFrame:
    """One row per (request_id, stage): the final attempt, its outcome and retry cost.

    Final is the largest attempt, ties to the later ``replied_at``, then the
    larger ``reply_id``.
    """
    calls = distinct_calls(replies)
    final = F.max_by(
        F.struct("reply_id", "reply", "model", "error"), F.struct("attempt", "replied_at", "reply_id")
    )
    return calls.groupBy("request_id", "stage").agg(
        F.count(F.lit(1)).alias("calls"),
        final.alias("_f"),
        F.sum("latency_ms").cast("bigint").alias("total_latency_ms"),
        F.min("replied_at").alias("first_at"),
        F.max("replied_at").alias("last_at"),
    ).select(
        "request_id",
        "stage",
        "calls",
        F.col("_f.reply_id").alias("final_reply_id"),
        F.col("_f.reply").isNotNull().alias("ok"),
        F.col("_f.reply").alias("reply"),
        F.col("_f.model").alias("model"),
        "total_latency_ms",
        "first_at",
        "last_at",
    )


def stage_final(replies: DataFrame, stage: str) -> DataFrame:
    """Final replies of one stage: request_id, reply, calls."""
    return final_replies(replies.where(F.col("stage") == stage)).select("request_id", "reply", "calls")


def call_stats(calls: DataFrame) -> DataFrame:
    """Daily count, failures, retries and latency per model and stage over distinct calls."""
    return calls.groupBy(F.to_date("replied_at").alias("day"), "model", "stage").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("reply").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retried"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    ).select(
        "day",
        "model",
        "stage",
        "calls",
        "failed",
        (F.col("failed") / F.col("calls")).alias("failure_rate"),
        "retried",
        "mean_latency_ms",
        "max_latency_ms",
    )


def outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per request: the first stage lacking a successful final reply, or null when done."""
    per_stage = final_replies(replies)
    stage_no = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    rolled = per_stage.groupBy("request_id").agg(
        F.sum("calls").alias("calls"),
        F.sum("total_latency_ms").alias("latency_ms"),
        *[F.max(F.when((F.col("stage") == s) & F.col("ok"), 1).otherwise(0)).alias(f"_ok_{s}") for s in STAGES],
    )
    joined = requests.select("request_id", "app").join(rolled, "request_id", "left")
    stopped = F.lit(None).cast("string")
    for s in reversed(STAGES):
        stopped = F.when(F.coalesce(F.col(f"_ok_{s}"), F.lit(0)) == 0, F.lit(s)).otherwise(stopped)
    done = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stopped_at"))
    return joined.select(
        "request_id",
        "app",
        stopped.alias("stopped_at"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("latency_ms", F.lit(0)).cast("bigint").alias("latency_ms"),
    ).select(
        "request_id",
        "app",
        "stopped_at",
        F.when(F.col("stopped_at").isNull(), 4).otherwise(done - 1).cast("int").alias("stages_ok"),
        "calls",
        "latency_ms",
    )


def cost_by_outcome(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per app and outcome (the stage a request stopped at, or 'done'): what the model cost.

    Requests, distinct model calls, failed calls (no reply), retried calls
    (attempt above 1), total latency and mean latency per request. The failed
    and retried counts come from narrow flag rows (ids and two booleans, no
    reply text) partitioned once by ``request_id``; copies fold and requests
    roll up on that partitioning, and the final roll-up combines map-side.
    """
    flags = replies.select(
        "request_id",
        "reply_id",
        F.col("reply").isNull().alias("_failed"),
        (F.col("attempt") > 1).alias("_retried"),
    ).repartition("request_id")
    calls = flags.groupBy("request_id", "reply_id").agg(
        F.max("_failed").alias("_failed"), F.max("_retried").alias("_retried")
    )
    per_request = calls.groupBy("request_id").agg(
        F.count(F.when(F.col("_failed"), 1)).alias("failed"),
        F.count(F.when(F.col("_retried"), 1)).alias("retried"),
    )
    joined = outcomes(requests, replies).join(per_request, "request_id", "left")
    return joined.groupBy("app", F.coalesce("stopped_at", F.lit("done")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum(F.coalesce("failed", F.lit(0))).cast("bigint").alias("failed_calls"),
        F.sum(F.coalesce("retried", F.lit(0))).cast("bigint").alias("retried_calls"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def funnel(outcome: DataFrame) -> DataFrame:
    """Reached and passed counts per (app, stage), zero rows included."""
    spark = outcome.sparkSession
    steps = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_no")) for i, s in enumerate(STAGES)]
    )
    per = outcome.select("app", "stages_ok", F.inline(steps)).groupBy("app", "stage", "stage_no").agg(
        F.count(F.when(F.col("stages_ok") >= F.col("stage_no") - 1, 1)).alias("reached"),
        F.count(F.when(F.col("stages_ok") >= F.col("stage_no"), 1)).alias("passed"),
    )
    grid = spark.createDataFrame(
        [(a, s, i + 1) for a in APPS for i, s in enumerate(STAGES)], "app string, stage string, stage_no int"
    )
    both = grid.join(F.broadcast(per.drop("stage_no")), ["app", "stage"], "left")
    return both.select(
        "app",
        "stage",
        "stage_no",
        F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached"),
        F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
    ).withColumn("pass_rate", F.try_divide(F.col("passed"), F.nullif(F.col("reached"), F.lit(0))).cast("double"))


# ---------------------------------------------------------------------------
# Jobs over the data folder


def reply_log_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_replies(read_table(spark, data_dir, "model_replies"))


def model_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = distinct_calls(read_table(spark, data_dir, "model_replies"), by_request=False)
    return call_stats(calls)


def latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per (model, stage); values occur in the data."""
    calls = distinct_calls(read_table(spark, data_dir, "model_replies"), by_request=False)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return calls.groupBy("model", "stage").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")).select(
        "model",
        "stage",
        "calls",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes(read_table(spark, data_dir, "chart_requests"), read_table(spark, data_dir, "model_replies"))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(request_outcomes(spark, data_dir))


def reply_cost_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model cost of chart requests per app and outcome, for a cost-of-failure chart."""
    return cost_by_outcome(read_table(spark, data_dir, "chart_requests"), read_table(spark, data_dir, "model_replies"))
