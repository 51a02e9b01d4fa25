"""Panel downloads as a stream: clean each micro-batch, quarantine failures, upsert the table.

Each micro-batch is merged into a :class:`PanelStore` as its next version. Merging
the same cells twice changes nothing, so a batch replayed after a restart is merged
again, and a new stream can go on with a table that has versions already. Late cells
carry their own ``fetched_at`` and lose to newer cells already in the table.
Quarantined rows carry their epoch and attempt; ``quarantined`` reads one attempt each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.operators.panel import parse_int, trim_space
from chartframe.plans.ingest import OBSERVATION_SCHEMA
from chartframe.plans.upsert import STATE_COLUMNS, PanelStore
from chartframe.session import fresh_path
from chartframe.sources.tables import bounded_broadcast, read_table, table_files


def split_cleaned(batch: DataFrame, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean cells, quarantined rows) of one batch of downloaded cells."""
    lookup = bounded_broadcast(
        entities.select(F.lower("entity_name").alias("_name_key"), F.col("entity_name").alias("Country"))
    )
    tagged = batch.select(
        "*",
        F.lower(trim_space(F.col("obs_key.country"))).alias("_name_key"),
        parse_int(trim_space(F.col("obs_key.year"))).alias("Year"),
    ).join(lookup, "_name_key", "left")
    ok = F.col("Country").isNotNull() & F.col("Year").isNotNull()
    reason = F.when(F.col("Country").isNull(), "unknown_country").otherwise("bad_year")
    clean = tagged.where(ok).select(*STATE_COLUMNS)
    bad = tagged.where(~ok).select(*[c for c in batch.columns], reason.alias("problem"))
    return clean, bad


def stream_panel(
    spark: SparkSession,
    source_dir: str,
    entities: DataFrame,
    store: PanelStore,
    checkpoint: str,
    quarantine: str,
    glob: str = "*.parquet",
    files_per_batch: int = 1000,
):
    """Start the stream (available-now trigger) and return the query handle."""
    cells = (
        spark.readStream.schema(OBSERVATION_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def apply(batch: DataFrame, epoch: int) -> None:
        clean, bad = split_cleaned(batch, entities)
        marked = bad.withColumns({"epoch": F.lit(epoch).cast("long"), "attempt": F.lit(uuid.uuid4().hex)})
        marked.write.mode("append").parquet(quarantine)
        store.merge(clean)

    return (
        cells.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined rows of one stream, each once even if its batch was replayed."""
    rows = spark.read.parquet(quarantine)
    attempts = rows.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return rows.join(attempts, ["epoch", "attempt"], "left_semi").drop("attempt")


def panel_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the download table as a stream into a keyed panel table; return the final table."""
    base = root or fresh_path(spark, "panel_stream")
    store = PanelStore(spark, f"{base}/table")
    entities = read_table(spark, data_dir, "entity_codes")
    query = stream_panel(
        spark, table_files(data_dir, "panel_observations"), entities, store, f"{base}/checkpoint", f"{base}/quarantine", glob="*"
    )
    query.awaitTermination()
    return store.table().select(*STATE_COLUMNS[:-1])
