"""Keyed upserts of the clean panel, kept restartable without a table format.

The panel table lives below a root folder as immutable Parquet versions plus a
small commit log (Parquet, append-only) naming each version's folder, the
download batches merged into it and how many cells each had. A version is visible
once its log rows are committed, so a stop at any point leaves the last committed
version intact. A rerun reads the log and merges every batch that is new or has
more cells than were merged, such as late ones. Nothing is ever deleted: an interrupted attempt leaves an unreferenced
folder behind.

Merging is ``max_by`` on (fetched_at, obs_id) per (indicator, country, year),
which is associative, commutative and idempotent, so the final table does not
depend on how batches are grouped or ordered, and replaying a batch is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chartframe.operators.panel import PANEL_KEY, clean_observations, keep_latest
from chartframe.session import fresh_path
from chartframe.sources.tables import read_table

STATE_COLUMNS = ["indicator_code", "Country", "Year", "value", "fetched_at", "batch_id", "obs_id"]
STATE_SCHEMA = (
    "indicator_code string, Country string, Year int, value double, fetched_at timestamp_ntz, "
    "batch_id bigint, obs_id bigint"
)
LOG_SCHEMA = "version bigint, path string, batch_id bigint, digest bigint"


def batch_digests(cells: DataFrame) -> DataFrame:
    """Each batch with a checksum of the cells it has, whatever their order and copies."""
    return cells.groupBy("batch_id", "obs_id").agg(F.xxhash64("obs_id").alias("_h")).groupBy("batch_id").agg(F.bit_xor("_h").alias("digest"))


class PanelStore:
    """A versioned panel table keyed by (indicator_code, Country, Year)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def head(self) -> tuple[int, str] | None:
        """(version, folder) of the latest committed version, or None when empty."""
        log = self._log()
        if log is None:
            return None
        row = log.groupBy("version", "path").agg(F.count(F.lit(1))).orderBy(F.col("version").desc()).first()
        return None if row is None else (row.version, row.path)

    def merged_batches(self) -> DataFrame:
        """Batches merged so far, with a checksum of the cells that each merge had of them."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "batch_id bigint, digest bigint")
        return log.where(F.col("batch_id").isNotNull()).select("batch_id", "digest").distinct()

    def table(self, head: tuple[int, str] | None = None) -> DataFrame:
        """Rows of the latest committed version (or of ``head`` when the caller read it)."""
        head = head or self.head()
        if head is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(head[1])

    def merge(self, cells: DataFrame) -> int:
        """Upsert cleaned cells; commit the new version with the batches it covers."""
        head = self.head()
        version = 0 if head is None else head[0] + 1
        merged = keep_latest(self.table(head).select(*STATE_COLUMNS).unionByName(cells.select(*STATE_COLUMNS)))
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        merged.select(*STATE_COLUMNS).write.mode("errorifexists").parquet(path)
        covered = batch_digests(cells)
        # The row without a batch commits the version even if no cell was clean.
        covered = covered.unionByName(self.spark.createDataFrame([(None, 0)], "batch_id bigint, digest bigint"))
        covered.select(
            F.lit(version).cast("bigint").alias("version"), F.lit(path).alias("path"), F.col("batch_id").cast("bigint"), "digest"
        ).coalesce(1).write.mode("append").parquet(self.log_path)
        return version


def upsert_batches(
    spark: SparkSession, cells: DataFrame, store: PanelStore, round_format: str = "yyyy-MM"
) -> DataFrame:
    """Merge download batches into ``store`` in arrival order, one round per calendar unit.

    Batches are ordered by their first fetch; all batches whose first fetch
    formats to the same ``round_format`` text (by default its month) are
    merged in one upsert, so the number of rounds is bounded by the calendar.
    The cleaned cells are staged once, partitioned by round, so each round
    reads only its own partition.
    """
    firsts = cells.groupBy("batch_id").agg(F.min("fetched_at").alias("_first"))
    rounds = firsts.select("batch_id", F.date_format("_first", round_format).alias("_round"))
    # A batch is merged again unless a merge had exactly these cells of it, so late ones are never lost.
    pending = batch_digests(cells).join(store.merged_batches(), ["batch_id", "digest"], "left_anti")
    pending = rounds.join(pending.select("batch_id"), "batch_id")
    order = [r._round for r in pending.select("_round").distinct().orderBy("_round").toLocalIterator()]
    if not order:
        return store.table().select(*STATE_COLUMNS[:-1])
    staged_path = fresh_path(spark, "panel_upsert_stage")
    cells.join(pending, "batch_id").write.partitionBy("_round").parquet(staged_path)
    staged = (
        spark.read.option("basePath", staged_path)
        .schema(STATE_SCHEMA + ", _round string")
        .parquet(staged_path)
    )
    for rnd in order:
        part = staged.where(F.col("_round") == rnd)
        store.merge(part.drop("_round"))
    return store.table().select(*STATE_COLUMNS[:-1])


def panel_upsert_batches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep a full clean panel table current by merging download batches in arrival order."""
    cells = clean_observations(
        read_table(spark, data_dir, "panel_observations"), read_table(spark, data_dir, "entity_codes")
    )
    store = PanelStore(spark, target or fresh_path(spark, "panel_table"))
    return upsert_batches(spark, cells, store)


__all__ = ["PanelStore", "upsert_batches", "panel_upsert_batches", "PANEL_KEY"]
