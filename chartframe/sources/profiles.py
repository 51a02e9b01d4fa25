"""Column profiles that grow with their table.

Each load of new rows adds a small profile for each month: counts, extremes and a sketch of the
distinct values. Profiles add up, so the figures up to any month come from the stored profiles
alone, whatever the order in which loads arrived; no earlier row is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.session import fresh_path
from chartframe.sources.tables import read_table

#: Binary logarithm of the sketches' size. The standard error of 2**16 slots is 0.4%.
SKETCH_SIZE = 16
OBSERVATION_COLUMNS = {
    "obs_id": F.col,
    "batch_id": F.col,
    "country": lambda _: F.col("obs_key.country"),
    "year": lambda _: F.col("obs_key.year"),
    "entity_code": F.col,
    "indicator_code": F.col,
    "value": F.col,
}
NUMERIC = ("obs_id", "batch_id", "value")


def profile_rows(rows: DataFrame, columns: dict[str, Column], numeric: tuple[str, ...], month: Column) -> DataFrame:
    """The profile of these rows by month and column, in a form that can be added to others."""
    figures, entries = [], []
    for i, (name, c) in enumerate(columns.items()):
        number = c.cast("double") if name in numeric else F.lit(None).cast("double")
        number = F.when(~F.isnan(number), number)
        # Adding zero makes the two zeros of a double equal.
        text = (c + F.lit(0)).cast("string") if name in numeric else c.cast("string")
        figures += [F.count(c).alias(f"n{i}"), F.min(number).alias(f"lo{i}"), F.max(number).alias(f"hi{i}"), F.hll_sketch_agg(text, SKETCH_SIZE).alias(f"s{i}")]
        entries.append(
            F.struct(F.lit(name).alias("column_name"), (F.col("total_rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"), F.col(f"s{i}").alias("sketch"))
        )
    months = rows.groupBy(month.alias("month")).agg(F.count("*").alias("total_rows"), *figures)
    return months.select("month", "total_rows", F.inline(F.array(*entries)))


def add_profile(profile: DataFrame, store: str, load: str) -> None:
    """Adds one load's profile to the store. A load counts once: adding its name again fails."""
    profile.write.mode("errorifexists").parquet(f"{store.rstrip('/')}/load={load}")


def growing_profile(spark: SparkSession, store: str) -> DataFrame:
    """Per month with rows and column: the figures of all rows of that month and those before it."""
    added = spark.read.parquet(store).groupBy("month", "column_name").agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("nulls").alias("nulls"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    so_far = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "month",
        "column_name",
        F.sum("total_rows").over(so_far).alias("total_rows"),
        F.sum("nulls").over(so_far).alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_distinct"),
        F.min("min_value").over(so_far).alias("min_value"),
        F.max("max_value").over(so_far).alias("max_value"),
    )


def observations_profile(rows: DataFrame) -> DataFrame:
    return profile_rows(rows, {name: of(name) for name, of in OBSERVATION_COLUMNS.items()}, NUMERIC, F.trunc("fetched_at", "month"))


def panel_growing_profile(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The profile of the downloads month by month.

    With the ``store`` of an earlier run only rows fetched after its last month are read. Late rows
    of a month that is already stored are added by ``add_profile`` as a load of their own.
    """
    rows = read_table(spark, data_dir, "panel_observations")
    if store is not None:
        last = spark.read.parquet(store).agg(F.max("month")).first()[0]
        rows = rows.where(F.col("fetched_at") >= F.add_months(F.lit(last), 1))
        load = f"after-{last}"
    else:
        store, load = fresh_path(spark, "column-profiles"), "first"
    add_profile(observations_profile(rows), store, load)
    return growing_profile(spark, store)
