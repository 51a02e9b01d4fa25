"""The downloaded panel over time: series without holes, months compared, charts out of date.

Steps that compare a request with every value before it would join on an inequality. Here they
first narrow to one series by an equal key, turn values into changes at a point in time, and
read the running totals at the time of the request.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.operators import panel as P
from chartframe.session import spread
from chartframe.sources.tables import read_table

SERIES = ["indicator_code", "Country"]


def calendar_series(panel: DataFrame) -> DataFrame:
    """Each series by calendar year from its first to its last present year; missing years are null."""
    present = panel.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*SERIES, "Year", "value")
    until = F.lead("Year").over(Window.partitionBy(*SERIES).orderBy("Year")) - 1
    present = present.select(*SERIES, F.col("Year").alias("_year"), "value", F.coalesce(until, "Year").alias("_until"))
    years = present.withColumn("Year", F.explode(F.sequence("_year", "_until")))
    return years.select(*SERIES, "Year", F.when(F.col("Year") == F.col("_year"), F.col("value")).alias("value"))


def smoothed_series(panel: DataFrame, years: int = 3) -> DataFrame:
    """Each calendar year with the mean over the last ``years`` calendar years and how many have a value.

    The frame goes by the year's value, not by rows, so older years never fill a gap.
    """
    recent = Window.partitionBy(*SERIES).orderBy("Year").rangeBetween(1 - years, 0)
    return calendar_series(panel).select("*", F.count("value").over(recent).cast("int").alias("n"), F.avg("value").over(recent).alias("smoothed"))


def month_changes(cells: DataFrame) -> DataFrame:
    """Each indicator's downloads by month against the calendar month before, repeats included.

    A month is a collection that holds a (Country, Year) cell as often as it was downloaded.
    ``kept`` is the size of what both months share, ``added`` and ``dropped`` that of what only
    this or only the last one has, as INTERSECT ALL and EXCEPT ALL would give it. Counting each
    month twice, as itself and as the one before, needs no join of two months.
    """
    month = F.trunc("fetched_at", "month").alias("month")
    held = cells.groupBy("indicator_code", month, "Country", "Year").agg(F.count_distinct("obs_id").alias("n"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct("month", F.col("n").alias("now"), none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("n").alias("before")),
    )
    both = held.select("indicator_code", "Country", "Year", F.inline(sides))
    both = both.groupBy("indicator_code", "month", "Country", "Year").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    sums = both.groupBy("indicator_code", "month").agg(
        F.sum(now).alias("downloaded"),
        F.sum(F.least(now, before)).alias("kept"),
        F.sum(F.greatest(now - before, none)).alias("added"),
        F.sum(F.greatest(before - now, none)).alias("dropped"),
    )
    spans = held.groupBy("indicator_code").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = spans.select("indicator_code", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    figures = [F.coalesce(c, none).alias(c) for c in ("downloaded", "kept", "added", "dropped")]
    return months.join(sums, ["indicator_code", "month"], "left").select("indicator_code", "month", *figures)


def names_in_text(text: Column, names: list[tuple[str, str]]) -> Column:
    """The values whose name occurs in the lower-case ``text``, from (lower-case name, value) pairs.

    An occurrence inside one of a longer name does not count. Whether a name stands inside a
    longer one is settled once, so a row is searched for plain text first and by an expression
    only where a longer name could be meant.
    """

    def pattern(name: str) -> str | None:
        around = []
        for longer in {n for n, _ in names if len(n) > len(name)}:
            for at in range(len(longer) - len(name) + 1):
                if longer.startswith(name, at):
                    before, after = re.escape(longer[:at]), re.escape(longer[at + len(name) :])
                    around.append(f"(?!(?<={before}){re.escape(name)}{after})")
        return "".join(around) + re.escape(name) if around else None

    rows = [F.struct(F.lit(n).alias("name"), F.lit(pattern(n)).cast("string").alias("pattern"), F.lit(v).alias("value")) for n, v in names]
    if not rows:
        return F.array().cast("array<string>")
    found = F.filter(F.array(*rows), lambda r: F.contains(text, r["name"]) & (r["pattern"].isNull() | F.rlike(text, r["pattern"])))
    return F.array_distinct(F.transform(found, lambda r: r["value"]))


def requested_series(requests: DataFrame, indicators: DataFrame, entities: DataFrame) -> DataFrame:
    """The requests once for each indicator and country that their instruction names together.

    Both lookups are fixed lists; they are read on the driver and become part of the expression.
    The lower-case text is a column of its own, and the names found are exploded where they are
    found. A filter on them would search the text once more, and lower it again for every name.
    """
    lower = lambda df, name, value: [tuple(r) for r in df.select(F.lower(name), value).distinct().collect()]
    texts = requests.withColumn("_text", F.lower(F.coalesce("instruction", F.lit(""))))
    named = texts.withColumn("indicator_code", F.explode(names_in_text(F.col("_text"), lower(indicators, "indicator_name", "indicator_code"))))
    pairs = named.withColumn("Country", F.explode(names_in_text(F.col("_text"), lower(entities, "entity_name", "entity_name"))))
    return pairs.drop("_text")


def series_changes(cells: DataFrame) -> DataFrame:
    """When a series got a new cell, and when the number of its cells that differ from today changed.

    ``existing`` and ``differing`` are changes at the time ``at``. Copies of a row change nothing.
    """
    cell = Window.partitionBy(*P.PANEL_KEY).orderBy("fetched_at", "obs_id")
    final = F.last("value").over(cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    differs = lambda value: (~value.eqNullSafe(F.col("final"))).cast("int")
    rows = spread(cells.select(*P.PANEL_KEY, "fetched_at", "obs_id", "value"), *P.PANEL_KEY)
    rows = rows.select("*", final.alias("final"), F.lag("value").over(cell).alias("last"), (F.row_number().over(cell) == 1).alias("new"))
    changes = rows.select(
        *SERIES,
        F.col("fetched_at").alias("at"),
        F.col("new").cast("int").alias("existing"),
        (differs(F.col("value")) - F.when(F.col("new"), 0).otherwise(differs(F.col("last")))).alias("differing"),
    )
    return changes.where("existing <> 0 or differing <> 0")


def outdated_charts(asked: DataFrame, cells: DataFrame) -> DataFrame:
    """What happened to each requested series after ``submitted_at``: cells then, changed and added since.

    ``asked`` has a row for each request and series. Series without any cell are left out.
    """
    changes = series_changes(cells.join(asked.select(*SERIES).distinct(), SERIES, "left_semi"))
    asked = asked.select(*SERIES, F.col("submitted_at").alias("at"), "request_id")
    timeline = spread(changes.unionByName(asked, allowMissingColumns=True), *SERIES)
    series = Window.partitionBy(*SERIES).orderBy("at")
    # The frame takes in everything up to the same moment.
    so_far = series.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    always = series.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    found = timeline.select("*", total("existing").alias("cells_then"), total("differing").alias("changed"), F.sum("existing").over(always).alias("cells_now"))
    found = found.where("request_id is not null and cells_now is not null")
    return found.select("request_id", *SERIES, "cells_then", "changed", (F.col("cells_now") - F.col("cells_then")).alias("added"))


# ---------------------------------------------------------------------------
# Jobs over the data folder


def panel_smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-chart data of all series by calendar year, smoothed over three of them."""
    return smoothed_series(P.load_clean_panel(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_observations(read_table(spark, data_dir, "panel_observations"), read_table(spark, data_dir, "entity_codes"))


def download_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_changes(_cells(spark, data_dir))


def _asked(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = (read_table(spark, data_dir, name) for name in ("indicator_codes", "entity_codes"))
    return requested_series(read_table(spark, data_dir, "chart_requests"), *lookups)


def requested_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which series users ask for, and how many years of each the panel holds."""
    asked = _asked(spark, data_dir).groupBy(*SERIES).agg(F.count("*").alias("requests"), F.count_distinct("session_id").alias("sessions"))
    held = P.panel_coverage_gaps(spark, data_dir).select(*SERIES, "present", "last_year")
    return asked.join(held, SERIES, "left").select(*SERIES, "requests", "sessions", F.coalesce("present", F.lit(0)).cast("long").alias("present"), "last_year")


def outdated_request_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested series whose values were revised or extended after the request."""
    return outdated_charts(_asked(spark, data_dir), _cells(spark, data_dir))
