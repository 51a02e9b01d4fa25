"""Indicator panels: cleaning downloaded cells and the chart data built on them.

A download (``panel_observations``) holds one cell per row with a composite
``obs_key`` of country name and year as text. Cleaning maps the country to an
entity by trimmed, case-insensitive name, reads the trimmed year as an integer
and keeps, per (indicator, country, year), the cell fetched last (ties to the
larger ``obs_id``). Copies of a row share ``obs_id`` and are identical, so the
keep-latest aggregate is unaffected by them and needs no separate de-duplication
shuffle; the aggregate is ``max_by`` and combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartframe.session import spread
from chartframe.sources.tables import bounded_broadcast, read_table

# Indicator codes the panel jobs chart.
OUTPUT_PER_HEAD = "ECO.GDP.PCAP"
LIFE_EXPECTANCY = "HLT.LIFE.EXP"
POPULATION = "POP.TOTL"

PANEL_KEY = ["indicator_code", "Country", "Year"]

# Leading/trailing white space, as downloads pad names and years with it.
_EDGE_SPACE = r"^\s+|\s+$"


def trim_space(col):
    """Remove white space at both ends (spaces, tabs, newlines, carriage returns)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_int(col):
    """Integer value of a text cell, or null unless it is an optionally signed integer."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("int"))


def clean_observations(obs: DataFrame, entities: DataFrame) -> DataFrame:
    """Downloaded cells with ``Country`` resolved to an entity name and ``Year`` an int.

    Rows whose country matches no entity, or whose year is not an integer, are
    dropped. Repeated rows are kept as they stand.
    """
    lookup = bounded_broadcast(
        entities.select(
            F.lower(F.col("entity_name")).alias("_name_key"),
            F.col("entity_name").alias("Country"),
        )
    )
    year = parse_int(trim_space(F.col("obs_key.year")))
    cells = obs.select(
        "obs_id",
        "batch_id",
        "indicator_code",
        F.lower(trim_space(F.col("obs_key.country"))).alias("_name_key"),
        year.alias("Year"),
        "value",
        "fetched_at",
    ).where(F.col("Year").isNotNull())
    return cells.join(lookup, "_name_key").drop("_name_key")


def keep_latest(cells: DataFrame, key=PANEL_KEY) -> DataFrame:
    """One row per ``key``: the cell with the latest ``fetched_at``, ties to larger ``obs_id``.

    Its value is kept even when null. Output: key columns, value, fetched_at,
    batch_id, obs_id.
    """
    kept = F.max_by(
        F.struct("value", "fetched_at", "batch_id", "obs_id"),
        F.struct("fetched_at", "obs_id"),
    )
    return cells.groupBy(*key).agg(kept.alias("_k")).select(
        *key, "_k.value", "_k.fetched_at", "_k.batch_id", "_k.obs_id"
    )


def clean_panel(obs: DataFrame, entities: DataFrame, indicators=None) -> DataFrame:
    """The clean panel: one row per (indicator_code, Country, Year) with its kept value."""
    if indicators is not None:
        obs = obs.where(F.col("indicator_code").isin(list(indicators)))
    return keep_latest(clean_observations(obs, entities))


def country_panel(obs: DataFrame, entities: DataFrame, indicator: str = OUTPUT_PER_HEAD) -> DataFrame:
    """The managed panel shape: Country, Year, GDPPerCapita for one indicator."""
    return clean_panel(obs, entities, [indicator]).select(
        "Country", "Year", F.col("value").alias("GDPPerCapita")
    )


def load_clean_panel(spark: SparkSession, data_dir: str, indicators=None) -> DataFrame:
    return clean_panel(
        read_table(spark, data_dir, "panel_observations"),
        read_table(spark, data_dir, "entity_codes"),
        indicators,
    )


def load_country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_panel(
        read_table(spark, data_dir, "panel_observations"),
        read_table(spark, data_dir, "entity_codes"),
    )


def entity_attributes(entities: DataFrame) -> DataFrame:
    """Entity lookup keyed by name, broadcast after a size check."""
    return bounded_broadcast(
        entities.select(
            F.col("entity_name").alias("Country"), "region_name", "income_group", "is_aggregate"
        )
    )


def first_entity_names(entities: DataFrame, n: int) -> list[str]:
    """The first ``n`` entity names by entity code: chart parameters from a fixed lookup."""
    rows = entities.orderBy("entity_code").select("entity_name").limit(n).collect()
    return [r.entity_name for r in rows]


# ---------------------------------------------------------------------------
# Reshaping and slicing


def panel_slice(panel: DataFrame, indicator: str, entities: list[str], start: int, end: int) -> DataFrame:
    """One indicator for a list of entities over an inclusive year range."""
    return panel.where(
        (F.col("indicator_code") == indicator)
        & F.col("Country").isin(entities)
        & F.col("Year").between(start, end)
    ).select("Country", "Year", "value")


def flatten_key(obs: DataFrame, indicator: str) -> DataFrame:
    """The composite (country, year) key and value as named columns, no cleaning."""
    return obs.where(F.col("indicator_code") == indicator).select(
        "obs_id",
        F.col("obs_key.country").alias("Country"),
        parse_int(trim_space(F.col("obs_key.year"))).alias("Year"),
        F.col("value").alias("GDPPerCapita"),
    )


def series_pivot(df: DataFrame, x: str, series: str, value: str, names: list[str], aliases: list[str]) -> DataFrame:
    """Long (x, series, value) rows to one row per x and one column per named series.

    Names are given, so no eager distinct job runs; each output column is one
    conditional aggregate, and missing cells are null.
    """
    cols = [F.max(F.when(F.col(series) == n, F.col(value))).alias(a) for n, a in zip(names, aliases)]
    return df.where(F.col(series).isin(names)).groupBy(x).agg(*cols)


def year_growth(panel: DataFrame) -> DataFrame:
    """Change of each country's value from its previous present year."""
    w = Window.partitionBy("Country").orderBy("Year")
    prev_year = F.lag("Year").over(w)
    prev_value = F.lag("GDPPerCapita").over(w)
    return (
        panel.select("Country", "Year", "GDPPerCapita", prev_year.alias("prev_year"), prev_value.alias("prev_value"))
        .withColumn("growth", F.try_subtract(F.try_divide("GDPPerCapita", F.nullif(F.col("prev_value"), F.lit(0.0))), F.lit(1.0)))
        .withColumn("gap_years", (F.col("Year") - F.col("prev_year")).cast("int"))
    )


def rank_by_year(panel: DataFrame) -> DataFrame:
    """Row number, rank, dense rank and quartile of each country within its year.

    Equal values share their ranks; the row number and quartile then follow the name.
    """
    by_value = Window.partitionBy("Year").orderBy(F.col("GDPPerCapita").desc())
    w = Window.partitionBy("Year").orderBy(F.col("GDPPerCapita").desc(), F.col("Country").asc())
    return panel.select(
        "Country",
        "Year",
        "GDPPerCapita",
        F.row_number().over(w).alias("rn"),
        F.rank().over(by_value).alias("rnk"),
        F.dense_rank().over(by_value).alias("drnk"),
        F.ntile(4).over(w).alias("quartile"),
    )


def coverage_gaps(panel: DataFrame) -> DataFrame:
    """Per (indicator, country): first and last present year and the missing years between.

    The clean panel has one row per year, so each group holds at most one row
    per year of its range; the year list per group is bounded by that range.
    """
    present = panel.where(F.col("value").isNotNull())
    return (
        present.groupBy("indicator_code", "Country")
        .agg(
            F.min("Year").alias("first_year"),
            F.max("Year").alias("last_year"),
            F.count(F.lit(1)).alias("present"),
            F.collect_list("Year").alias("_years"),
        )
        .select(
            "indicator_code",
            "Country",
            "first_year",
            "last_year",
            "present",
            F.array_sort(
                F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
            ).alias("missing"),
        )
    )


def batch_conflicts(cells: DataFrame) -> DataFrame:
    """Cells covered by at least two downloads, with how much their values disagree.

    One row of each batch of a cell is marked, so that the marks add up to the number of batches,
    and only values need to be told apart. Two distinct counts would make Spark sort every row
    three times over before the first shuffle, in tasks as large as the pieces of the file. A
    cell that many downloads covered is spread over tasks by its batches, then by its values.
    A missing value counts as one value.
    """
    rows = spread(cells.select(*PANEL_KEY, "batch_id", "fetched_at", "obs_id", "value"), "indicator_code", "Country", "batch_id")
    # Any row of the batch will do, so the order is without meaning.
    place = F.row_number().over(Window.partitionBy(*PANEL_KEY, "batch_id").orderBy("batch_id"))
    marked = rows.withColumn("_marked", F.when(F.col("batch_id").isNotNull() & (place == 1), 1))
    values = marked.groupBy(*PANEL_KEY, "value").agg(
        F.count("_marked").alias("batches"), F.max(F.struct("fetched_at", "obs_id", "value")).alias("latest")
    )
    return (
        values.groupBy(*PANEL_KEY)
        .agg(
            F.sum("batches").alias("batches"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("latest.value").alias("min_value"),
            F.max("latest.value").alias("max_value"),
            F.max("latest")["value"].alias("kept_value"),
        )
        .where(F.col("batches") >= 2)
    )


def revision_trend(cells: DataFrame) -> DataFrame:
    """Per indicator and month of fetch: how often downloads were superseded or revised.

    Every download of a cell is compared with the cell's kept value (the
    keep-latest cell). A download is superseded when it is not the kept cell,
    and revised when its value also differs from the kept value (a missing
    value differs from a present one). Change sizes are the absolute
    differences of revised downloads whose two values are present. Copies of a
    row (same ``obs_id``) count once.

    Copies are folded first, keyed by cell and ``obs_id``, which spreads a
    cell that many downloads covered over many tasks; the join back to the kept cells is
    keyed by cell, where adaptive execution splits a hot cell's downloads; the
    final roll-up combines map-side.
    """
    kept = keep_latest(cells).select(
        *PANEL_KEY, F.col("value").alias("kept_value"), F.col("obs_id").alias("kept_obs_id")
    )
    # Copies are identical rows, so any aggregate keeps their value; max keeps a hash aggregate.
    downloads = cells.groupBy(*PANEL_KEY, "obs_id").agg(
        F.max("value").alias("value"), F.max("fetched_at").alias("fetched_at")
    )
    joined = downloads.join(kept, PANEL_KEY)
    revised = ~F.col("value").eqNullSafe(F.col("kept_value"))
    change = F.when(revised, F.abs(F.col("value") - F.col("kept_value")))
    return joined.groupBy("indicator_code", F.date_format("fetched_at", "yyyy-MM").alias("fetch_month")).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count(F.when(F.col("obs_id") != F.col("kept_obs_id"), 1)).alias("superseded"),
        F.count(F.when(revised, 1)).alias("revised"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


def entity_set_ops(panel: DataFrame, first: int, second: int) -> DataFrame:
    """Which countries report a value in both years, only the first, or only the second.

    One aggregation on Country replaces the intersect and two excepts, so the
    panel is shuffled once.
    """
    rows = panel.where(F.col("Year").isin(first, second) & F.col("GDPPerCapita").isNotNull())
    flags = rows.groupBy("Country").agg(
        F.max((F.col("Year") == first).cast("int")).alias("_a"),
        F.max((F.col("Year") == second).cast("int")).alias("_b"),
    )
    side = (
        F.when((F.col("_a") == 1) & (F.col("_b") == 1), "both")
        .when(F.col("_a") == 1, "first_only")
        .otherwise("second_only")
    )
    return flags.select("Country", side.alias("side"))


# ---------------------------------------------------------------------------
# Jobs over the data folder


def _panel_and_entities(spark, data_dir):
    return load_country_panel(spark, data_dir), read_table(spark, data_dir, "entity_codes")


def panel_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output per head for the first five entities by code, 1995 to 2001."""
    entities = read_table(spark, data_dir, "entity_codes")
    names = first_entity_names(entities, 5)
    panel = load_clean_panel(spark, data_dir, [OUTPUT_PER_HEAD])
    return panel_slice(panel, OUTPUT_PER_HEAD, names, 1995, 2001)


def flatten_panel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw output-per-head cells with the key flattened to Country and integer Year."""
    return flatten_key(read_table(spark, data_dir, "panel_observations"), OUTPUT_PER_HEAD)


def panel_series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-chart data: output per head by year for three entities, 2000 to 2010."""
    panel, entities = _panel_and_entities(spark, data_dir)
    names = first_entity_names(entities, 3)
    wide = series_pivot(
        panel.where(F.col("Year").between(2000, 2010)), "Year", "Country", "GDPPerCapita", names, ["s1", "s2", "s3"]
    )
    return wide.orderBy("Year").select(F.col("Year").cast("string").alias("YearLabel"), "s1", "s2", "s3")


def panel_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_growth(load_country_panel(spark, data_dir))


def _countries_only(panel: DataFrame, entities: DataFrame) -> DataFrame:
    """Panel rows of non-aggregate entities (names absent from the lookup are kept)."""
    attrs = entity_attributes(entities)
    return panel.join(attrs.select("Country", "is_aggregate"), "Country", "left").where(
        ~F.coalesce(F.col("is_aggregate"), F.lit(False))
    ).drop("is_aggregate")


def panel_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, entities = _panel_and_entities(spark, data_dir)
    rows = _countries_only(panel, entities).where(F.col("GDPPerCapita").isNotNull())
    return rank_by_year(rows)


def panel_top_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-n countries by mean output per head (a top-k report: the limit is the feature)."""
    panel, entities = _panel_and_entities(spark, data_dir)
    means = (
        _countries_only(panel, entities)
        .groupBy("Country")
        .agg(F.avg("GDPPerCapita").alias("avg_value"))
        .where(F.col("avg_value").isNotNull())
    )
    top = means.orderBy(F.col("avg_value").desc(), F.col("Country").asc()).limit(n)
    w = Window.orderBy(F.col("avg_value").desc(), F.col("Country").asc())
    return top.select(
        F.row_number().over(w).alias("rank_no"), F.col("Country").alias("Label"), "avg_value"
    )


def panel_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean output per head by (region, income group), per region, and overall."""
    panel, entities = _panel_and_entities(spark, data_dir)
    attrs = entity_attributes(entities)
    rows = panel.join(attrs, "Country").where(~F.col("is_aggregate") & F.col("GDPPerCapita").isNotNull())
    return rows.rollup("region_name", "income_group").agg(
        (F.grouping("region_name") + F.grouping("income_group")).cast("int").alias("level"),
        F.count("GDPPerCapita").alias("n"),
        F.avg("GDPPerCapita").alias("avg_value"),
        F.count_distinct("Country").alias("countries"),
    ).select("level", "region_name", "income_group", "n", "avg_value", "countries")


def panel_batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = clean_observations(
        read_table(spark, data_dir, "panel_observations"), read_table(spark, data_dir, "entity_codes")
    )
    return batch_conflicts(cells)


def panel_revision_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision figures per indicator and month over all downloads, for a revisions chart."""
    cells = clean_observations(
        read_table(spark, data_dir, "panel_observations"), read_table(spark, data_dir, "entity_codes")
    )
    return revision_trend(cells)


def panel_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_gaps(load_clean_panel(spark, data_dir))


def panel_entity_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_set_ops(load_country_panel(spark, data_dir), 2000, 2020)


def panel_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A compound predicate as generated queries write it, applied as a SQL expression."""
    predicate = (
        "(Year BETWEEN 2000 AND 2009 AND Country LIKE 'S%') "
        "OR (Year IN (1995, 2015) AND GDPPerCapita IS NULL) "
        "OR GDPPerCapita > 50000"
    )
    return load_country_panel(spark, data_dir).where(F.expr(predicate))


def panel_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of one country's series, sorted by year then labelled."""
    panel, entities = _panel_and_entities(spark, data_dir)
    country = first_entity_names(entities, 1)
    rows = panel.where((F.col("Country").isin(country)) & (F.col("Year") >= 1990))
    return rows.orderBy("Year").limit(n).select(
        F.col("Year").cast("string").alias("YearLabel"), "GDPPerCapita"
    )


def describe_country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the output-per-head panel with exact figures."""
    from chartframe.sources.catalog import describe_table

    return describe_table(load_country_panel(spark, data_dir))


def describe_observations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw download table with approximate distinct counts."""
    from chartframe.sources.catalog import describe_table

    prof = describe_table(read_table(spark, data_dir, "panel_observations"), approx=True)
    return prof.select(
        "position", "column_name", "data_type", "nulls", F.col("distinct_count").alias("approx_distinct"),
        "min_value", "max_value",
    )


def indicator_cardinality(obs: DataFrame) -> DataFrame:
    """Rows, distinct entities and distinct years per indicator and fetch month.

    The distinct values per group are bounded by the entity list and the year
    range, so the counts are exact: Spark de-duplicates (group, value) pairs
    map-side and shuffles at most one row per pair. A sketch such as
    ``approx_count_distinct`` would save nothing here and can merge two of a
    handful of codes into one register.
    """
    return obs.groupBy(
        "indicator_code", F.trunc(F.to_date("fetched_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity_code").alias("entities"),
        F.count_distinct(trim_space(F.col("obs_key.year"))).alias("years"),
    )


def panel_indicator_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_cardinality(read_table(spark, data_dir, "panel_observations"))


RAW_TABLES = [
    "entity_codes", "indicator_codes", "feature_sets", "route_keywords", "panel_observations",
    "feature_samples", "sample_classes", "chart_requests", "model_replies", "staged_lines", "chart_rows",
]


def table_scan_by_name(spark: SparkSession, data_dir: str, name: str = "Entity_CODES") -> DataFrame:
    """A whole dataset of the data folder by a name in any letter case."""
    from chartframe.sources.catalog import scan_by_name

    tables = {t: read_table(spark, data_dir, t) for t in RAW_TABLES}
    return scan_by_name(name, tables)


def number_series(spark: SparkSession, data_dir: str, n: int = 20, step: int = 10) -> DataFrame:
    """The smoke-test demand series 0, step, ..., (n-1)*step, after checking the store answers."""
    read_table(spark, data_dir, "feature_sets").limit(1).collect()
    return spark.range(n).select((F.col("id") * step).cast("bigint").alias("demand"))
