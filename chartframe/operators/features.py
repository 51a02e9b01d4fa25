"""Labelled feature samples: named measure tables, label resolution and class statistics.

Samples carry a feature vector whose positions are named by ``feature_sets``.
That lookup holds one row per dataset and is read on the driver because its names become output column names.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartframe.sources.tables import bounded_broadcast, read_table


def normalize_name(name: str) -> str:
    """Column name for a feature: lower case, runs of other characters as one '_', none at the ends."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def feature_names(feature_sets: DataFrame) -> dict[str, list[str]]:
    """Dataset -> feature names in vector order, from the lookup."""
    rows = feature_sets.select("dataset", "feature_names").collect()
    return {r.dataset: list(r.feature_names) for r in rows}


def expand_features(df: DataFrame, vector: str, names: list[str], keep: list[str]) -> DataFrame:
    """One double column per vector position; short vectors give null, extra elements are ignored."""
    cols = [F.get(F.col(vector), i).cast("double").alias(normalize_name(n)) for i, n in enumerate(names)]
    return df.select(*keep, *cols)


def latest_labels(classes: DataFrame) -> DataFrame:
    """Per sample: the target of the latest class row (ties: larger target, null last).

    Also whether it was relabelled (two or more distinct non-null targets) and
    how many class rows it has. One partial aggregation keyed by sample.
    """
    order = F.struct(
        "labeled_at", F.col("target").isNotNull(), F.coalesce("target", F.lit(-(2**31)))
    )
    return classes.groupBy("sample_id").agg(
        F.max_by("target", order).alias("target"),
        (F.count_distinct("target") >= 2).alias("relabelled"),
        F.count(F.lit(1)).alias("label_rows"),
    )


def attach_target(features: DataFrame, labels: DataFrame, on: str = "sample_id") -> DataFrame:
    """Add each sample's class by an explicit key; unlabelled samples stay with null."""
    return features.join(labels, on, "left")


def vector_problems(samples: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Samples whose vector is null, short, long or holds a null element, with the reason."""
    widths = bounded_broadcast(
        feature_sets.select("dataset", F.size("feature_names").cast("int").alias("expected"))
    )
    width = F.size("features")
    problem = (
        F.when(F.col("features").isNull(), "null_vector")
        .when(width < F.col("expected"), "short")
        .when(width > F.col("expected"), "long")
        .when(F.exists("features", lambda x: x.isNull()), "null_element")
    )
    checked = samples.join(widths, "dataset", "left").select(
        "sample_id",
        "dataset",
        "source_file",
        "expected",
        F.when(F.col("features").isNotNull(), width).cast("int").alias("width"),
        problem.alias("problem"),
        "features",
    )
    return checked


def clean_samples(samples: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Samples with the declared width and no null element."""
    return vector_problems(samples, feature_sets).where(F.col("problem").isNull() & F.col("expected").isNotNull())


def long_features(samples: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """One row per (sample, declared feature) with the value at that position (or null)."""
    names = bounded_broadcast(feature_sets.select("dataset", "feature_names"))
    with_names = samples.join(names, "dataset")
    pairs = F.transform(
        "feature_names",
        lambda n, i: F.struct(n.alias("feature"), i.alias("_pos"), F.get(F.col("features"), i).alias("_v")),
    )
    return with_names.select(*[c for c in samples.columns if c != "features"], F.inline(pairs)).withColumn(
        "value", F.when(~F.isnan("_v"), F.col("_v"))
    ).drop("_v")


def class_summary(long: DataFrame) -> DataFrame:
    """Count, mean, sample sd, min and max per (dataset, target, feature) over non-NaN values."""
    v = F.col("value")
    n = F.count(v)
    return long.groupBy("dataset", "target", "feature").agg(
        n.alias("n"),
        F.avg(v).alias("mean"),
        F.when(n >= 2, F.stddev_samp(v)).alias("sd"),
        F.min(v).alias("low"),
        F.max(v).alias("high"),
    )


def pair_correlations(samples: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """Pearson correlation of every feature pair within each dataset.

    Each pair is computed over the samples where both values are present and
    not NaN. Vector positions are first pulled into plain columns; each row
    then emits one (pair, x, y) row per feature pair inside the same stage, and
    a grouped aggregate on (dataset, pair) combines them map-side, so only one
    partial row per pair and task is shuffled. The pair count is fixed by the
    feature lists (width * (width - 1) / 2), not by the data.
    """
    spark = samples.sparkSession
    width = max((len(v) for v in names.values()), default=0)
    labels = spark.createDataFrame(
        [(ds, i, j, feats[i], feats[j]) for ds, feats in names.items() for i in range(len(feats)) for j in range(i + 1, len(feats))],
        "dataset string, i int, j int, feature_a string, feature_b string",
    )
    if width < 2:
        return labels.select("dataset", "feature_a", "feature_b", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("corr"))

    # Positions as columns (NaN read as missing), then one struct per pair,
    # written as one SQL expression so the plan is built in a single call.
    wide = samples.selectExpr(
        "dataset", *[f"CASE WHEN NOT isnan(get(features, {i})) THEN get(features, {i}) END AS _f{i}" for i in range(width)]
    )
    pairs = ", ".join(
        f"struct({i} AS i, {j} AS j, _f{i} AS x, _f{j} AS y)" for i in range(width) for j in range(i + 1, width)
    )
    moments = (
        wide.selectExpr("dataset", f"inline(array({pairs}))")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("dataset", "i", "j")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("x", "y").alias("cv"),
            F.stddev_pop("x").alias("sx"),
            F.stddev_pop("y").alias("sy"),
        )
    )
    corr = F.try_divide(F.col("cv"), F.nullif(F.col("sx") * F.col("sy"), F.lit(0.0)))
    return labels.join(moments, ["dataset", "i", "j"], "left").select(
        "dataset",
        "feature_a",
        "feature_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") >= 2, corr).alias("corr"),
    )


def majority_disagreements(labelled: DataFrame) -> DataFrame:
    """Labelled samples whose label differs from their source file's majority label."""
    counts = labelled.groupBy("source_file", "target").agg(F.count(F.lit(1)).alias("_c"))
    per_file = counts.groupBy("source_file").agg(
        F.max_by("target", F.struct("_c", -F.col("target"))).alias("majority_target"),
        F.max("_c").alias("_top"),
        F.sum("_c").alias("file_samples"),
    )
    return (
        labelled.join(per_file, "source_file")
        .where(F.col("target") != F.col("majority_target"))
        .select(
            "sample_id",
            "source_file",
            "target",
            "majority_target",
            F.col("file_samples").cast("bigint"),
            (F.col("_top") / F.col("file_samples")).alias("majority_share"),
        )
    )


def _finite(x):
    return F.when(~F.isnan(x), x)


def nearest_class(train: DataFrame, score: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """Gaussian naive-Bayes class per sample, learned from labelled clean vectors.

    Training is one aggregation per (dataset, class): a count plus per-feature
    mean and variance. Those few rows (datasets x classes) are broadcast and
    every sample is scored against its dataset's classes with array arithmetic.
    """
    width = max((len(v) for v in names.values()), default=0)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(width):
        x = _finite(F.get(F.col("features"), i))
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    model = train.groupBy("dataset", "target").agg(*aggs)
    totals = Window.partitionBy("dataset")
    prior = F.log(F.col("_n") / F.sum("_n").over(totals))
    model = model.select(
        "dataset",
        F.col("target").alias("cls"),
        prior.alias("prior"),
        F.array(*[F.col(f"m{i}") for i in range(width)]).alias("mu"),
        F.array(*[F.col(f"v{i}") for i in range(width)]).alias("var"),
    )
    model = F.broadcast(model)
    joined = score.join(model, "dataset")

    def term(acc, i):
        x = _finite(F.get(F.col("features"), i))
        v = F.greatest(F.get(F.col("var"), i), F.lit(1e-9))
        t = -0.5 * (F.log(v) + (x - F.get(F.col("mu"), i)) ** 2 / v)
        return acc + F.coalesce(t, F.lit(0.0))

    ll = F.col("prior")
    for i in range(width):
        ll = term(ll, i)
    scored = joined.select("sample_id", "dataset", "cls", ll.alias("ll"))
    return scored.groupBy("sample_id", "dataset").agg(
        F.max_by("cls", F.struct("ll", -F.col("cls"))).cast("int").alias("predicted")
    )


# ---------------------------------------------------------------------------
# Jobs over the data folder


def _inputs(spark, data_dir):
    return (
        read_table(spark, data_dir, "feature_samples"),
        read_table(spark, data_dir, "feature_sets"),
        read_table(spark, data_dir, "sample_classes"),
    )


def measures_table(spark: SparkSession, data_dir: str, dataset: str, with_target: bool) -> DataFrame:
    """A dataset's samples with one named double column per feature, optionally with class."""
    samples, sets, classes = _inputs(spark, data_dir)
    names = feature_names(sets)[dataset]
    wide = expand_features(samples.where(F.col("dataset") == dataset), "features", names, ["sample_id"])
    if with_target:
        wide = attach_target(wide, latest_labels(classes).select("sample_id", "target"))
    return wide


def petal_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures_table(spark, data_dir, "petal_set", with_target=True)


def vine_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures_table(spark, data_dir, "vine_set", with_target=False)


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures_table(spark, data_dir, "sensor_set", with_target=False)


def sample_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    samples, _, classes = _inputs(spark, data_dir)
    labels = latest_labels(classes)
    return samples.select("sample_id", "dataset").join(labels, "sample_id", "left").select(
        "sample_id",
        "dataset",
        "target",
        F.coalesce("relabelled", F.lit(False)).alias("relabelled"),
        F.coalesce("label_rows", F.lit(0)).cast("bigint").alias("label_rows"),
    )


def feature_vector_quality(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Samples with unclean vectors, written to a quarantine folder apart from the clean ones."""
    from chartframe.session import fresh_path

    samples, sets, _ = _inputs(spark, data_dir)
    checked = vector_problems(samples, sets)
    root = quarantine_dir or fresh_path(spark, "feature_quality")
    bad = checked.where(F.col("problem").isNotNull()).drop("features")
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine")
    checked.where(F.col("problem").isNull()).drop("problem").write.mode("errorifexists").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine").select(
        "sample_id", "dataset", "source_file", "expected", "width", "problem"
    )


def class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    samples, sets, classes = _inputs(spark, data_dir)
    labelled = attach_target(samples, latest_labels(classes).select("sample_id", "target"))
    return class_summary(long_features(labelled, sets))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    samples, sets, _ = _inputs(spark, data_dir)
    return pair_correlations(samples, feature_names(sets))


def feature_class_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petal span against petal depth per sample, one series per class."""
    samples, sets, classes = _inputs(spark, data_dir)
    names = feature_names(sets)["petal_set"]
    xi, yi = names.index("petal span (mm)"), names.index("petal depth (mm)")
    petal = samples.where(F.col("dataset") == "petal_set").select(
        "sample_id",
        F.get("features", xi).alias("x"),
        F.get("features", yi).alias("y"),
    )
    rows = attach_target(petal, latest_labels(classes).select("sample_id", "target")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    )
    series = F.when(F.col("target").isNull(), "unlabelled").otherwise(F.concat(F.lit("class "), F.col("target").cast("string")))
    return rows.select("sample_id", series.alias("series"), "x", "y")


def label_noise_review(spark: SparkSession, data_dir: str) -> DataFrame:
    samples, _, classes = _inputs(spark, data_dir)
    labelled = samples.select("sample_id", "source_file").join(
        latest_labels(classes).select("sample_id", "target"), "sample_id"
    ).where(F.col("target").isNotNull())
    return majority_disagreements(labelled)


def predict_missing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class for every clean sample, learned from the labelled clean samples."""
    samples, sets, classes = _inputs(spark, data_dir)
    names = feature_names(sets)
    clean = clean_samples(samples, sets).select("sample_id", "dataset", "features")
    labelled = clean.join(latest_labels(classes).select("sample_id", "target"), "sample_id").where(
        F.col("target").isNotNull()
    )
    return nearest_class(labelled, clean, names)


def dataset_column_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature dataset as column arrays, one page per source file.

    Samples stand in ascending order of ``sample_id``. Features bind by position: a short vector
    gives null for the missing ones, extra elements are ignored. Datasets without feature names
    are left out.
    """
    sets = read_table(spark, data_dir, "feature_sets").select("dataset", F.col("feature_names").alias("names"))
    samples = read_table(spark, data_dir, "feature_samples").select("dataset", "source_file", F.struct("sample_id", "features").alias("sample"))
    pages = samples.join(sets, "dataset", "left_semi").groupBy("dataset", "source_file").agg(F.sort_array(F.collect_list("sample")).alias("samples"))
    value = lambda i: F.transform("samples", lambda s: F.get(s["features"], i))
    return pages.join(sets, "dataset").select(
        "dataset",
        "source_file",
        "names",
        F.col("samples.sample_id").alias("sample_ids"),
        F.transform("names", lambda _, i: value(i)).alias("values"),
    )
