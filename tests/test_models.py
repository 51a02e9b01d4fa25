"""Jobs checked within tolerances: class prediction, percentiles, distinct estimates, thinning."""

import math

import pytest
from pyspark.sql import functions as F

from chartframe.operators import features, panel, replies
from tests.compare import duck


def _labelled_clean(spark, data_dir):
    samples = spark.read.parquet(f"{data_dir}/feature_samples.parquet")
    sets = spark.read.parquet(f"{data_dir}/feature_sets.parquet")
    classes = spark.read.parquet(f"{data_dir}/sample_classes.parquet")
    clean = features.clean_samples(samples, sets).select("sample_id", "dataset", "features")
    labels = features.latest_labels(classes).select("sample_id", "target")
    return clean, clean.join(labels, "sample_id").where(F.col("target").isNotNull())


def test_predictions_cover_clean_samples_and_fit_labels(spark, sf001):
    pred = features.predict_missing_classes(spark, sf001)
    clean, labelled = _labelled_clean(spark, sf001)
    assert pred.count() == clean.count()
    sets = {r.dataset: r.n_classes for r in spark.read.parquet(f"{sf001}/feature_sets.parquet").collect()}
    for r in pred.groupBy("dataset").agg(F.min("predicted").alias("lo"), F.max("predicted").alias("hi")).collect():
        assert 0 <= r.lo and r.hi < sets[r.dataset]
    acc = (
        labelled.join(pred, ["sample_id", "dataset"])
        .groupBy("dataset")
        .agg(F.avg((F.col("predicted") == F.col("target")).cast("double")).alias("acc"))
        .collect()
    )
    assert acc and all(r.acc >= 0.85 for r in acc), acc


def test_predictions_hold_on_unseen_half(spark, sf001):
    clean, labelled = _labelled_clean(spark, sf001)
    names = features.feature_names(spark.read.parquet(f"{sf001}/feature_sets.parquet"))
    train = labelled.where(F.col("sample_id") % 2 == 0)
    held = labelled.where(F.col("sample_id") % 2 == 1)
    pred = features.nearest_class(train, held.drop("target"), names)
    acc = held.join(pred, ["sample_id", "dataset"]).groupBy("dataset").agg(
        F.avg((F.col("predicted") == F.col("target")).cast("double")).alias("acc")
    )
    rows = acc.collect()
    assert rows and all(r.acc >= 0.80 for r in rows), rows


def test_predictions_repeat(spark, sf001):
    a = features.predict_missing_classes(spark, sf001)
    b = features.predict_missing_classes(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latency_percentiles_within_rank_tolerance(spark, sf001):
    got = {(r.model, r.stage): r for r in replies.latency_percentiles(spark, sf001).collect()}
    con = duck(sf001)
    groups = con.execute(
        "SELECT model, stage, list(latency_ms ORDER BY latency_ms) FROM (SELECT DISTINCT * FROM model_replies) GROUP BY 1, 2"
    ).fetchall()
    assert len(groups) == len(got)
    for model, stage, values in groups:
        r = got[(model, stage)]
        n = len(values)
        assert r.calls == n
        assert r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in values
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_estimates_within_five_percent(spark, sf001):
    con = duck(sf001)
    est = panel.panel_indicator_cardinality(spark, sf001).collect()
    exact = {
        (a, m): (rows, e, y)
        for a, m, rows, e, y in con.execute(
            r"""SELECT indicator_code, CAST(date_trunc('month', fetched_at) AS DATE), count(*),
                       count(DISTINCT entity_code), count(DISTINCT regexp_replace(obs_key.year, '^\s+|\s+$', '', 'g'))
                FROM panel_observations GROUP BY 1, 2"""
        ).fetchall()
    }
    assert len(est) == len(exact)
    for r in est:
        rows, e, y = exact[(r.indicator_code, r.month)]
        assert r.rows == rows
        for got, want in ((r.entities, e), (r.years, y)):
            assert got == want if want <= 10 else abs(got - want) <= 0.05 * want


def test_describe_approx_matches_exact_counts(spark, sf001):
    got = panel.describe_observations_approx(spark, sf001).orderBy("position").collect()
    obs = spark.read.parquet(f"{sf001}/panel_observations.parquet")
    assert [r.column_name for r in got] == obs.columns
    assert got[2].data_type == "struct<country:string,year:string>"
    for r in got:
        c = F.col(f"`{r.column_name}`")
        nulls, distinct = obs.select(F.count(F.lit(1)) - F.count(c), F.count_distinct(c)).first()
        assert r.nulls == nulls
        assert r.approx_distinct == distinct if distinct <= 10 else abs(r.approx_distinct - distinct) <= 0.05 * distinct
