"""Generated SQL, create-once ingest, restartable upserts, streams and bulk completion."""

import csv
import glob
import io
import json
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from chartframe.functions.complete import batch_complete
from chartframe.operators import panel, requests
from chartframe.plans import apps, ingest, upsert
from chartframe.session import fresh_path
from chartframe.sources import csv as csvsrc
from chartframe.sources.catalog import save_table
from chartframe.streaming import panel as panel_stream
from chartframe.streaming import replies as reply_stream
from chartframe.streaming import requests as request_stream
from tests.compare import assert_same, duck


def test_save_table_creates_once(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first, wrote = save_table(spark.createDataFrame([(1,)], "a int"), name)
    again, wrote_again = save_table(spark.createDataFrame([(2,), (3,)], "a int"), name.upper())
    assert wrote and not wrote_again
    assert [r.a for r in again.collect()] == [1]


def test_ingest_country_panel_once(spark, sf001):
    name = f"cp_{uuid.uuid4().hex[:8]}"
    rows = ingest.ingest_country_panel(spark, sf001, name=name)
    assert_same(rows, duck(sf001), __import__("chartframe.operators.panel_sql", fromlist=["x"]).COUNTRY_PANEL_SQL)
    again = ingest.ingest_country_panel(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", name=name)
    assert again.count() == rows.count()


def test_upsert_resumes_and_matches_clean_panel(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/panel_observations.parquet")
    entities = spark.read.parquet(f"{sf001}/entity_codes.parquet")
    cells = panel.clean_observations(obs, entities)
    store = upsert.PanelStore(spark, fresh_path(spark, "test_upsert"))
    early = cells.join(
        cells.groupBy("batch_id").agg(F.min("fetched_at").alias("f")).where(F.col("f") < "2024-04-01").select("batch_id"),
        "batch_id",
    )
    upsert.upsert_batches(spark, early, store)
    first_version = store.head()[0]
    final = upsert.upsert_batches(spark, cells, store)
    assert store.head()[0] > first_version
    want = panel.clean_panel(obs, entities).select(*upsert.STATE_COLUMNS[:-1])
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    before = store.head()
    upsert.upsert_batches(spark, cells, store)
    assert store.head() == before


def _split_into_files(spark, df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_panel_stream_over_many_files_and_restart(spark, sf001):
    base = fresh_path(spark, "test_panel_stream")
    obs = spark.read.parquet(f"{sf001}/panel_observations.parquet")
    entities = spark.read.parquet(f"{sf001}/entity_codes.parquet")
    src = f"{base}/landing"
    _split_into_files(spark, obs.where(F.col("fetched_at") < "2024-06-01"), src, 3)
    store = upsert.PanelStore(spark, f"{base}/table")
    q = panel_stream.stream_panel(spark, src, entities, store, f"{base}/ck", f"{base}/quarantine", glob="*.parquet")
    q.awaitTermination()
    _split_into_files(spark, obs.where(F.col("fetched_at") >= "2024-06-01"), src, 2)
    _split_into_files(spark, obs.limit(500), src, 1)
    # Made-up downloads that fail cleaning: an unknown country and a year that is not an integer.
    bad_rows = spark.createDataFrame(
        [(-1, -1, ("Atlantis", "2001"), None, "ECO.GDP.PCAP", 1.0), (-2, -1, (want_name := obs.first().obs_key.country, "20x1"), None, "ECO.GDP.PCAP", 2.0)],
        "obs_id bigint, batch_id bigint, obs_key struct<country:string,year:string>, entity_code string, indicator_code string, value double",
    ).withColumn("fetched_at", F.lit("2024-12-31 00:00:00").cast("timestamp_ntz"))
    _split_into_files(spark, bad_rows, src, 1)
    q = panel_stream.stream_panel(spark, src, entities, store, f"{base}/ck", f"{base}/quarantine", glob="*.parquet")
    q.awaitTermination()
    got = store.table().select(*upsert.STATE_COLUMNS[:-1])
    want = panel.clean_panel(obs, entities).select(*upsert.STATE_COLUMNS[:-1])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = spark.read.parquet(f"{base}/quarantine")
    assert want_name
    assert sorted((r.obs_id, r.problem) for r in bad.collect()) == [(-2, "bad_year"), (-1, "unknown_country")]


def test_reply_stream_equals_batch_stats(spark, sf001):
    from chartframe.operators import replies

    base = fresh_path(spark, "test_reply_stream")
    log = spark.read.parquet(f"{sf001}/model_replies.parquet")
    _split_into_files(spark, log.union(log.limit(300)), f"{base}/landing", 4)
    result = reply_stream.VersionedResult(spark, f"{base}/result")
    reply_stream.stream_reply_stats(spark, f"{base}/landing", result, f"{base}/ck").awaitTermination()
    got = result.read()
    want = replies.model_call_stats(spark, sf001)
    assert got.count() == want.count()
    assert got.drop("mean_latency_ms", "failure_rate").exceptAll(want.drop("mean_latency_ms", "failure_rate")).count() == 0


def test_request_stream_writes_each_request_once(spark, sf001):
    base = fresh_path(spark, "test_request_stream")
    reqs = spark.read.parquet(f"{sf001}/chart_requests.parquet")
    _split_into_files(spark, reqs, f"{base}/landing", 3)
    kw = requests.keyword_lists(spark.read.parquet(f"{sf001}/route_keywords.parquet"))
    for _ in range(2):
        request_stream.stream_routing(spark, f"{base}/landing", kw, f"{base}/out", f"{base}/ck").awaitTermination()
    got = spark.read.parquet(f"{base}/out")
    want = requests.route_requests(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_batch_complete_matches_sql_stub(spark, sf001):
    prompts = requests.render_request_prompts(spark, sf001)

    def factory():
        # A stand-in model: upper-cases the prompt and fails on prompts naming 'petal'.
        def model(text):
            if "petal" in text:
                raise RuntimeError("refused")
            return text.upper()

        return model

    got = batch_complete(prompts, "prompt", factory)
    want = prompts.select(
        "request_id",
        F.when(~F.col("prompt").contains("petal"), F.upper("prompt")).alias("reply"),
        F.when(F.col("prompt").contains("petal"), F.lit("RuntimeError: refused")).alias("error"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _brute_cells(line, width):
    line = line[:-1] if line.endswith("\r") else line
    cells = next(csv.reader(io.StringIO(line)))
    return cells, (cells + [None] * width)[:width]


def _num(cell, kind):
    import re

    if cell is None or cell == "":
        return None
    if kind == "int":
        return int(cell) if re.fullmatch(r"[+-]?[0-9]+", cell) else None
    if cell == "NaN":
        return "nan"
    return float(cell) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell) else None


def test_load_panel_csv_by_position(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/staged_lines.parquet").where(F.col("file_name").startswith("drop/panel/")).collect()
    want = sorted(
        (r.file_name, r.line_no, c[0] or None, _num(c[1], "int"), _num(c[2], "double"))
        for r in lines
        if r.line_no > 1
        for c in [_brute_cells(r.line, 3)[1]]
    )
    got = sorted(
        (r.file_name, r.line_no, r.Country, r.Year, "nan" if r.Value != r.Value else r.Value)
        for r in csvsrc.load_panel_csv(spark, sf001).collect()
    )
    assert got == want


def test_staged_quality_counts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/staged_lines.parquet").collect()
    sets = spark.read.parquet(f"{sf001}/feature_sets.parquet").where("dataset = 'petal_set'").first()
    declared = {"panel": ["Country", "Year", "Value"], "petal": list(sets.feature_names) + ["target"]}
    kinds = {"panel": ["str", "int", "double"], "petal": ["double"] * 4 + ["int"]}
    files = {}
    for r in lines:
        kind = r.file_name.split("/")[1]
        f = files.setdefault(r.file_name, [kind, False, 0, 0, 0, 0])
        cells, bound = _brute_cells(r.line, len(declared[kind]))
        if r.line_no == 1:
            f[1] = cells == declared[kind]
            continue
        f[2] += 1
        f[3] += len(cells) < len(declared[kind])
        f[4] += len(cells) > len(declared[kind])
        for i, (c, t) in enumerate(zip(bound, kinds[kind])):
            if i < len(cells) and (c in (None, "") or (t != "str" and _num(c, t) is None)):
                f[5] += 1
    got = {r.file_name: [r.kind, r.header_ok, r.data_lines, r.short_lines, r.long_lines, r.bad_cells] for r in csvsrc.staged_csv_quality(spark, sf001).collect()}
    assert got == files


def test_csv_export_round_trip(spark, sf001):
    back = csvsrc.export_panel_csv(spark, sf001)
    want = panel.load_country_panel(spark, sf001)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def _calls_and_requests(spark, base: str, files: int) -> None:
    """Made-up tables of ten rows, each as one file or as a folder of files."""
    calls = spark.range(10).selectExpr(
        "id as reply_id", "id as request_id", "'sql' as stage", "1 as attempt", "'m' as model", "'SELECT 1' as reply",
        "cast(null as string) as error", "timestamp_ntz'2024-03-01 10:00:00' as replied_at", "cast(id as int) as latency_ms",
    )
    asked = spark.range(10).selectExpr(
        "id as request_id", "id as session_id", "timestamp_ntz'2024-03-01 09:00:00' as submitted_at", "'table_flow' as app",
        "'wine chart' as instruction", "array('a') as columns", "'BarChart' as graphtype",
    )
    for name, rows in (("model_replies", calls), ("chart_requests", asked)):
        rows.repartition(files).write.parquet(f"{base}/{name}.parquet" if files > 1 else f"{base}/parts/{name}")
        if files == 1:
            (part,) = glob.glob(f"{base}/parts/{name}/*.parquet")
            shutil.copy(part, f"{base}/{name}.parquet")
    spark.createDataFrame([("wine", "vine_measures")], "keyword string, table_name string").write.parquet(f"{base}/route_keywords.parquet")


@pytest.mark.parametrize("files", [1, 3])
def test_reply_stream_reads_tables_of_one_or_many_files(spark, tmp_path, files):
    _calls_and_requests(spark, str(tmp_path), files)
    (row,) = reply_stream.reply_stream_stats(spark, str(tmp_path)).collect()
    assert (row.model, row.stage, row.calls, row.max_latency_ms) == ("m", "sql", 10, 9)


@pytest.mark.parametrize("files", [1, 3])
def test_request_stream_reads_tables_of_one_or_many_files(spark, tmp_path, files):
    _calls_and_requests(spark, str(tmp_path), files)
    got = request_stream.request_stream_routing(spark, str(tmp_path)).collect()
    assert sorted((r.request_id, r.table_name) for r in got) == [(k, "vine_measures") for k in range(10)]


def test_result_sizes_count_shared_queries_once(spark):
    # Copying the records to every request that shares the query would give 40 billion rows.
    texts = "if(id = 0, 'SELECT id FROM range(3)', if(id = 1, 'SELECT id FROM range(9) WHERE id > 9', 'SELECT id FROM range(200000)'))"
    checked = spark.range(200_000).selectExpr("id as request_id", "'ok' as status", f"{texts} as sql")
    sizes = apps.result_sizes(spark, checked).groupBy("result_rows").count()
    assert sorted(map(tuple, sizes.collect())) == [(3, 1), (200_000, 199_998)]


def test_dataset_app_binds_series_of_all_tables_in_one_pass(spark, sf001):
    plan = apps.dataset_app_end_to_end(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 1
