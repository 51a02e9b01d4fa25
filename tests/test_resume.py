"""Next prompts of stopped requests and calls that are made once, on made-up rows."""

import datetime as dt
import os
import time

import pytest

from chartframe.functions.complete import complete_once
from chartframe.plans import resume


def counting_model(folder, stop_at=None):
    """A model that leaves a file for each call, with the number of calls that run at the same time."""

    def factory():
        def answer(text):
            if text == stop_at:
                raise SystemExit("stopped")
            mark = f"{folder}/{time.monotonic_ns()}-{hash(text)}"
            open(f"{mark}.running", "w").close()
            time.sleep(0.02)
            at_once = sum(name.endswith(".running") for name in os.listdir(folder))
            os.rename(f"{mark}.running", f"{mark}.{at_once}")
            if text.startswith("bad"):
                raise ValueError(text)
            return text.upper()

        return answer

    return factory


def calls(folder):
    return [int(name.rsplit(".", 1)[1]) for name in os.listdir(folder)]


def test_equal_prompts_are_sent_once_within_the_bound(spark, tmp_path):
    seen = tmp_path / "calls"
    seen.mkdir()
    prompts = spark.createDataFrame([(f"p{k % 60}",) for k in range(300)] + [("bad",), (None,)], "prompt string")
    got = complete_once(prompts, counting_model(str(seen)), f"{tmp_path}/store", calls_at_once=8).collect()
    assert sorted((r.prompt, r.reply, r.error) for r in got) == sorted([("bad", None, "ValueError: bad")] + [(f"p{k}", f"P{k}", None) for k in range(60)], key=lambda r: r[0])
    assert len(calls(seen)) == 61 and 1 < max(calls(seen)) <= 8
    complete_once(prompts, counting_model(str(seen)), f"{tmp_path}/store")
    assert len(calls(seen)) == 61


def test_a_stopped_run_goes_on(spark, tmp_path):
    seen = tmp_path / "calls"
    seen.mkdir()
    prompts = spark.createDataFrame([(f"p{k}",) for k in range(40)], "prompt string").repartition(3)
    with pytest.raises(Exception, match="stopped"):
        complete_once(prompts, counting_model(str(seen), stop_at="p7"), f"{tmp_path}/store", 4, prompts_per_write=5)
    kept = spark.read.parquet(f"{tmp_path}/store").count() if (tmp_path / "store").exists() else 0
    before = len(calls(seen))
    got = complete_once(prompts, counting_model(str(seen)), f"{tmp_path}/store", 4, prompts_per_write=5)
    assert sorted(r.reply for r in got.collect()) == sorted(f"P{k}" for k in range(40))
    assert len(calls(seen)) - before == 40 - kept


def test_next_prompts(spark):
    panel = spark.createDataFrame([], "Country string, Year int")
    petal = spark.createDataFrame([], "sample_id long, hue double")
    ask = [
        (1, "table_flow", " Show  {all} ", None),
        (2, "table_flow", "wealth by year", None),
        (3, "table_flow", "wealth by year", ["Year"]),
        (4, "table_flow", "wealth by year", ["Country", "Year"]),
        (5, "dataset_flow", "petals", None),
        (6, "table_flow", "", None),
        (7, "table_flow", "done", None),
        (8, "table_flow", "wealth by year", None),
        (9, "table_flow", "wealth", None),
    ]
    requests = spark.createDataFrame([(*r[:3], r[3], None) for r in ask], "request_id long, app string, instruction string, columns array<string>, graphtype string")
    said = {
        2: ["COUNTRY_PANEL "],
        3: ["country_panel", "SELECT 1"],
        4: ["country_panel", "SELECT 1", '{"graphtype": "BarChart", "columns": ["Year"]}'],
        5: ["petal_measures", "SELECT 1", '{"graphtype": "ScatterChart", "columns": ["hue"]}'],
        7: ["country_panel", "SELECT 1", "{}", "{}"],
        8: ["no such table"],
        9: ["country_panel", "SELECT 1"],
    }
    at = dt.datetime(2024, 1, 1)
    rows = [(100 * r + i, r, stage, 1, "m", text, None, at, 5) for r, texts in said.items() for i, (stage, text) in enumerate(zip(("table", "sql", "spec", "options"), texts))]
    replies = spark.createDataFrame(rows, "reply_id long, request_id long, stage string, attempt int, model string, reply string, error string, replied_at timestamp_ntz, latency_ms int")
    tables = {"petal_measures": petal, "country_panel": panel}
    found = resume.with_leaders(resume.stopped_prompts(requests, replies, {"country_panel": ["wealth"]}, tables)).collect()
    choose = "Choose petal_measures, vine_measures, country_panel or sensor_readings: "
    query = "Write a query on country_panel (`Country` STRING, `Year` INT): wealth by year"
    charts = "Choose ScatterChart, BarChart, PieChart or LineChart for "
    assert {r.request_id: (r.stage, r.prompt, r.leader_id) for r in found} == {
        1: ("table", choose + "Show {all}", 1),
        2: ("sql", query, 2),
        3: ("spec", charts + "Year: wealth by year", 3),
        4: ("options", "Write options for BarChart of Year: wealth by year", 4),
        5: ("options", "Write options with data placeholders for petal_measures (`sample_id` BIGINT, `hue` DOUBLE): petals", 5),
        8: ("sql", query, 2),
        9: ("spec", charts + "Country, Year: wealth", 9),
    }


def test_job_answers_each_distinct_prompt(spark, sf001, tmp_path):
    prompts = resume.resume_stopped_requests(spark, sf001, store=f"{tmp_path}/store")
    assert prompts.count() > prompts.select("prompt").distinct().count() == spark.read.parquet(f"{tmp_path}/store").count()
    assert prompts.where("request_id = leader_id").count() == prompts.select("prompt").distinct().count()
