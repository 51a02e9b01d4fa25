"""Operators on small rows built here, including odd ones: nulls, ties, empty input, odd names."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from chartframe.functions import specs as S
from chartframe.operators import  requests
from chartframe.operators.panel import batch_conflicts, clean_panel, keep_latest
from chartframe.sources.catalog import describe_table, scan_by_name


def test_keep_latest_prefers_later_fetch_then_larger_id(spark):
    cells = spark.createDataFrame(
        [
            ("I", "A", 2000, 1.0, "2024-01-01 00:00:00", 1, 10),
            ("I", "A", 2000, None, "2024-01-02 00:00:00", 2, 11),
            ("I", "A", 2000, 3.0, "2024-01-02 00:00:00", 3, 9),
            ("I", "A", 2000, 3.0, "2024-01-02 00:00:00", 3, 9),
        ],
        "indicator_code string, Country string, Year int, value double, fetched_at string, batch_id bigint, obs_id bigint",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    r = keep_latest(cells).first()
    assert r.value is None and r.obs_id == 11


CELLS = "indicator_code string, Country string, Year int, batch_id long, obs_id long, value double, fetched_at timestamp_ntz"


def test_conflicts_count_batches_and_values(spark):
    nan = float("nan")
    rows = [
        (2000, 1, 1, 5.0, 1), (2000, 1, 1, 5.0, 1), (2000, 1, 2, 6.0, 2), (2000, 2, 3, 5.0, 2), (2000, 3, 4, None, 1),
        (2001, 1, 5, 7.0, 1), (2001, 1, 6, 8.0, 2),
        (2002, 1, 7, nan, 1), (2002, 2, 8, nan, 1), (2002, None, 9, 1.0, 3),
        (2003, None, 10, 1.0, 1), (2003, None, 11, 2.0, 1), (2003, 1, 12, 2.0, 1),
        (None, 1, 13, None, 1), (None, 2, 14, None, 2),
    ]
    cells = spark.createDataFrame([("i", "A", *r[:4], dt.datetime(2024, 1, r[4])) for r in rows], CELLS)
    got = {r.Year: str(tuple(r)[3:]) for r in batch_conflicts(cells).collect()}
    assert got == {2000: "(3, 3, 5.0, 6.0, 5.0)", 2002: "(2, 2, 1.0, nan, 1.0)", None: "(2, 1, None, None, None)"}
    assert batch_conflicts(cells.limit(0)).collect() == []


def test_conflicts_do_not_multiply_rows(spark):
    cells = spark.range(9).selectExpr("'i' AS indicator_code", "'A' AS Country", "2000 AS Year", "id AS batch_id", "id AS obs_id", "double(id) AS value", "timestamp_ntz'2024-01-01' AS fetched_at")
    plan = batch_conflicts(cells)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Generate" not in plan
    # Nothing is sorted or summed up before the rows are dealt out.
    assert not {"Sort", "Aggregate"} & set(re.findall("Sort|Aggregate", plan[plan.rindex("Exchange") :]))


def test_clean_panel_matches_names_loosely(spark):
    # Invented download rows: padded, upper-case and unknown names, a bad year.
    obs = spark.createDataFrame(
        [
            (1, 1, ("  ÉLAN  ", " 2001"), "I", 1.0, "2024-01-01 00:00:00"),
            (2, 1, ("élan", "2001"), "I", 2.0, "2024-01-03 00:00:00"),
            (3, 1, ("Nowhere", "2001"), "I", 3.0, "2024-01-01 00:00:00"),
            (4, 1, ("Élan", "20x1"), "I", 4.0, "2024-01-01 00:00:00"),
        ],
        "obs_id bigint, batch_id bigint, obs_key struct<country:string,year:string>, indicator_code string, "
        "value double, fetched_at string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    entities = spark.createDataFrame([("Élan",)], "entity_name string")
    rows = clean_panel(obs, entities).collect()
    assert [(r.Country, r.Year, r.value) for r in rows] == [("Élan", 2001, 2.0)]


def test_route_ties_zero_and_trailing_space(spark):
    req = spark.createDataFrame(
        [(1, "measure it"), (2, "measurement"), (3, None), (4, "PETAL and GRAPE"), (5, "国の人口")],
        "request_id bigint, instruction string",
    )
    kw = {"petal_measures": ["measure", "petal"], "vine_measures": ["measure ", "grape"], "country_panel": ["国", "人口"]}
    got = {r.request_id: (r.table_name, r.score) for r in requests.route(req, kw).collect()}
    assert got[1] == ("petal_measures", 1)
    assert got[2] == ("petal_measures", 1)
    assert got[3] == ("petal_measures", 0)
    assert got[4] == ("petal_measures", 1)
    assert got[5] == ("country_panel", 2)


def test_render_template_keeps_slot_text_literal(spark):
    df = spark.createDataFrame([("say {columns} }}", ["a", None, "b"], None)], "instruction string, columns array<string>, graphtype string")
    tmpl = "I: {instruction} C: {columns} G: {graphtype} {{x}}"
    slots = {"instruction": F.col("instruction"), "columns": F.array_join("columns", ", "), "graphtype": F.col("graphtype")}
    assert df.select(S.render_template(tmpl, slots)).first()[0] == "I: say {columns} }} C: a, b G:  {x}"


@pytest.mark.parametrize(
    "reply,available,status,graphtype",
    [
        (None, None, "failed", None),
        ('```json\n{"graphtype": "PieChart", "columns": ["Label", "n"]}\n```', None, "ok", "PieChart"),
        ('{"graphtype": "PieChart", "columns": ["Label", "n"]}', ["Label"], "unknown_column", "PieChart"),
        ('{"graphtype": "Gauge", "columns": []}', None, "unsupported_type", "Gauge"),
        ('{"graphtype": "Donut", "columns": []}', None, "unknown_type", "Donut"),
        ('Here: {"graphtype": "PieChart", "columns": []}', None, "bad_json", None),
        ('{"graphtype": 5, "columns": []}', None, "bad_json", None),
        ('{“graphtype”: “PieChart”}', None, "bad_json", None),
        ('{"graphtype": "BarChart", "columns": ["a"', None, "bad_json", None),
        ('{"graphtype": "BarChart", "columns": ["a"]} extra', None, "bad_json", None),
    ],
)
def test_parse_spec_statuses(spark, reply, available, status, graphtype):
    df = spark.createDataFrame([(reply, available)], "reply string, available array<string>")
    r = df.select(S.parse_spec(F.col("reply"), F.col("available")).alias("s")).first().s
    assert (r.status, r.graphtype) == (status, graphtype)


def test_options_defaults_and_overrides(spark):
    specs = spark.createDataFrame(
        [(1, "ok", "ScatterChart", ["x", "y"]), (2, "ok", "BarChart", ["Label", "n"]), (3, "ok", "LineChart", ["Year", "a", "b"])],
        "request_id bigint, status string, graphtype string, columns array<string>",
    )
    finals = spark.createDataFrame(
        [(2, '{"title": "Mine", "legend": {"position": "left"}}'), (3, "{broken")], "request_id bigint, reply string"
    )
    rows = {r.request_id: r for r in requests.options_docs(specs, finals).collect()}
    assert (rows[1].title, rows[1].legend_position) == ("y vs x", "top")
    assert (rows[2].title, rows[2].legend_position) == ("Mine", "left")
    assert (rows[3].title, rows[3].legend_position, rows[3].y_axis) == ("a, b by Year", "bottom", "a, b")
    doc = json.loads(rows[3].options)
    assert doc["title"] == "a, b by Year" and doc["legend"]["position"] == "bottom"


def test_channels_for_xy_and_label_charts(spark):
    specs = spark.createDataFrame(
        [(1, "ok", "BubbleChart", ["a", "b", "c"]), (2, "ok", "PieChart", ["L", "L"]), (3, "bad_json", None, None)],
        "request_id bigint, status string, graphtype string, columns array<string>",
    )
    got = sorted((r.request_id, r.position, r.channel) for r in requests.channels(specs).collect())
    assert got == [(1, 0, "x"), (1, 1, "y"), (1, 2, "extra"), (2, 0, "label"), (2, 1, "value")]


def test_describe_table_counts_and_ddl(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", None, 2.0), (None, 3, 2.0)], "`odd name` string, n int, v double")
    rows = describe_table(df).orderBy("position").collect()
    assert [(r.column_name, r.ddl, r.nulls, r.distinct_count) for r in rows] == [
        ("odd name", "`odd name` STRING", 1, 1), ("n", "`n` INT", 1, 2), ("v", "`v` DOUBLE", 1, 1)
    ]
    assert rows[0].min_value is None and (rows[1].min_value, rows[1].max_value) == (1.0, 3.0)


def test_scan_by_name_any_case_and_unknown(spark):
    t = {"entity_codes": spark.range(2)}
    assert scan_by_name("  ENTITY_Codes ", t).count() == 2
    with pytest.raises(KeyError, match="entity_codes"):
        scan_by_name("nope", t)


def test_validate_cleans_and_flags(spark):
    df = spark.createDataFrame(
        [(1, None), (2, " 　\n "), (3, "  a \t b\r\n"), (4, "x" * 2001)], "request_id bigint, instruction string"
    )
    got = {r.request_id: (r.clean, r.chars, r.problem) for r in requests.validate(df).collect()}
    assert got[1][2] == "null"
    assert got[2] == ("", 0, "empty")
    assert got[3] == ("a b", 3, None)
    assert got[4][2] == "too_long"
