"""Posted charts, request reuse, second-app options and series binding on small made-up rows."""

import json

from chartframe.operators import posted, requests, reuse
from chartframe.operators.requests import bind_points, bound_series, dataset_options, recommend, table_profiles

SCHEMA = "row_id long, chart_id long, position int, cells string"


def posted_rows(spark, charts):
    rows = [(100 * c + p, c, p, cells if isinstance(cells, str) else json.dumps(cells)) for c, rows in charts.items() for p, cells in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pie_slices(spark):
    head = ["Label", "value"]
    rows = posted_rows(
        spark,
        {
            1: [head, ["a", 1], ["a", "2"], [None, 1], ["b", "NaN"], ["c"], ["d", 0, 9], "not json"],
            2: [head, ["a", -1], ["b", 5]],
            3: [["Label", "other"], ["a", 1]],
        },
    )
    got = {(r.chart_id, r.Label): (r.total, r.share, r.drawable) for r in posted.pie_slices(rows, "Label", "value").collect()}
    assert got == {
        (1, "a"): (3.0, 0.75, True),
        (1, None): (1.0, 0.25, True),
        (1, "d"): (0.0, 0.0, True),
        (2, "a"): (-1.0, None, False),
        (2, "b"): (5.0, None, False),
    }


def test_selected_items(spark):
    head = ["product", "price", "rank_MartA", "rank_MartB", "rank_MartC"]
    rows = posted_rows(
        spark,
        {
            1: [head, ["x", 5, 1, 2, 3], ["y", "7", "4", None, "high"], ["z", 7, 9, 9, 9], ["w", None, 1, 1, 1]],
            2: [head, ["x", "n/a", 1, 2, 3]],
            3: [head[:4], ["x", 5, 1, 2]],
        },
    )
    got = posted.selected_items(rows, "product", "price", posted.RANKS).collect()
    assert [tuple(r) for r in got] == [(1, 102, "y", [4.0, None, None])]


def test_wide_rows_of_recurring_headers(spark):
    rows = posted_rows(spark, {1: [["Label", "value"], [3, "4"], "broken"], 2: [["Label", "value"], ["b"]], 3: [["value", "Label"], [1, "c"]]})
    got = sorted(tuple(r) for r in posted.wide_rows(rows, {"Label": "string", "value": "double", "none": "double"}).collect())
    assert got == [(101, 1, 1, "3", 4.0, None), (102, 1, 2, None, None, None), (201, 2, 1, "b", None, None)]
    twice = rows.unionByName(spark.createDataFrame([(900, 2, 0, '["x"]')], SCHEMA))
    assert posted.wide_rows(twice, {"Label": "string"}).count() == 0


def test_reuse_groups(spark):
    asked = spark.createDataFrame(
        [
            (5, "a", "Show  SALES", None, None, 1),
            (4, "a", " show sales ", None, None, 2),
            (3, "a", "show sales", ["x"], None, 0),
            (2, "b", "show sales", None, None, 0),
            (1, "a", "  ", None, None, 0),
        ],
        "request_id long, app string, instruction string, columns array<string>, graphtype string, submitted_at int",
    )
    replies = spark.createDataFrame([(4, 70), (4, 70), (4, 71), (5, 72)], "request_id long, reply_id long")
    got = {r.request_id: (r.leader_id, r.group_size, r.saved_calls) for r in reuse.reuse_groups(asked, replies).collect()}
    assert got == {5: (5, 2, 0), 4: (5, 2, 2), 3: (3, 1, 0), 2: (2, 1, 0)}


def test_reuse_groups_keep_nulls_apart_and_repeats_together(spark):
    rows = [(1, "x", None, None, 5), (2, "X", None, "", 1), (3, "x ", [None], None, 1), (4, "x", None, None, None), (4, "x", None, None, None), (5, None, None, None, 0)]
    asked = spark.createDataFrame([(r[0], "a", *r[1:]) for r in rows], "request_id long, app string, instruction string, columns array<string>, graphtype string, submitted_at int")
    replies = spark.createDataFrame([(1, 70), (4, 71), (9, 72)], "request_id long, reply_id long")
    got = sorted(tuple(r) for r in reuse.reuse_groups(asked, replies).collect())
    assert got == [(1, 4, 3, 1), (2, 2, 1, 0), (3, 3, 1, 0), (4, 4, 3, 0), (4, 4, 3, 0)]
    assert reuse.reuse_groups(asked.limit(0), replies).collect() == []


def test_equal_requests_meet_by_a_digest_in_bytes(spark):
    asked = spark.range(9).selectExpr("id AS request_id", "'a' AS app", "string(id) AS instruction", "array('x') AS columns", "'Bar' AS graphtype", "id AS submitted_at")
    plan = reuse.reuse_groups(asked, asked.selectExpr("request_id", "request_id AS reply_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == plan.count("unhex(sha2(") > 0


def test_agreement_counts_null_as_a_choice(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", "a"), (None, "b")], "rule_choice string, model_choice string")
    got = {(r.rule_choice, r.model_choice): (r.requests, round(r.share, 3), r.agree) for r in reuse.agreement(pairs).collect()}
    assert got == {("a", "a"): (2, 0.667, True), ("a", "b"): (1, 0.333, False), (None, "b"): (1, 1.0, False)}


def test_series_bind_by_normal_name(spark):
    table = spark.createDataFrame([(1, 2.0, None), (2, 3.0, 4.0)], "sample_id long, petal_span_mm double, hue double")
    panel = spark.createDataFrame([("Peru", 2001, 5.0)], "Country string, Year int, GDPPerCapita double")
    series = [{"data": "data_petal span (mm), Hue"}, {"data": [1]}, {"data": "data_data_hue"}, {"data": "data_ hue ,data_hue"}]
    replies = spark.createDataFrame([(1, json.dumps({"series": series})), (2, '{"series": [{"data": "data_Year,gdppercapita"}]}'), (3, "prose")], "request_id long, reply string")
    routed = spark.createDataFrame([(1, "petals"), (2, "panel"), (3, "petals")], "request_id long, table_name string")
    got = sorted(tuple(r) for r in bind_points(bound_series(replies, routed), {"petals": table, "panel": panel}, {"panel": ["Country", "Year"]}).collect())
    assert got == [(1, 0, "1", [2.0, None]), (1, 0, "2", [3.0, 4.0]), (1, 3, "1", [None, None]), (1, 3, "2", [4.0, 4.0]), (2, 0, "Peru 2001", [2001.0, 5.0])]


def test_options_of_the_reply_replace_the_defaults(spark):
    table = spark.createDataFrame([(1, "x", 2.0, 3.0)], "sample_id long, name string, a double, b double")
    routed = spark.createDataFrame([(1, "t"), (2, "t"), (3, "t")], "request_id long, table_name string")
    replies = spark.createDataFrame([(1, ' {"xAxis": {"name": "é", "n": 1.5}, "new": [null, true]} '), (2, "[1]")], "request_id long, reply string")
    got = {r.request_id: json.loads(r.options) for r in dataset_options(routed, replies, {"t": table}).collect()}
    default = {"xAxis": {}, "yAxis": {}, "series": [{"symbolSize": 20, "data": "data_a,b", "type": "scatter"}]}
    assert got == {1: default | {"xAxis": {"name": "é", "n": 1.5}, "new": [None, True]}, 2: default, 3: default}


def test_recommended_charts(spark):
    tables = {
        "few": spark.createDataFrame([("a", 1.0), ("b", 2.0)], "name string, v double"),
        "loss": spark.createDataFrame([("a", -1.0)], "name string, v double"),
        "wide": spark.createDataFrame([(1.0, 2.0)], "v double, w double"),
    }
    asked = [
        (1, "few", None, None, "PieChart", ["name", "v"]),
        (2, "loss", None, None, "BarChart", ["name", "v"]),
        (3, "wide", "", None, "ScatterChart", ["v", "w"]),
        (4, "wide", "", ["v"], "BarChart", ["v"]),
        (5, "few", "A LINE please", ["name"], "LineChart", ["name"]),
        (6, "few", "x", ["name"], None, ["name"]),
    ]
    routed = spark.createDataFrame([r[:4] for r in asked], "request_id long, table_name string, instruction string, columns array<string>")
    got = {r.request_id: (r.graphtype, r.columns) for r in recommend(routed, table_profiles(tables)).collect()}
    assert got == {r[0]: r[4:] for r in asked}
    assert requests.CATALOG_TABLES
