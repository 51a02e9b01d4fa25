"""Chart documents, staged panel files and record pages on small made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from chartframe.operators import documents, pages
from chartframe.sources import staged
from chartframe.sources.chart_catalog import catalog_tables

NAN, INF = float("nan"), float("inf")


def test_document_holds_the_template_and_its_points(spark):
    template = {
        "title": {"text": 'a "quote", {x}'},
        "series": [{"data": "data_Hue , Ash (g)", "size": None}, {"data": "data_Hue,Other"}, {"data": [[1, 2]]}, "text", {"name": "é"}],
        "on": True,
    }
    rows = [(3, "f", [1.5, 2.0, 9.0]), (1, "f", [NAN, 1e-7]), (2, "f", [INF]), (5, "f", None), (4, "f", [None, 4.0]), (9, "g", [0.0, -1.0])]
    samples = spark.createDataFrame(rows, "sample_id long, source_file string, features array<double>")
    got = {r.source_file: (r.samples, json.loads(r.document)) for r in documents.chart_documents(samples, ["Hue", "Ash (g)"], template, "source_file").collect()}
    points = {"f": [[None, 1e-7], [None, None], [1.5, 2.0], [None, 4.0], [None, None]], "g": [[0.0, -1.0]]}
    for name, data in points.items():
        series = [{**template["series"][0], "data": data}, *template["series"][1:]]
        assert got[name] == (len(data), {**template, "series": series})


def test_template_without_series(spark):
    samples = spark.createDataFrame([(1, "f", [1.0])], "sample_id long, source_file string, features array<double>")
    for template in ({}, {"series": "none"}, {"a": [[], {}]}):
        row = documents.chart_documents(samples, ["Hue"], template, "source_file").first()
        assert json.loads(row.document) == template


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_documents_equal_their_samples(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = {r.source_file: r for r in documents.file_chart_documents(spark, data_dir).collect()}
    names = {r.dataset: r.feature_names for r in spark.read.parquet(f"{data_dir}/feature_sets.parquet").collect()}["petal_set"]
    wanted = [[names.index(f"{part} {what} (mm)") for what in ("span", "depth")] for part in ("petal", "sepal")]
    files = {}
    for r in spark.read.parquet(f"{data_dir}/feature_samples.parquet").where("dataset = 'petal_set'").orderBy("sample_id").collect():
        files.setdefault(r.source_file, []).append(r.features or [])
    cell = lambda v, i: v[i] if i < len(v) and v[i] is not None and v[i] == v[i] else None
    assert set(got) == set(files)
    for name, vectors in files.items():
        series = json.loads(got[name].document)["series"]
        assert got[name].samples == len(vectors)
        assert [s["data"] for s in series] == [[[cell(v, x), cell(v, y)] for v in vectors] for x, y in wanted]


def test_cells_of_a_line(spark):
    lines = ['a,"b,c",d\r', "", ",", 'x"y,z', '"a""b",', "one", '"open, still', '"q" tail,"" ']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.cells for r in df.select("i", staged.csv_cells(F.col("line")).alias("cells")).collect()}
    assert [got[i] for i in range(len(lines))] == [
        ["a", "b,c", "d"], [""], ["", ""], ["xy", "z"], ["ab", ""], ["one"], ["open", " still"], ["q tail", " "],
    ]


def test_staged_lines_bind_by_their_files_header(spark):
    files = {
        "a": ["Country,Year,Value", "Aland,2000,1.5", " aLAND ,2000,2", "Aland,2001", "Aland,2001,3,4", "Nowhere,2001,3", "Aland,20x1,3", "Aland,2001,NaN", "Aland,2001,1e999", "Aland,2001,"],
        "b": ["Value,Country,Year\r", '"7","Aland",2000\r', "8,Bland,1999"],
        "c": ["Country,Year,Amount", "Aland,2000,100"],
        "d": ["Country,Year,Value,Value", "Aland,2000,100,1"],
    }
    rows = [(n, f, i + 1, x) for n, (f, i, x) in enumerate((f, i, x) for f, lines in files.items() for i, x in enumerate(lines))]
    rows += [(99, "e", 2, "Aland,2000,100")]
    entities = spark.createDataFrame([("Aland",), ("Bland",)], "entity_name string")
    checked = staged.check_panel_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"), entities)
    reasons = {(r.file_name, r.line_no): r.reason for r in checked.collect()}
    assert [reasons["a", n] for n in range(2, 11)] == [None, None, *["wrong number of cells"] * 2, "unknown country", "unreadable year", *["unreadable value"] * 3]
    assert reasons["c", 2] == reasons["d", 2] == reasons["e", 2] == "unusable header"
    got = sorted(tuple(r) for r in staged.latest_file_panel(checked.where("reason is null")).collect())
    assert got == [("Aland", 2000, 7.0, "b", 2, 3), ("Bland", 1999, 8.0, "b", 3, 1)]


def test_quarantine_and_panel_hold_every_line(spark, sf001, tmp_path):
    panel = staged.staged_panel_import(spark, sf001, f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{sf001}/staged_lines.parquet").where("file_name like 'drop/panel/%' and line_no > 1").count()
    refused = spark.read.parquet(f"{tmp_path}/lines/usable=false")
    assert refused.count() > 0 and refused.where("reason is null").count() == 0
    assert panel.agg(F.sum("lines")).first()[0] + refused.count() == lines


def test_one_large_group_gives_full_pages_in_order(spark):
    df = spark.range(10_007).selectExpr("id * 7 % 10007 as id", "if(id % 5 = 0, double('NaN'), id / 2) as `a.b`", "'x' as same").repartition(5)
    got = pages.record_pages(df, ["id"], 100).orderBy("page").collect()
    assert [r.page for r in got] == list(range(101)) and {r.pages for r in got} == {101}
    assert [r.records_count for r in got] == [100] * 100 + [7]
    records = [x for r in got for x in json.loads(r.records)]
    assert [x["id"] for x in records] == list(range(10_007)) and set(records[0]) == {"id", "a.b", "same"}
    assert sum(x["a.b"] is None for x in records) == 2002
    assert pages.record_pages(df.limit(0), ["id"], 100).count() == 0


def test_pages_joined_are_the_catalog_tables(spark, sf001, tmp_path):
    got = pages.catalog_record_pages(spark, sf001, 400, f"{tmp_path}/pages").collect()
    for name, df in catalog_tables(spark, sf001).items():
        records = [x for r in sorted(got, key=lambda r: r.page) if r.table_name == name for x in json.loads(r.records)]
        key = [(x["Country"].encode(), x["Year"]) if name == "country_panel" else x["sample_id"] for x in records]
        assert len(records) == df.count() and key == sorted(key) and list(records[0]) == df.columns
    one = pages.fetch_page(spark, f"{tmp_path}/pages", "country_panel", 1).collect()
    assert [(r.page, r.records) for r in one] == [(r.page, r.records) for r in got if r.table_name == "country_panel" and r.page == 1]
