"""Documents of posted charts; all rows are made up for the tests."""

import json

from chartframe.operators.posted import chart_documents, posted_chart_documents


def test_documents_hold_type_rows_and_options(spark, tmp_path):
    rows = [
        (1, 1, 0, '["Label", "value"]'), (2, 1, 2, '["b", "3"]'), (3, 1, 1, '["a", 1.5]'),
        (4, 2, 0, '["own", "YearLabel", "note"]'), (5, 2, 1, '[-4, 2020, "x"]'), (6, 2, 2, "no array"), (7, 2, 3, '["NaN", 2021]'),
        (8, 3, 0, '["Label", "value"]'), (9, 3, 1, '["a", "none"]'),
        (10, 4, 0, '["Label", "value"]'), (11, 4, 1, '["a", -1]'),
        (12, 5, 1, '["no header", 1]'),
    ]
    charts = spark.createDataFrame(rows, "row_id long, chart_id long, position int, cells string")
    found = {r.chart_id: (r.graphtype, json.loads(r.document)) for r in chart_documents(charts).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "PieChart", 2: "LineChart", 4: "BarChart"}
    assert found[1][1]["data"] == [["Label", "value"], ["a", 1.5], ["b", 3]]
    assert found[2][1]["data"] == [["YearLabel", "own"], ["2020", -4], [None, None], ["2021", None]]
    assert all(d["graphtype"] == kind and set(d["options"]) == {"title", "legend"} for kind, d in found.values())
    charts.write.parquet(f"{tmp_path}/chart_rows.parquet")
    assert posted_chart_documents(spark, str(tmp_path)).count() == 3
