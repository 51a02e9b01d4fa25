"""Ready-to-draw chart documents: an options template with its data filled in.

A template is a JSON tree. A series in it can name its data, as in ``"data_Hue,Ash"``, instead
of holding it; binding replaces such a placeholder by an ordered array of points and leaves
everything else as it is. The template is walked once where the plan is built, so filling it is
one concatenation for each document.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.operators.features import feature_names, normalize_name
from chartframe.sources.tables import read_table

PETAL_TEMPLATE = {
    "title": {"text": "Petals"},
    "xAxis": {},
    "yAxis": {},
    "series": [
        {"symbolSize": 20, "data": "data_petal span (mm),petal depth (mm)", "type": "scatter"},
        {"symbolSize": 8, "data": "data_sepal span (mm),sepal depth (mm)", "type": "scatter"},
    ],
}


def json_text(tree: object) -> Column:
    """The JSON text of a tree of dictionaries, lists and scalars whose leaves may be columns of JSON text."""
    parts: list[Column | str] = []

    def visit(node: object) -> None:
        if isinstance(node, Column):
            parts.append(node)
        elif isinstance(node, dict):
            parts.append("{")
            for i, (key, value) in enumerate(node.items()):
                parts.append(("," if i else "") + json.dumps(key) + ":")
                visit(value)
            parts.append("}")
        elif isinstance(node, (list, tuple)):
            parts.append("[")
            for i, value in enumerate(node):
                parts.append("," if i else "")
                visit(value)
            parts.append("]")
        else:
            parts.append(json.dumps(node))

    visit(tree)
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts if isinstance(p, Column) or p])


def placeholder(data: object) -> list[str] | None:
    """The names in a placeholder such as ``"data_Hue, Ash"``; None if it is no text."""
    if not isinstance(data, str):
        return None
    return [name.strip().removeprefix("data_") for name in data.split(",")]


def bind_series(options: dict, points: Callable[[list[str]], Column | None]) -> dict:
    """The options with the data of each series replaced by what ``points`` gives for its names.

    Where it gives None, for names that the data do not have, the series stays as it is.
    """

    def bound(series: object) -> object:
        names = placeholder(series.get("data")) if isinstance(series, dict) else None
        data = points(names) if names else None
        return series if data is None else {**series, "data": data}

    series = options.get("series")
    return {**options, "series": [bound(s) for s in series]} if isinstance(series, list) else options


def finite(value: Column) -> Column:
    """The number, or null if JSON cannot hold it."""
    return F.when(F.abs(value) < float("inf"), value)


def chart_documents(samples: DataFrame, names: list[str], template: dict, by: str) -> DataFrame:
    """One document for each value of ``by``: its samples' points in ascending order of ``sample_id``.

    ``names`` names the elements of ``features`` by position. A sample always has a point; a
    coordinate that is missing, null or not finite is null there. A document holds all points
    of its group, so a group must be something that one chart can show.
    """
    positions = {normalize_name(name): i for i, name in enumerate(names)}
    used: list[int] = []

    def points(wanted: list[str]) -> Column | None:
        at = [positions.get(normalize_name(name)) for name in wanted]
        if None in at:
            return None
        used.extend(i for i in at if i not in used)
        return F.to_json(F.transform("_rows", lambda row: F.array(*[row[f"f{i}"] for i in at])))

    document = json_text(bind_series(template, points))
    values = [finite(F.get("features", i).cast("double")).alias(f"f{i}") for i in used]
    rows = samples.select(by, F.struct("sample_id", *values).alias("_row"))
    groups = rows.groupBy(by).agg(F.count("*").alias("samples"), F.sort_array(F.collect_list("_row")).alias("_rows"))
    return groups.select(by, "samples", document.alias("document"))


# ---------------------------------------------------------------------------
# Jobs over the data folder


def file_chart_documents(spark: SparkSession, data_dir: str, template: dict = PETAL_TEMPLATE) -> DataFrame:
    """One scatter document for each file of petal measurements."""
    names = feature_names(read_table(spark, data_dir, "feature_sets"))["petal_set"]
    samples = read_table(spark, data_dir, "feature_samples").where(F.col("dataset") == "petal_set")
    return chart_documents(samples, names, template, "source_file")
