"""Column functions for requests and model replies: text cleaning, prompts, specs, options.

All of them are JVM-side expressions; replies are parsed as variants so that
the type of every JSON field can be checked, not coerced.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The chart type names the drawing page switches on (26 distinct names).
KNOWN_TYPES = [
    "LineChart", "ColumnChart", "BarChart", "PieChart", "ScatterChart", "AreaChart",
    "SteppedAreaChart", "BubbleChart", "CandlestickChart", "ComboChart", "Histogram",
    "Line", "OrgChart", "Sankey", "Table", "TreeMap", "Gauge", "GeoChart", "Timeline",
    "WordTree", "AnnotationChart", "Calendar", "Candlestick", "Gantt", "Intervals", "MotionChart",
]
# The subset whose data this library can shape (core chart package).
SUPPORTED_TYPES = [
    "ScatterChart", "BarChart", "PieChart", "LineChart", "ColumnChart", "AreaChart",
    "SteppedAreaChart", "ComboChart", "BubbleChart", "Histogram", "CandlestickChart",
]

# White space a typed instruction may carry: space, tab, CR, LF and the ideographic space.
_SPACE = "[ \\t\\r\\n　]"


def clean_text(col: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    trimmed = F.regexp_replace(col, f"^{_SPACE}+|{_SPACE}+$", "")
    return F.regexp_replace(trimmed, f"{_SPACE}+", " ")


def trim_reply(col: Column) -> Column:
    """Reply text without white space at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def unfence(col: Column) -> Column:
    """Strip one Markdown code fence (```json ... ``` or ``` ... ```) if the text is wrapped in one."""
    fenced = r"(?s)^```(?:json)?[ \t]*\r?\n?(.*?)\r?\n?[ \t]*```$"
    return F.regexp_replace(col, fenced, "$1")


def json_object(col: Column) -> Column:
    """The text parsed as a variant when it is exactly one JSON object, else null.

    Only text that starts with '{' and ends with '}' after trimming is parsed,
    so prose around an object is refused; the expression references its input
    once, which keeps generated code small when Spark inlines it.
    """
    body = F.regexp_extract(trim_reply(col), r"^(\{[\s\S]*\})$", 1)
    return F.try_parse_json(F.nullif(body, F.lit("")))


def variant_string(v: Column, path: str) -> Column:
    """A JSON string field, or null when absent or of another type."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))


def variant_string_array(v: Column, path: str) -> Column:
    """A JSON array of strings, or null when absent or holding other types."""
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    values = F.try_variant_get(v, path, "array<string>")
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(values, lambda x: x.isNull()), values)


def parse_spec(reply: Column, available: Column) -> Column:
    """Struct (status, graphtype, columns) for a chart-choice reply.

    status: failed, bad_json, unknown_type, unsupported_type, unknown_column or ok.
    ``available`` is the request's column list; null means any column is allowed.
    """
    v = json_object(unfence(trim_reply(reply)))
    graphtype = variant_string(v, "$.graphtype")
    columns = variant_string_array(v, "$.columns")
    parsed = graphtype.isNotNull() & columns.isNotNull()
    missing = F.size(F.array_except(columns, F.coalesce(available, columns))) > 0
    status = (
        F.when(reply.isNull(), "failed")
        .when(~parsed, "bad_json")
        .when(~graphtype.isin(KNOWN_TYPES), "unknown_type")
        .when(~graphtype.isin(SUPPORTED_TYPES), "unsupported_type")
        .when(available.isNotNull() & missing, "unknown_column")
        .otherwise("ok")
    )
    return F.struct(
        status.alias("status"),
        F.when(parsed, graphtype).alias("graphtype"),
        F.when(parsed, columns).alias("columns"),
    )


def with_spec(df, reply: str = "reply", available: str = "columns", keep=("request_id",)):
    """``df`` reduced to ``keep`` plus status, graphtype and columns of a parsed chart spec.

    ``keep`` must identify rows (one reply per key). The reply is parsed once
    per key inside an aggregation keyed by ``keep``; later filters on the
    status then apply to the aggregated fields instead of being pushed below
    it, where Spark would inline the whole parse into the filter condition.
    When the input is already partitioned by the key, the aggregation adds no
    shuffle.
    """
    keep = list(keep)
    v = json_object(unfence(trim_reply(F.col(reply))))
    staged = df.select(*keep, F.col(reply).alias("_reply"), F.col(available).alias("_avail"), v.alias("_v"))
    parsed_fields = F.struct(
        F.col("_reply").alias("reply"),
        F.col("_avail").alias("avail"),
        variant_string(F.col("_v"), "$.graphtype").alias("g"),
        variant_string_array(F.col("_v"), "$.columns").alias("cols"),
    )
    typed = staged.groupBy(*keep).agg(F.first(parsed_fields).alias("_s"))
    g, cols, avail = F.col("_s.g"), F.col("_s.cols"), F.col("_s.avail")
    parsed = g.isNotNull() & cols.isNotNull()
    missing = F.size(F.array_except(cols, F.coalesce(avail, cols))) > 0
    status = (
        F.when(F.col("_s.reply").isNull(), "failed")
        .when(~parsed, "bad_json")
        .when(~g.isin(KNOWN_TYPES), "unknown_type")
        .when(~g.isin(SUPPORTED_TYPES), "unsupported_type")
        .when(avail.isNotNull() & missing, "unknown_column")
        .otherwise("ok")
    )
    return typed.select(
        *keep, status.alias("status"), F.when(parsed, g).alias("graphtype"), F.when(parsed, cols).alias("columns")
    )


def default_title(graphtype: Column, columns: Column) -> Column:
    """'measures by label', or 'y vs x' for a scatter chart."""
    label = F.get(columns, 0)
    measures = F.slice(columns, 2, F.greatest(F.size(columns) - 1, F.lit(0)))
    return F.when(
        graphtype == "ScatterChart", F.concat(F.get(columns, 1), F.lit(" vs "), label)
    ).otherwise(F.concat(F.array_join(measures, ", "), F.lit(" by "), label))


def default_legend(graphtype: Column, columns: Column) -> Column:
    one_measure = F.size(columns) - 1 == 1
    return (
        F.when(graphtype == "LineChart", "bottom")
        .when(graphtype.isin("BarChart", "ColumnChart") & one_measure, "none")
        .when(graphtype == "PieChart", "right")
        .when(graphtype == "ScatterChart", "top")
        .otherwise("bottom")
    )


_SLOT = re.compile(r"\{\{|\}\}|\{(\w+)\}")


def render_template(template: str, slots: dict[str, Column]) -> Column:
    """Fill a template's named slots from columns; doubled braces are literal.

    The template is split on the driver once; filling is a ``concat`` of
    literals and columns, so slot text is never re-read as a template.
    """
    parts: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        token = m.group(0)
        if token == "{{":
            parts.append(F.lit("{"))
        elif token == "}}":
            parts.append(F.lit("}"))
        else:
            parts.append(F.coalesce(slots[m.group(1)], F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")
