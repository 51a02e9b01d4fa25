"""Chart requests in bulk: routing, prompts, validation, specs, options and usage.

A requests table is processed as a whole; each step is a column expression or
a join keyed by ``request_id``. Routing keywords are a small lookup read on
the driver after a size check and turned into expressions, so routing needs
no join or shuffle at all.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions import specs as S
from chartframe.functions.columns import column
from chartframe.operators import replies as R
from chartframe.operators.features import normalize_name
from chartframe.operators.payloads import channel_of
from chartframe.sources.chart_catalog import CATALOG_TABLES, catalog_tables
from chartframe.sources.tables import read_table

MAX_INSTRUCTION_CHARS = 2000


def keyword_lists(keywords: DataFrame) -> dict[str, list[str]]:
    """Table -> keywords, from the routing lookup."""
    rows = keywords.select("keyword", "table_name").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.table_name, []).append(r.keyword)
    return out


def route(requests: DataFrame, keywords: dict[str, list[str]], tables: list[str] = CATALOG_TABLES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly one table per request, by the number of its keywords found in the text.

    Matching is by substring on the lower-cased instruction (null counts as
    empty), so unspaced Japanese text works too. Ties and zero scores go to the
    earliest table in catalog order. ``keep`` names more columns to return.
    """
    text = F.lower(F.coalesce(F.col("instruction"), F.lit("")))
    scores = []
    for i, t in enumerate(tables):
        hits = [F.when(F.instr(text, F.lit(k)) > 0, 1).otherwise(0) for k in keywords.get(t, [])]
        score = sum(hits[1:], hits[0]) if hits else F.lit(0)
        scores.append(F.struct(score.cast("bigint").alias("score"), F.lit(-i).alias("_rank"), F.lit(t).alias("table_name")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return requests.select("request_id", *keep, best.alias("_b")).select(
        "request_id", *keep, F.col("_b.table_name").alias("table_name"), F.col("_b.score").alias("score")
    )


def validate(requests: DataFrame, max_chars: int = MAX_INSTRUCTION_CHARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned instruction, its length in code points and the reason it cannot be sent."""
    clean = S.clean_text(F.col("instruction"))
    chars = F.char_length(clean).cast("int")
    problem = (
        F.when(F.col("instruction").isNull(), "null")
        .when(chars == 0, "empty")
        .when(chars > max_chars, "too_long")
    )
    return requests.select("request_id", *keep, clean.alias("clean"), chars.alias("chars"), problem.alias("problem"))


def resolve_tables(finals: DataFrame, tables: list[str] = CATALOG_TABLES) -> DataFrame:
    """Table-choice replies to a catalog name, or 'unknown' / 'failed'."""
    name = F.lower(S.trim_reply(F.col("reply")))
    ok = name.isin(tables)
    return finals.select(
        "request_id",
        F.when(F.col("reply").isNull(), "failed").when(ok, "ok").otherwise("unknown").alias("status"),
        F.when(F.col("reply").isNotNull() & ok, name).alias("table_name"),
        F.col("calls").alias("attempts"),
    )


def parse_specs(finals: DataFrame, requests: DataFrame) -> DataFrame:
    """Chart-choice replies parsed against each request's available columns."""
    joined = finals.join(requests.select("request_id", "columns"), "request_id", "left")
    return S.with_spec(joined, "reply", "columns", ["request_id"])


def options_docs(specs: DataFrame, option_finals: DataFrame) -> DataFrame:
    """One options document per accepted spec; model-supplied title and legend win."""
    ok = specs.where(F.col("status") == "ok")
    joined = ok.join(option_finals.select("request_id", F.col("reply").alias("_opt")), "request_id", "left").select(
        "request_id", "graphtype", "columns", S.json_object(F.col("_opt")).alias("_v")
    )
    v = F.col("_v")
    title = F.coalesce(S.variant_string(v, "$.title"), S.default_title(F.col("graphtype"), F.col("columns")))
    legend = F.coalesce(S.variant_string(v, "$.legend.position"), S.default_legend(F.col("graphtype"), F.col("columns")))
    x_axis = F.get(F.col("columns"), 0)
    y_axis = F.array_join(F.slice("columns", 2, F.greatest(F.size("columns") - 1, F.lit(0))), ", ")
    out = joined.select(
        "request_id",
        "graphtype",
        title.alias("title"),
        legend.alias("legend_position"),
        x_axis.alias("x_axis"),
        y_axis.alias("y_axis"),
    )
    doc = F.to_json(
        F.struct(
            F.col("title"),
            F.struct(F.col("legend_position").alias("position")).alias("legend"),
            F.col("x_axis"),
            F.col("y_axis"),
            F.struct(F.col("x_axis").alias("title")).alias("hAxis"),
            F.struct(F.col("y_axis").alias("title")).alias("vAxis"),
        ),
        {"ignoreNullFields": "false"},
    )
    return out.withColumn("options", doc)


def channels(specs: DataFrame) -> DataFrame:
    """One row per listed column of an accepted spec, with the channel it feeds."""
    ok = specs.where(F.col("status") == "ok")
    return ok.select("request_id", "graphtype", F.posexplode("columns").alias("position", "column_name")).select(
        "request_id",
        F.col("position").cast("int"),
        "column_name",
        "graphtype",
        channel_of(F.col("graphtype"), F.col("position")).alias("channel"),
    )


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _kind(data_type: str) -> str:
    if data_type in _NUMERIC or data_type.startswith("decimal"):
        return "numeric"
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return "temporal"
    return "string" if data_type == "string" else "other"


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per catalog table, its columns in order with kind, lowest value and distinct count.

    Each table is profiled in one aggregation pass that computes only what the
    recommendation reads: the lowest value of numeric columns, and the exact
    distinct count of label candidates (text, temporal or 'Label'-named
    columns). Other columns get a null count, so wide numeric tables are not
    expanded once per column for distinct counting. The result is a handful of
    rows, one per table.
    """
    parts = []
    for name, df in tables.items():
        aggs, cols = [], []
        for i, f in enumerate(df.schema.fields):
            kind = _kind(f.dataType.simpleString())
            c = column(f.name)
            lo = F.min(c).cast("double") if kind == "numeric" else F.lit(None).cast("double")
            label_like = kind in ("string", "temporal") or "Label" in f.name
            n = F.count_distinct(c) if label_like else F.lit(None).cast("bigint")
            aggs += [lo.alias(f"lo{i}"), n.alias(f"d{i}")]
            cols.append(
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(kind).alias("kind"),
                    F.col(f"lo{i}").alias("min_value"),
                    F.col(f"d{i}").cast("bigint").alias("distinct_count"),
                )
            )
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.array(*cols).alias("profile")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recommend(routed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Chart type and label-first columns per request from its table's profile.

    ``routed`` holds request_id, table_name, instruction and columns.
    """
    joined = routed.join(F.broadcast(profiles), "table_name", "left")
    cands = F.filter(
        F.coalesce("profile", F.array().cast(profiles.schema["profile"].dataType)),
        lambda c: F.col("columns").isNull() | F.array_contains(F.col("columns"), c["column_name"]),
    )
    with_c = joined.select("request_id", "table_name", "instruction", cands.alias("_c"))
    label = F.coalesce(
        F.get(F.filter("_c", lambda c: c["column_name"].contains("Label")), 0),
        F.get(F.filter("_c", lambda c: c["kind"] == "temporal"), 0),
        F.get(F.filter("_c", lambda c: c["kind"] == "string"), 0),
    )
    with_l = with_c.withColumn("_l", label)
    measures = F.filter(
        "_c",
        lambda c: (c["kind"] == "numeric")
        & (F.col("_l").isNull() | (c["column_name"] != F.col("_l")["column_name"])),
    )
    with_m = with_l.withColumn("_m", measures)
    text = F.lower(F.coalesce(F.col("instruction"), F.lit("")))
    named = (
        F.when(text.contains("pie"), "PieChart")
        .when(text.contains("bar"), "BarChart")
        .when(text.contains("line"), "LineChart")
        .when(text.contains("scatter"), "ScatterChart")
    )
    n_m = F.size("_m")
    never_negative = F.coalesce(F.get("_m", 0)["min_value"], F.lit(0.0)) >= 0
    few_labels = F.col("_l").isNotNull() & (F.col("_l")["distinct_count"] <= 8)
    rule = (
        F.when(n_m == 0, F.lit(None).cast("string"))
        .when(F.col("_l").isNull() & (n_m >= 2), "ScatterChart")
        .when(F.col("_l")["kind"] == "temporal", "LineChart")
        .when((n_m == 1) & never_negative & few_labels, "PieChart")
        .otherwise("BarChart")
    )
    cols = F.concat(
        F.when(F.col("_l").isNotNull(), F.array(F.col("_l")["column_name"])).otherwise(F.array().cast("array<string>")),
        F.transform("_m", lambda c: c["column_name"]),
    )
    return with_m.select("request_id", "table_name", F.coalesce(named, rule).alias("graphtype"), cols.alias("columns"))


def placeholder_names(data: Column) -> Column:
    """Normal column names in a series placeholder such as 'data_petal span (mm), Hue'.

    Each name loses its outer white space and one 'data_' before it.
    """
    plain = lambda n: F.regexp_replace(F.lower(F.regexp_replace(S.trim_reply(n), "^data_", "")), "[^a-z0-9]+", "_")
    return F.transform(F.split(data, ","), lambda n: F.btrim(plain(n), F.lit("_")))


def bound_series(option_finals: DataFrame, routed: DataFrame) -> DataFrame:
    """Series of options replies whose data placeholder names columns: request, index, table, names."""
    v = S.json_object(F.col("reply"))
    series = F.try_variant_get(v, "$.series", "array<variant>")
    rows = option_finals.select("request_id", series.alias("_s")).where(F.col("_s").isNotNull())
    exploded = rows.select("request_id", F.posexplode("_s").alias("series_index", "_e"))
    data = S.variant_string(F.col("_e"), "$.data")
    named = exploded.where(data.isNotNull()).select(
        "request_id", F.col("series_index").cast("int"), placeholder_names(data).alias("names")
    )
    return named.join(routed.select("request_id", "table_name"), "request_id")


def bindable(series: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """The series of these tables whose names are all columns of their table, found in one pass."""
    known = [c for table, names in columns.items() for c in (F.lit(table), F.array(*[F.lit(normalize_name(n)) for n in names]))]
    missing = F.array_except("names", F.create_map(*known)[F.col("table_name")])
    return series.where(F.col("table_name").isin(list(columns)) & (F.size(missing) == 0))


def bind_points(series: DataFrame, tables: dict[str, DataFrame], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """One point per (request, bound series, table row).

    ``row_key`` joins a table's ``keys`` with a space; by default it is the first column. The
    output is inherently series x rows, so each table is spread over as many slices as the
    session has shuffle partitions and every series is copied to each slice: the equi-join on
    the slice never lands one table in one task.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        vals = F.map_from_arrays(
            F.array(*[F.lit(normalize_name(c)) for c in cols]), F.array(*[column(c).try_cast("double") for c in cols])
        )
        rows = df.select(
            F.concat_ws(" ", *[column(c).cast("string") for c in (keys or {}).get(name, cols[:1])]).alias("row_key"),
            vals.alias("_vals"),
            F.pmod(F.xxhash64(*[column(c) for c in cols]), F.lit(slices)).cast("int").alias("_slice"),
        )
        ser = bindable(series, {name: cols}).select(
            "request_id", "series_index", "names", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice")
        )
        part = ser.join(rows, "_slice").select(
            "request_id",
            "series_index",
            "row_key",
            F.transform("names", lambda n: F.col("_vals")[n]).alias("point"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def dataset_options(routed: DataFrame, option_finals: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Options documents with data placeholders: a scatter series of the table's first two measures.

    Top-level keys of a reply that is one JSON object replace the defaults of that name.
    """
    drawn = []
    for name, df in tables.items():
        numeric = [f.name for f in df.schema.fields if _kind(f.dataType.simpleString()) == "numeric" and f.name != "sample_id"]
        drawn += [F.lit(name), F.lit(json.dumps([{"symbolSize": 20, "data": "data_" + ",".join(numeric[:2]), "type": "scatter"}]))]
    replies = option_finals.select("request_id", F.try_variant_get(S.json_object(F.col("reply")), "$", "map<string,variant>").alias("given"))
    given = F.coalesce("given", F.create_map().cast("map<string,variant>"))
    empty = F.parse_json(F.lit("{}"))
    default = F.create_map(F.lit("xAxis"), empty, F.lit("yAxis"), empty, F.lit("series"), F.parse_json(F.create_map(*drawn)[F.col("table_name")]))
    rows = routed.select("request_id", "table_name").join(replies, "request_id", "left").withColumn("given", given)
    merged = F.map_concat(F.map_filter(default, lambda k, v: ~F.map_contains_key("given", k)), "given")
    return rows.select("request_id", "table_name", F.to_json(merged, {"ignoreNullFields": "false"}).alias("options"))


# ---------------------------------------------------------------------------
# Jobs over the data folder


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "chart_requests")


def _replies(spark, data_dir):
    return read_table(spark, data_dir, "model_replies")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    keywords = keyword_lists(read_table(spark, data_dir, "route_keywords"))
    return route(_requests(spark, data_dir), keywords)


def render_request_prompts(spark: SparkSession, data_dir: str, template: str | None = None) -> DataFrame:
    """Prompts for every request from a template with instruction, columns and graphtype slots."""
    template = template or (
        'Request: {instruction}\nColumns: {columns}\nChart: {graphtype}\nReply as {{"graphtype": ...}}'
    )
    slots = {
        "instruction": F.col("instruction"),
        "columns": F.array_join("columns", ", "),
        "graphtype": F.col("graphtype"),
    }
    return _requests(spark, data_dir).select("request_id", S.render_template(template, slots).alias("prompt"))


def request_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Cleaned instructions; rows with a problem are also written to a quarantine folder."""
    from chartframe.session import fresh_path

    checked = validate(_requests(spark, data_dir))
    path = quarantine_dir or fresh_path(spark, "request_quarantine")
    checked.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(path)
    return checked


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose instruction can be sent to a model, with the cleaned text."""
    requests = _requests(spark, data_dir)
    kept = tuple(c for c in requests.columns if c != "request_id")
    return validate(requests, keep=kept).where(F.col("problem").isNull()).drop("chars", "problem")


def resolve_table_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_tables(R.stage_final(_replies(spark, data_dir), "table"))


def parse_chart_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_specs(R.stage_final(_replies(spark, data_dir), "spec"), _requests(spark, data_dir))


def chart_options_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = parse_chart_specs(spark, data_dir)
    return options_docs(specs, R.stage_final(_replies(spark, data_dir), "options"))


def chart_channel_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels(parse_chart_specs(spark, data_dir))


def recommend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    keywords = keyword_lists(read_table(spark, data_dir, "route_keywords"))
    routed = route(_requests(spark, data_dir), keywords, keep=("instruction", "columns"))
    profiles = table_profiles(catalog_tables(spark, data_dir))
    return recommend(routed, profiles)


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: requests by app, first and last submission, empty ones, and charted ones."""
    requests = _requests(spark, data_dir)
    ok = parse_chart_specs(spark, data_dir).where(F.col("status") == "ok").select(
        "request_id", F.lit(1).alias("_ok")
    )
    rows = requests.join(ok, "request_id", "left")
    empty = F.coalesce(F.char_length(S.clean_text(F.col("instruction"))), F.lit(0)) == 0
    out = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("app") == "table_flow", 1)).alias("table_flow"),
        F.count(F.when(F.col("app") == "dataset_flow", 1)).alias("dataset_flow"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
        F.count(F.when(empty, 1)).alias("empty_instructions"),
        F.count("_ok").alias("charted"),
    )
    # Subtracting times without a zone is not affected by clock changes.
    span = F.expr("cast(cast(last_at - first_at as interval second) as bigint)")
    return out.select(
        "session_id", "requests", "table_flow", "dataset_flow", "first_at", "last_at",
        span.alias("span_seconds"), "empty_instructions", "charted",
    )


def chart_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and chart type: how often users asked for it, the model chose it, and it was usable."""
    requests = _requests(spark, data_dir).select("request_id", "app", F.col("graphtype").alias("_asked"))
    specs = parse_chart_specs(spark, data_dir).select("request_id", F.col("graphtype").alias("_chosen"), "status")
    rows = requests.join(specs, "request_id", "left")
    entries = F.array(
        F.struct(F.col("_asked").alias("graphtype"), F.lit(1).alias("r"), F.lit(0).alias("c"), F.lit(0).alias("u")),
        F.struct(
            F.col("_chosen").alias("graphtype"),
            F.lit(0).alias("r"),
            F.lit(1).alias("c"),
            F.when(F.col("status") == "ok", 1).otherwise(0).alias("u"),
        ),
    )
    long = rows.select("app", F.inline(entries)).where(F.col("graphtype").isNotNull())
    return long.groupBy("app", "graphtype").agg(
        F.sum("r").cast("bigint").alias("requested"),
        F.sum("c").cast("bigint").alias("chosen"),
        F.sum("u").cast("bigint").alias("usable"),
    )


def bind_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    series = bound_series(R.stage_final(_replies(spark, data_dir), "options"), route_requests(spark, data_dir))
    return bind_points(series, catalog_tables(spark, data_dir), {"country_panel": ["Country", "Year"]})


def dataset_options_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options documents of the second app's requests, with placeholders for the data."""
    requests = _requests(spark, data_dir).where(F.col("app") == "dataset_flow")
    routed = route(requests, keyword_lists(read_table(spark, data_dir, "route_keywords")))
    return dataset_options(routed, R.stage_final(_replies(spark, data_dir), "options"), catalog_tables(spark, data_dir))
