"""CSV: staged files under a declared schema, and CSV folders as a sink.

Staged files arrive as lines in a table (``file_name``, ``line_no``, ``line``).
Each line is split by Spark's CSV parser (``from_csv``: commas inside double
quotes do not split, quotes are removed) into text cells, which bind to the
declared columns by position and are read by explicit rules, so a bad cell is
null rather than an error and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartframe.sources.tables import read_table

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("Country", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Value", T.DoubleType()),
    ]
)
PETAL_SCHEMA = T.StructType(
    [
        T.StructField("petal_span_mm", T.DoubleType()),
        T.StructField("petal_depth_mm", T.DoubleType()),
        T.StructField("sepal_span_mm", T.DoubleType()),
        T.StructField("sepal_depth_mm", T.DoubleType()),
        T.StructField("target", T.IntegerType()),
    ]
)

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_cell(cell: Column, dtype: T.DataType) -> Column:
    """A text cell read as ``dtype``: integers and decimals by pattern, 'NaN' as NaN, else null."""
    if isinstance(dtype, T.IntegerType):
        return F.when(cell.rlike(_INT), cell.try_cast("int"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(cell.rlike(_DECIMAL) | (cell == "NaN"), cell.try_cast("double"))
    return cell


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def cell_count(line: Column) -> Column:
    """Number of cells in a CSV line; commas inside double quotes do not count."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def split_cells(line: Column, width: int) -> Column:
    """The first ``width`` cells of a CSV line as text (empty and missing cells are null)."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(line, schema)


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Data lines (line_no > 1) bound by position to ``schema``, bad cells null."""
    text = strip_cr(F.col("line"))
    cells = split_cells(text, len(schema.fields))
    rows = lines.where(F.col("line_no") > 1).select("file_name", "line_no", cells.alias("_c"))
    return rows.select(
        "file_name",
        "line_no",
        *[read_cell(F.col(f"_c.c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )


def file_quality(lines: DataFrame, kinds: dict[str, tuple[list[str], T.StructType]]) -> DataFrame:
    """Per staged file: header match, data lines, short and long lines, unreadable cells.

    ``kinds`` maps the folder name after 'drop/' to (declared header, schema).
    One aggregation keyed by file.
    """
    kind = F.regexp_extract("file_name", r"^drop/([^/]+)/", 1)
    text = strip_cr(F.col("line"))
    n = cell_count(text)
    header_ok = F.lit(None).cast("boolean")
    bad = F.lit(0)
    width = F.lit(None).cast("int")
    for k, (header, schema) in kinds.items():
        w = len(schema.fields)
        hdr = (F.col("_n") == w) & F.coalesce(
            F.array(*[F.col("_c" + k)[f"c{i}"] for i in range(w)]) == F.array(*[F.lit(h) for h in header]), F.lit(False)
        )
        header_ok = F.when(F.col("_kind") == k, hdr).otherwise(header_ok)
        bad_k = sum(
            [
                F.when(
                    (F.lit(i) < F.col("_n"))
                    & (
                        F.col("_c" + k)[f"c{i}"].isNull()
                        | read_cell(F.col("_c" + k)[f"c{i}"], f.dataType).isNull()
                    ),
                    1,
                ).otherwise(0)
                for i, f in enumerate(schema.fields)
            ],
            F.lit(0),
        )
        bad = F.when(F.col("_kind") == k, bad_k).otherwise(bad)
        width = F.when(F.col("_kind") == k, F.lit(w)).otherwise(width)
    cols = [F.col("file_name"), F.col("line_no"), kind.alias("_kind"), n.alias("_n")]
    cols += [split_cells(text, len(s.fields)).alias("_c" + k) for k, (_, s) in kinds.items()]
    parsed = lines.select(*cols)
    per_line = parsed.select(
        "file_name",
        "_kind",
        "line_no",
        F.when(F.col("line_no") == 1, header_ok).alias("_hdr"),
        width.alias("_w"),
        F.col("_n"),
        bad.alias("_bad"),
    )
    data = F.col("line_no") > 1
    return per_line.groupBy("file_name").agg(
        F.first("_kind").alias("kind"),
        F.coalesce(F.max("_hdr"), F.lit(False)).alias("header_ok"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & (F.col("_n") < F.col("_w")), 1)).alias("short_lines"),
        F.count(F.when(data & (F.col("_n") > F.col("_w")), 1)).alias("long_lines"),
        F.sum(F.when(data, F.col("_bad")).otherwise(0)).cast("bigint").alias("bad_cells"),
    )


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV folder with a header read under a declared schema (no inference, bad cells null)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with one header line per file and no index column."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode(mode).options(header=True, escape='"', **spaces).csv(path)


# ---------------------------------------------------------------------------
# Jobs over the data folder


def _petal_header(spark: SparkSession, data_dir: str) -> list[str]:
    from chartframe.operators.features import feature_names

    return feature_names(read_table(spark, data_dir, "feature_sets"))["petal_set"] + ["target"]


def load_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "staged_lines").where(F.col("file_name").startswith("drop/panel/"))
    return parse_lines(lines, PANEL_SCHEMA)


def load_petal_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "staged_lines").where(F.col("file_name").startswith("drop/petal/"))
    return parse_lines(lines, PETAL_SCHEMA)


def staged_csv_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = {
        "panel": ([f.name for f in PANEL_SCHEMA.fields], PANEL_SCHEMA),
        "petal": (_petal_header(spark, data_dir), PETAL_SCHEMA),
    }
    return file_quality(read_table(spark, data_dir, "staged_lines"), kinds)


def export_panel_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean output-per-head panel as a CSV folder and read it back under its schema."""
    from chartframe.operators.panel import load_country_panel
    from chartframe.session import fresh_path

    schema = T.StructType(
        [
            T.StructField("Country", T.StringType()),
            T.StructField("Year", T.IntegerType()),
            T.StructField("GDPPerCapita", T.DoubleType()),
        ]
    )
    path = out_dir or fresh_path(spark, "panel_csv")
    csv_sink(load_country_panel(spark, data_dir), path, mode="overwrite")
    return csv_scan(spark, path, schema)
