"""The session catalog: create-once tables, lookup by name, and table profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chartframe.functions.columns import column


def persistent_table(spark: SparkSession, name: str) -> str | None:
    """The qualified name of a non-temporary table in the current database matching
    ``name`` case-insensitively, or None."""
    db = spark.catalog.currentDatabase()
    want = name.strip().lower()
    for t in spark.catalog.listTables(db):
        if not t.isTemporary and t.name.lower() == want:
            return f"`{db}`.`{t.name}`"
    return None


def save_table(df: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """Create table ``name`` from ``df`` only if no table of that name exists.

    An existing table is never refreshed or overwritten; its rows are returned.
    The table is a managed one, unless an earlier run has left a folder under its name
    that no catalog knows; Spark refuses to reuse that, so the rows then go to a new
    folder beside it. Returns the table's rows and whether this call wrote it.
    """
    spark = df.sparkSession
    existing = persistent_table(spark, name)
    if existing is not None:
        return spark.table(existing), False
    try:
        df.write.saveAsTable(name)
    except AnalysisException as e:
        if e.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        df.write.option("path", f"{warehouse}/{name.lower()}-{uuid.uuid4().hex[:12]}").saveAsTable(name)
    return spark.table(persistent_table(spark, name)), True


def table_definition(spark: SparkSession, qualified: str) -> str:
    """The table's DDL text as the catalog reports it."""
    return spark.sql(f"SHOW CREATE TABLE {qualified}").first()[0]


def show_table(spark: SparkSession, name: str, n: int = 5) -> str:
    """Print the first ``n`` rows and the definition of a catalog table; return the DDL."""
    qualified = persistent_table(spark, name)
    spark.table(qualified).show(n, truncate=False)
    ddl = table_definition(spark, qualified)
    print(ddl)
    return ddl


def scan_by_name(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Return a whole dataset by a name given in any letter case (trimmed).

    Raises ``KeyError`` listing the known names when the name is unknown.
    """
    want = name.strip().lower()
    for known, df in tables.items():
        if known.lower() == want:
            return df
    raise KeyError(f"unknown table {name!r}; known tables: {', '.join(sorted(tables))}")


def ddl_type(dt: T.DataType) -> str:
    """Upper-case DDL spelling of a type, field names kept as written."""
    if isinstance(dt, T.StructType):
        return "STRUCT<" + ", ".join(f"`{f.name}`: {ddl_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{ddl_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{ddl_type(dt.keyType)}, {ddl_type(dt.valueType)}>"
    return dt.simpleString().upper()


#: Estimated distinct values up to which an approximate profile counts exactly.
FEW_VALUES = 100
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def describe_table(df: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """One row per column: position, name, type, DDL fragment, nulls, distinct count, range.

    All figures come from a single aggregation pass over the table; the wide
    result row is turned into one row per column with ``inline``. With
    ``approx`` the distinct count is a HyperLogLog++ estimate (relative
    standard deviation ``rsd``), which keeps the pass cheap on large tables. A pass
    before it finds the columns of few values, which are then counted exactly.
    """
    names = df.columns
    few = set(range(len(names)))
    if approx and names:
        sizes = df.agg(*(F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"d{i}") for i, c in enumerate(names))).first()
        few = {i for i in few if sizes[i] <= FEW_VALUES}
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append((F.count(F.lit(1)) - F.count(c)).alias(f"n{i}"))
        aggs.append(
            (F.count_distinct(c) if i in few else F.approx_count_distinct(c, rsd)).alias(f"d{i}")
        )
        if isinstance(f.dataType, _NUMERIC):
            aggs.append(F.min(c).cast("double").alias(f"lo{i}"))
            aggs.append(F.max(c).cast("double").alias(f"hi{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        numeric = isinstance(f.dataType, _NUMERIC)
        rows.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f"`{f.name}` {ddl_type(f.dataType)}").alias("ddl"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"d{i}").cast("bigint").alias("distinct_count"),
                (F.col(f"lo{i}") if numeric else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"hi{i}") if numeric else F.lit(None).cast("double")).alias("max_value"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))
