"""Small made-up rows for cases that the given tables hardly hold."""

import uuid

import pytest
from pyspark.sql import functions as F

from chartframe.functions import complete, specs
from chartframe.operators import features, panel
from chartframe.plans import upsert
from chartframe.session import fresh_path
from chartframe.sources import catalog, csv
from chartframe.streaming import panel as panel_stream


def cells(spark, rows):
    """Cells from (batch, observation, country, value, day of fetch)."""
    full = [("X", c, 2000, v, f"2024-01-{day:02d} 00:00:00", b, o) for b, o, c, v, day in rows]
    df = spark.createDataFrame(full, "indicator_code string, Country string, Year int, value double, fetched string, batch_id bigint, obs_id bigint")
    return df.withColumn("fetched_at", F.col("fetched").cast("timestamp_ntz")).select(*upsert.STATE_COLUMNS)


def test_late_cells_of_a_merged_batch_are_merged(spark):
    store = upsert.PanelStore(spark, fresh_path(spark, "test-panel"))
    first = [(1, 1, "A", 1.0, 1)]
    upsert.upsert_batches(spark, cells(spark, first), store)
    late = [*first, (1, 2, "B", 2.0, 5)]
    found = upsert.upsert_batches(spark, cells(spark, late), store)
    assert {(r.Country, r.value) for r in found.collect()} == {("A", 1.0), ("B", 2.0)}
    version = store.head()
    upsert.upsert_batches(spark, cells(spark, late), store)
    assert store.head() == version


def test_equal_values_share_their_rank(spark):
    rows = spark.createDataFrame([("A", 1, 5.0), ("B", 1, 7.0), ("C", 1, 7.0), ("D", 1, 1.0)], "Country string, Year int, GDPPerCapita double")
    found = {r.Country: (r.rn, r.rnk, r.drnk) for r in panel.rank_by_year(rows).collect()}
    assert found == {"B": (1, 1, 1), "C": (2, 1, 1), "A": (3, 3, 2), "D": (4, 4, 3)}


@pytest.mark.parametrize("columns,ok", [('["a"]', True), ('["a", null]', False), ("[null]", False), ("[]", True)])
def test_null_among_chart_columns(spark, columns, ok):
    row = spark.range(1).select(F.lit(f'{{"columns": {columns}}}').alias("j"))
    found = row.select(specs.variant_string_array(specs.json_object(F.col("j")), "$.columns").alias("c")).first().c
    assert (found is not None) == ok


def test_csv_keeps_spaces(spark):
    rows = spark.createDataFrame([(" a ",), ("b\t",), ("c",)], "t string")
    path = fresh_path(spark, "test-csv")
    csv.csv_sink(rows, path)
    assert sorted(r.t for r in csv.csv_scan(spark, path, rows.schema).collect()) == [" a ", "b\t", "c"]


def test_saved_table_is_managed(spark):
    name = f"t_{uuid.uuid4().hex}"
    catalog.save_table(spark.range(2), name)
    assert spark.catalog.getTable(name).tableType == "MANAGED"


def test_approximate_profile_counts_few_values_exactly(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 10 as small")
    found = {r.column_name: r.distinct_count for r in catalog.describe_table(rows, approx=True).collect()}
    assert found["small"] == 10 and abs(found["id"] - 20_000) < 2_000


def test_stand_in_model_ignores_the_list_of_tables():
    answer = complete.keyword_table_model({"a_x": ["flower"], "b_y": ["b_y"]}, ["a_x", "b_y"])()
    assert answer("Request: a flower\nTables: a_x, b_y") == "a_x"


def test_column_pages(spark, tmp_path):
    samples = [(2, "s", [1.0, 2.0, 9.0], "f"), (1, "s", [3.0], "f"), (3, "s", None, "g"), (4, "other", [1.0], "f")]
    spark.createDataFrame(samples, "sample_id long, dataset string, features array<double>, source_file string").write.parquet(f"{tmp_path}/feature_samples.parquet")
    spark.createDataFrame([("s", ["p", "q"])], "dataset string, feature_names array<string>").write.parquet(f"{tmp_path}/feature_sets.parquet")
    found = {r.source_file: (r.names, r.sample_ids, r["values"]) for r in features.dataset_column_pages(spark, str(tmp_path)).collect()}
    assert found == {"f": (["p", "q"], [1, 2], [[3.0, 1.0], [None, 2.0]]), "g": (["p", "q"], [3], [[None], [None]])}


def test_new_stream_into_a_filled_table(spark):
    base = fresh_path(spark, "test-stream")
    store = upsert.PanelStore(spark, f"{base}/table")
    store.merge(cells(spark, [(1, 1, "A", 1.0, 1)]))
    row = "{id}L obs_id, 2L batch_id, named_struct('country', '{c}', 'year', '2000') obs_key, 'B' entity_code, 'X' indicator_code, 2.0D value, timestamp_ntz'2024-01-02' fetched_at"
    spark.sql(f"SELECT {row.format(id=5, c='b ')} UNION ALL SELECT {row.format(id=6, c='nowhere')}").write.parquet(f"{base}/landing")
    entities = spark.createDataFrame([("A", "A"), ("B", "B")], "entity_code string, entity_name string")
    for attempt in (1, 2):  # the second stream replays all files, as a restart may
        panel_stream.stream_panel(spark, f"{base}/landing", entities, store, f"{base}/checkpoint-{attempt}", f"{base}/quarantine").awaitTermination()
    assert {(r.Country, r.value) for r in store.table().collect()} == {("A", 1.0), ("B", 2.0)}
    assert [r.obs_id for r in panel_stream.quarantined(spark, f"{base}/quarantine").collect()] == [6]
