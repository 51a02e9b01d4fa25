"""Generated SQL by family against rows worked out by hand, and which texts count as one query."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from chartframe.plans import upsert

PANEL = [("Aland", 2000, 9000.0), ("Aland", 2010, 60000.0), ("Aland", 2011, 30000.0), ("Bland", 2000, 20000.0), ("Bland", 2001, None), ("Bland", 2020, 500.0)]
EXPECTED = {
    "join_inner": [("Aland", "North", 2010, 60000.0)],
    "join_left_anti": [("Cland",)],
    "join_semi_exists": [("AAA", "Aland")],
    "grouping_sets": [("North", "High", 0, 3, 33000.0), ("North", None, 0, 3, 10250.0), ("North", None, 1, 6, 23900.0), (None, None, 3, 6, 23900.0)],
    "cube_having": [("0", 2, 2**0.5), ("1", 1, None), (None, 3, 2.0)],
    "window_rank": [
        ("Aland", 2000, 9000.0, 2, None, 9000.0), ("Aland", 2010, 60000.0, 1, 9000.0, 34500.0), ("Aland", 2011, 30000.0, 1, 60000.0, 33000.0),
        ("Bland", 2000, 20000.0, 1, None, 20000.0), ("Bland", 2001, None, 1, 20000.0, 20000.0), ("Bland", 2020, 500.0, 1, None, 10250.0),
    ],
    "set_union_intersect_except": [("Bland", "both"), ("Aland", "first_only")],
    "join_theta": [("Aland", 2000, 0), ("Aland", 2010, 0), ("Aland", 2011, 1), ("Bland", 2000, 0), ("Bland", 2001, 0), ("Bland", 2020, 1)],
    "scalar_subquery": [("Aland", 2011), ("Bland", 2020), ("Cland", None)],
    "window_range": [("Aland", 2000, 9000.0), ("Aland", 2010, 60000.0), ("Aland", 2011, 45000.0), ("Bland", 2000, 20000.0), ("Bland", 2001, 20000.0), ("Bland", 2020, 500.0)],
    "set_all": [("2000", "more"), ("2020", "more"), ("2000", "shared"), ("2010", "shared"), ("2011", "shared")],
    "scalars": [
        (c.upper(), c[:3], v, "high" if v > 10000 else "low", dt.date(y, 1, 1), c, str(y)) for c, y, v in PANEL if v is not None
    ],
}


@pytest.fixture(scope="module")
def catalog(spark):
    own = spark.newSession()
    own.createDataFrame(PANEL, "Country string, Year int, GDPPerCapita double").createOrReplaceTempView("country_panel")
    codes = [("AAA", "Aland", "North", "High"), ("BBB", "Bland", "North", None), ("CCC", "Cland", "South", "Low")]
    own.createDataFrame(codes, "entity_code string, entity_name string, region_name string, income_group string").createOrReplaceTempView("entity_codes")
    own.createDataFrame([(0, 1.0), (0, 3.0), (1, 5.0)], "target int, petal_span_mm double").createOrReplaceTempView("petal_measures")
    return own


def test_late_cells_merge_without_the_rest_of_their_batch(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    early = [("i", "A", 2000 + k, 1.0, day(5), 1, k) for k in range(20)]
    late = [("i", "A", 2000, 2.0, day(9), 1, 77), ("i", "B", 1999, 3.0, day(2), 1, 78)]
    store = upsert.PanelStore(spark, f"{tmp_path}/panel")
    for rows in (early, late, late + early[:3], late):
        found = upsert.upsert_batches(spark, spark.createDataFrame(rows, upsert.STATE_SCHEMA), store)
    assert found.count() == 21 and found.where("value > 1").agg(F.sum("value")).first()[0] == 5.0
    version = store.head()
    upsert.upsert_batches(spark, spark.createDataFrame(late + late, upsert.STATE_SCHEMA), store)
    assert store.head() == version
