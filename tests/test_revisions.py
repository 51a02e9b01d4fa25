"""The panel over time: against reference SQL, and on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartframe.operators import revisions as V
from chartframe.operators import revisions_sql as VS
from chartframe.sources import profiles
from tests.compare import assert_same, duck

CASES = {
    "panel_smoothed_series": (V.panel_smoothed_series, VS.PANEL_SMOOTHED_SERIES_SQL),
    "download_month_changes": (V.download_month_changes, VS.DOWNLOAD_MONTH_CHANGES_SQL),
    "requested_series_coverage": (V.requested_series_coverage, VS.REQUESTED_SERIES_COVERAGE_SQL),
    "outdated_request_charts": (V.outdated_request_charts, VS.OUTDATED_REQUEST_CHARTS_SQL),
}
CELLS = "indicator_code string, Country string, Year int, value double, fetched_at timestamp_ntz, obs_id long"
NAN = float("nan")


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    job, sql = CASES[name]
    assert_same(job(spark, f"{data_root()}/{folder}"), duck(f"{data_root()}/{folder}"), sql)


def test_mean_goes_by_calendar_year(spark):
    rows = [("i", "A", 2000, 1.0), ("i", "A", 2001, 3.0), ("i", "A", 2003, NAN), ("i", "A", 2005, 8.0), ("i", "A", 2007, None), ("i", "B", 2001, 5.0)]
    panel = spark.createDataFrame(rows, "indicator_code string, Country string, Year int, value double")
    got = sorted(tuple(r)[1:] for r in V.smoothed_series(panel).collect())
    assert got == [
        ("A", 2000, 1.0, 1, 1.0), ("A", 2001, 3.0, 2, 2.0), ("A", 2002, None, 2, 2.0), ("A", 2003, None, 1, 3.0),
        ("A", 2004, None, 0, None), ("A", 2005, 8.0, 1, 8.0), ("B", 2001, 5.0, 1, 5.0),
    ]


def test_months_compare_with_repeats(spark):
    at = lambda month: dt.datetime(2024, month, 9)
    rows = [("i", "A", 2000, 1.0, at(1), k) for k in (1, 2, 3, 3)] + [("i", "A", 2000, 1.0, at(2), 4), ("i", "B", 2000, 1.0, at(2), 5), ("i", "B", 2000, 2.0, at(4), 6)]
    got = sorted((r.month.month, *tuple(r)[2:]) for r in V.month_changes(spark.createDataFrame(rows, CELLS)).collect())
    assert got == [(1, 3, 0, 3, 0), (2, 2, 1, 1, 2), (3, 0, 0, 0, 2), (4, 1, 0, 1, 0)]


def test_charts_are_outdated_by_later_values(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [
        (2000, 1.0, at(1), 1), (2000, 2.0, at(5), 2), (2000, 1.0, at(9), 3),
        (2001, None, at(2), 4), (2001, None, at(3), 5),
        (2002, NAN, at(2), 6), (2002, NAN, at(8), 7), (2002, NAN, at(8), 7),
        (2003, 7.0, at(5), 9), (2003, 8.0, at(5), 8),
        (2004, 1.0, at(6), 10),
    ]
    cells = spark.createDataFrame([("i", "A", *r) for r in rows], CELLS)
    asked = [(k, "i", "A", dt.datetime(2024, 1, day)) for k, day in enumerate((1, 4, 5, 9))] + [(9, "i", "B", at(9)), (0, "i", "B", at(9))]
    asked = spark.createDataFrame([(1000 + k, *rest) for k, *rest in asked], "request_id long, indicator_code string, Country string, submitted_at timestamp_ntz")
    got = sorted((r.request_id, r.cells_then, r.changed, r.added) for r in V.outdated_charts(asked, cells).collect())
    assert got == [(1000, 1, 0, 4), (1001, 3, 0, 2), (1002, 4, 1, 1), (1003, 5, 0, 0)]


def test_series_are_dealt_over_all_shuffle_partitions(spark):
    cells = spark.range(40).selectExpr("'a' AS indicator_code", "concat('c', id % 9) AS Country", "2000 AS Year", "id AS obs_id", "double(id) AS value", "timestamp_ntz'2024-01-01' AS fetched_at")
    asked = cells.selectExpr("obs_id AS request_id", "indicator_code", "Country", "fetched_at AS submitted_at")
    assert V.outdated_charts(asked, cells).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_names_inside_longer_names_do_not_count(spark):
    names = [("population", "p"), ("urban share of population", "u"), ("population growth (%)", "g"), ("guinea", "G"), ("guinea-bissau", "B"), ("aa", "2"), ("aaa", "3")]
    texts = {
        "urban share of population": {"u"},
        "population and urban share of population": {"p", "u"},
        "urban share of population growth (%)": {"u", "g"},
        "populations of guinea-bissau, guinea": {"p", "B", "G"},
        "xaaax": {"3"},
        "aa": {"2"},
        "": set(),
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", V.names_in_text(F.col("t"), names).alias("found"))
    assert {r.t: set(r.found) for r in df.collect()} == texts


def named_requests(spark):
    """Requests, indicators and entities; the texts are made up for the test."""
    texts = ["Cereal Yield of KYUN", "cereal yield and median age in Kyun, Velve and kyun", "median age", "Velve", "", None, "Median age of Velve", "Median age of Velve"]
    rows = spark.createDataFrame([(min(k, 6), t) for k, t in enumerate(texts)], "request_id long, instruction string")
    indicators = spark.createDataFrame([("Y", "Cereal yield"), ("A", "Median age")], "indicator_code string, indicator_name string")
    return rows, indicators, spark.createDataFrame([("Kyun",), ("Velve",)], "entity_name string")


def test_requests_have_a_row_for_each_series_they_name(spark):
    got = V.requested_series(*named_requests(spark))
    assert got.columns == ["request_id", "instruction", "indicator_code", "Country"]
    pairs = sorted((r.request_id, r.indicator_code, r.Country) for r in got.collect())
    assert pairs == [(0, "Y", "Kyun"), (1, "A", "Kyun"), (1, "A", "Velve"), (1, "Y", "Kyun"), (1, "Y", "Velve"), (6, "A", "Velve"), (6, "A", "Velve")]


def test_texts_are_lowered_and_searched_once(spark):
    _, *lookups = named_requests(spark)
    requests = spark.range(9).selectExpr("id AS request_id", "string(id) AS instruction")
    plan = V.requested_series(requests, *lookups)._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(x) for x in ("lower(", "cereal yield", "velve")] == [1, 1, 1]


def test_series_joins_have_no_cartesian_product(spark, sf001):
    plan = V.outdated_request_charts(spark, sf001)._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_profiles_add_up(spark, sf001, tmp_path):
    obs = spark.read.parquet(f"{sf001}/panel_observations.parquet")
    whole = {(r.month, r.column_name): r for r in profiles.panel_growing_profile(spark, sf001).collect()}
    halves = {"late": F.col("obs_id") % 3 == 0, "early": F.col("obs_id") % 3 != 0}
    for load, rows in halves.items():
        profiles.add_profile(profiles.observations_profile(obs.where(rows)), f"{tmp_path}/store", load)
    parts = {(r.month, r.column_name): r for r in profiles.growing_profile(spark, f"{tmp_path}/store").collect()}
    exact = lambda r: (r.total_rows, r.nulls, r.min_value, r.max_value)
    assert {k: exact(r) for k, r in whole.items()} == {k: exact(r) for k, r in parts.items()}
    sql = """SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM panel_observations WHERE fetched_at < DATE '{m}' + INTERVAL 1 MONTH"""
    con = duck(sf001)
    for (month, name), r in whole.items():
        total, nulls, distinct = con.execute(sql.format(c={"country": "obs_key.country", "year": "obs_key.year"}.get(name, name), m=month)).fetchone()
        assert (r.total_rows, r.nulls) == (total, nulls)
        for found in (r.approx_distinct, parts[month, name].approx_distinct):
            assert abs(found - distinct) <= (0.05 * distinct if distinct > 10 else 0)


def test_next_month_reads_no_earlier_rows(spark, sf001, tmp_path):
    obs = spark.read.parquet(f"{sf001}/panel_observations.parquet")
    store = f"{tmp_path}/store"
    profiles.add_profile(profiles.observations_profile(obs.where("fetched_at < timestamp_ntz'2024-10-01'")), store, "first")
    whole = profiles.panel_growing_profile(spark, sf001).drop("approx_distinct")
    assert profiles.panel_growing_profile(spark, sf001, store).drop("approx_distinct").exceptAll(whole).count() == 0
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        profiles.add_profile(profiles.observations_profile(obs.limit(1)), store, "first")
