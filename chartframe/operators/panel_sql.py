"""Reference SQL (DuckDB dialect) for the panel and chart jobs.

Each constant states in plain SQL what the matching job returns, over the raw
tables registered as views under their own names. Tests run both and compare.
The clean panel is written with a window (``row_number``) where the jobs use a
``max_by`` aggregate, so the two paths share no logic.
"""

CLEAN_PANEL_CTE = r"""
cells AS (
  SELECT o.obs_id, o.batch_id, o.indicator_code, e.entity_name AS Country,
         TRY_CAST(regexp_replace(o.obs_key.year, '^\s+|\s+$', '', 'g') AS INTEGER) AS Year,
         o.value, o.fetched_at
  FROM panel_observations o
  JOIN entity_codes e
    ON lower(e.entity_name) = lower(regexp_replace(o.obs_key.country, '^\s+|\s+$', '', 'g'))
  WHERE regexp_matches(regexp_replace(o.obs_key.year, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
),
clean_panel AS (
  SELECT indicator_code, Country, Year, value, fetched_at, batch_id, obs_id
  FROM (SELECT *, row_number() OVER (PARTITION BY indicator_code, Country, Year
                                     ORDER BY fetched_at DESC, obs_id DESC) AS rn
        FROM cells)
  WHERE rn = 1 AND Year IS NOT NULL
),
country_panel AS (
  SELECT Country, Year, value AS GDPPerCapita FROM clean_panel WHERE indicator_code = 'ECO.GDP.PCAP'
)
"""

_W = "WITH " + CLEAN_PANEL_CTE

COUNTRY_PANEL_SQL = _W + "SELECT Country, Year, GDPPerCapita FROM country_panel"

PANEL_TABLE_SQL = _W + "SELECT indicator_code, Country, Year, value, fetched_at, batch_id FROM clean_panel"

REGION_CATEGORY_TOTALS_SQL = _W + """
SELECT e.region_name AS Label, count(p.GDPPerCapita) AS n, sum(p.GDPPerCapita) AS total,
       avg(p.GDPPerCapita) AS mean, min(p.GDPPerCapita) AS low, max(p.GDPPerCapita) AS high
FROM country_panel p JOIN entity_codes e ON e.entity_name = p.Country
WHERE NOT e.is_aggregate AND e.region_name IS NOT NULL
GROUP BY e.region_name
"""

PANEL_SERIES_PIVOT_SQL = _W + """,
names AS (SELECT entity_name, row_number() OVER (ORDER BY entity_code) AS k
          FROM entity_codes ORDER BY entity_code LIMIT 3)
SELECT CAST(p.Year AS VARCHAR) AS YearLabel,
       max(CASE WHEN n.k = 1 THEN p.GDPPerCapita END) AS s1,
       max(CASE WHEN n.k = 2 THEN p.GDPPerCapita END) AS s2,
       max(CASE WHEN n.k = 3 THEN p.GDPPerCapita END) AS s3
FROM country_panel p JOIN names n ON n.entity_name = p.Country
WHERE p.Year BETWEEN 2000 AND 2010
GROUP BY p.Year
"""

VALUE_HISTOGRAM_SQL = _W + """,
v AS (SELECT GDPPerCapita AS x FROM country_panel WHERE GDPPerCapita IS NOT NULL AND NOT isnan(GDPPerCapita)),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS c FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
counted AS (
  SELECT CAST(least(floor((x - lo) / ((hi - lo) / 20.0)), 19) AS INTEGER) AS bin, count(*) AS n
  FROM v, b WHERE hi > lo GROUP BY 1
)
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 20.0) AS bin_lo, lo + (bins.bin + 1) * ((hi - lo) / 20.0) AS bin_hi,
       CAST(coalesce(counted.n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN b LEFT JOIN counted ON counted.bin = bins.bin
WHERE b.hi > b.lo
UNION ALL
SELECT 0, lo, hi, CAST(c AS BIGINT) FROM b WHERE hi = lo
"""

REGION_PARTS_CTE = """,
parts AS (
  SELECT CAST(e.region_name AS VARCHAR) AS Label, sum(p.value) AS total
  FROM clean_panel p JOIN entity_codes e ON e.entity_name = p.Country
  WHERE p.indicator_code = 'POP.TOTL' AND p.Year = 2020 AND NOT e.is_aggregate
    AND e.region_name IS NOT NULL AND p.value IS NOT NULL
  GROUP BY e.region_name
)
"""

REGION_PIE_SHARES_SQL = _W + REGION_PARTS_CTE + """
SELECT Label, total, total / nullif(sum(total) OVER (), 0) AS share FROM parts
"""

WATERFALL_BARS_SQL = _W + REGION_PARTS_CTE + """
SELECT 0 AS position, 'All' AS label, 0.0 AS base, (SELECT sum(total) FROM parts) AS value
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY Label) AS INTEGER),
       Label,
       sum(total) OVER () - sum(total) OVER (ORDER BY Label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       total
FROM parts
"""

SCATTER_POINTS_THINNED_SQL = _W + """,
xy AS (
  SELECT Country, Year,
         max(CASE WHEN indicator_code = 'ECO.GDP.PCAP' THEN value END) AS x,
         max(CASE WHEN indicator_code = 'HLT.LIFE.EXP' THEN value END) AS y
  FROM clean_panel WHERE indicator_code IN ('ECO.GDP.PCAP', 'HLT.LIFE.EXP')
  GROUP BY Country, Year
)
SELECT Country, Year, x, y FROM xy
WHERE x IS NOT NULL AND y IS NOT NULL
  AND CAST(('0x' || substr(md5(Country || chr(31) || CAST(Year AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.25
"""

BUBBLE_POINTS_SQL = _W + """,
w AS (
  SELECT Country, Year,
         max(CASE WHEN indicator_code = 'ECO.GDP.PCAP' THEN value END) AS x,
         max(CASE WHEN indicator_code = 'HLT.LIFE.EXP' THEN value END) AS y,
         max(CASE WHEN indicator_code = 'POP.TOTL' THEN value END) AS size
  FROM clean_panel WHERE indicator_code IN ('ECO.GDP.PCAP', 'HLT.LIFE.EXP', 'POP.TOTL')
  GROUP BY Country, Year
)
SELECT w.Country || ' ' || CAST(w.Year AS VARCHAR) AS id, x, y,
       CASE WHEN NOT e.is_aggregate THEN e.region_name END AS grp, size
FROM w LEFT JOIN entity_codes e ON e.entity_name = w.Country
WHERE x IS NOT NULL AND y IS NOT NULL AND size IS NOT NULL
"""

PANEL_COLUMN_ARRAYS_SQL = _W + """
SELECT Country, list(Year ORDER BY Year) AS years, list(GDPPerCapita ORDER BY Year) AS "values",
       CAST(count(*) AS INTEGER) AS n
FROM country_panel GROUP BY Country
"""

PANEL_FILTER_ROWS_SQL = _W + """
SELECT Country, Year, GDPPerCapita FROM country_panel
WHERE (Year BETWEEN 2000 AND 2009 AND Country LIKE 'S%')
   OR (Year IN (1995, 2015) AND GDPPerCapita IS NULL)
   OR GDPPerCapita > 50000
"""

PANEL_FIRST_ROWS_SQL = _W + """
SELECT CAST(Year AS VARCHAR) AS YearLabel, GDPPerCapita FROM country_panel
WHERE Country = (SELECT entity_name FROM entity_codes ORDER BY entity_code LIMIT 1) AND Year >= 1990
ORDER BY Year LIMIT 5
"""

FLATTEN_PANEL_KEY_SQL = r"""
SELECT obs_id, obs_key.country AS Country,
       CASE WHEN regexp_matches(regexp_replace(obs_key.year, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(obs_key.year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS Year,
       value AS GDPPerCapita
FROM panel_observations WHERE indicator_code = 'ECO.GDP.PCAP'
"""

PANEL_SLICE_SQL = _W + """
SELECT Country, Year, value FROM clean_panel
WHERE indicator_code = 'ECO.GDP.PCAP' AND Year BETWEEN 1995 AND 2001
  AND Country IN (SELECT entity_name FROM entity_codes ORDER BY entity_code LIMIT 5)
"""

PANEL_YEAR_GROWTH_SQL = _W + """,
g AS (
  SELECT Country, Year, GDPPerCapita,
         lag(Year) OVER (PARTITION BY Country ORDER BY Year) AS prev_year,
         lag(GDPPerCapita) OVER (PARTITION BY Country ORDER BY Year) AS prev_value
  FROM country_panel
)
SELECT Country, Year, GDPPerCapita, prev_year, prev_value,
       GDPPerCapita / nullif(prev_value, 0) - 1 AS growth, CAST(Year - prev_year AS INTEGER) AS gap_years
FROM g
"""

PANEL_RANK_BY_YEAR_SQL = _W + """
SELECT p.Country, p.Year, p.GDPPerCapita,
       CAST(row_number() OVER w AS INTEGER) AS rn, CAST(rank() OVER w AS INTEGER) AS rnk,
       CAST(dense_rank() OVER w AS INTEGER) AS drnk, CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM country_panel p LEFT JOIN entity_codes e ON e.entity_name = p.Country
WHERE NOT coalesce(e.is_aggregate, false) AND p.GDPPerCapita IS NOT NULL
WINDOW w AS (PARTITION BY p.Year ORDER BY p.GDPPerCapita DESC, p.Country COLLATE "C" ASC)
"""

PANEL_TOP_COUNTRIES_SQL = _W + """,
m AS (
  SELECT p.Country, avg(p.GDPPerCapita) AS avg_value
  FROM country_panel p LEFT JOIN entity_codes e ON e.entity_name = p.Country
  WHERE NOT coalesce(e.is_aggregate, false)
  GROUP BY p.Country HAVING count(p.GDPPerCapita) > 0
)
SELECT CAST(row_number() OVER (ORDER BY avg_value DESC, Country COLLATE "C") AS INTEGER) AS rank_no,
       Country AS Label, avg_value
FROM m ORDER BY avg_value DESC, Country COLLATE "C" LIMIT 10
"""

PANEL_REGION_ROLLUP_SQL = _W + """
SELECT CAST(grouping(e.region_name) + grouping(e.income_group) AS INTEGER) AS level,
       e.region_name, e.income_group, count(p.GDPPerCapita) AS n, avg(p.GDPPerCapita) AS avg_value,
       count(DISTINCT p.Country) AS countries
FROM country_panel p JOIN entity_codes e ON e.entity_name = p.Country
WHERE NOT e.is_aggregate AND p.GDPPerCapita IS NOT NULL
GROUP BY GROUPING SETS ((e.region_name, e.income_group), (e.region_name), ())
"""

PANEL_BATCH_CONFLICTS_SQL = _W + """,
d AS (SELECT DISTINCT * FROM cells)
SELECT d.indicator_code, d.Country, d.Year, count(DISTINCT d.batch_id) AS batches,
       count(DISTINCT d.value) + max(CASE WHEN d.value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(d.value) AS min_value, max(d.value) AS max_value, any_value(k.value) AS kept_value
FROM d JOIN clean_panel k USING (indicator_code, Country, Year)
GROUP BY d.indicator_code, d.Country, d.Year
HAVING count(DISTINCT d.batch_id) >= 2
"""

PANEL_COVERAGE_GAPS_SQL = _W + """,
present AS (SELECT indicator_code, Country, Year FROM clean_panel WHERE value IS NOT NULL),
spans AS (
  SELECT indicator_code, Country, min(Year) AS first_year, max(Year) AS last_year, count(*) AS present
  FROM present GROUP BY indicator_code, Country
)
SELECT s.indicator_code, s.Country, s.first_year, s.last_year, s.present,
       coalesce((SELECT list(CAST(y.range AS INTEGER) ORDER BY y.range)
                 FROM range(s.first_year, s.last_year + 1) y
                 WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.indicator_code = s.indicator_code
                                   AND p.Country = s.Country AND p.Year = y.range)), []) AS missing
FROM spans s
"""

PANEL_ENTITY_SET_OPS_SQL = _W + """,
a AS (SELECT DISTINCT Country FROM country_panel WHERE Year = 2000 AND GDPPerCapita IS NOT NULL),
b AS (SELECT DISTINCT Country FROM country_panel WHERE Year = 2020 AND GDPPerCapita IS NOT NULL)
SELECT Country, 'both' AS side FROM (SELECT Country FROM a INTERSECT SELECT Country FROM b)
UNION ALL SELECT Country, 'first_only' FROM (SELECT Country FROM a EXCEPT SELECT Country FROM b)
UNION ALL SELECT Country, 'second_only' FROM (SELECT Country FROM b EXCEPT SELECT Country FROM a)
"""

LABEL_TEXT_CAST_SQL = _W + """
SELECT coalesce(CAST(Year AS VARCHAR), '(none)') AS YearLabel, Country AS country_label, GDPPerCapita AS value
FROM country_panel ORDER BY Year, Country
"""

DESCRIBE_TABLE_PROFILE_SQL = _W + """
SELECT 1 AS position, 'Country' AS column_name, 'string' AS data_type, '`Country` STRING' AS ddl,
       count(*) - count(Country) AS nulls, count(DISTINCT Country) AS distinct_count,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM country_panel
UNION ALL
SELECT 2, 'Year', 'int', '`Year` INT', count(*) - count(Year), count(DISTINCT Year),
       CAST(min(Year) AS DOUBLE), CAST(max(Year) AS DOUBLE) FROM country_panel
UNION ALL
SELECT 3, 'GDPPerCapita', 'double', '`GDPPerCapita` DOUBLE', count(*) - count(GDPPerCapita),
       count(DISTINCT GDPPerCapita), min(GDPPerCapita), max(GDPPerCapita) FROM country_panel
"""

RUN_FIXED_SQL_SQL = _W + """
SELECT CAST(Country AS VARCHAR) AS Label, avg(GDPPerCapita) AS avg_value, count(*) AS n
FROM country_panel WHERE Year BETWEEN 2010 AND 2020 AND Country <> 'All regions'
GROUP BY Country
"""

PANEL_ROW_ARRAYS_SQL = _W + """
SELECT true AS is_header, CAST(NULL AS VARCHAR) AS Country, CAST(NULL AS INTEGER) AS Year,
       '["Country","Year","GDPPerCapita"]' AS row
UNION ALL
SELECT false, Country, Year, CAST(json_array(Country, Year, GDPPerCapita) AS VARCHAR) FROM country_panel
"""

PANEL_RECORDS_EXPORT_SQL = _W + """
SELECT Country, Year, CAST(json_object('Country', Country, 'Year', Year, 'GDPPerCapita', GDPPerCapita) AS VARCHAR) AS record
FROM country_panel
"""

TABLE_SCAN_BY_NAME_SQL = "SELECT * FROM entity_codes"

NUMBER_SERIES_SQL = "SELECT CAST(range * 10 AS BIGINT) AS demand FROM range(20)"

PANEL_INDICATOR_CARDINALITY_SQL = r"""
SELECT indicator_code, CAST(date_trunc('month', fetched_at) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT entity_code) AS entities,
       count(DISTINCT regexp_replace(obs_key.year, '^\s+|\s+$', '', 'g')) AS years
FROM panel_observations GROUP BY 1, 2
"""

PANEL_REVISION_TREND_SQL = _W + """,
d AS (SELECT DISTINCT obs_id, indicator_code, Country, Year, value, fetched_at FROM cells)
SELECT d.indicator_code, strftime(d.fetched_at, '%Y-%m') AS fetch_month,
       count(*) AS downloads,
       count(*) FILTER (WHERE d.obs_id <> k.obs_id) AS superseded,
       count(*) FILTER (WHERE d.value IS DISTINCT FROM k.value) AS revised,
       avg(abs(d.value - k.value)) FILTER (WHERE d.value IS DISTINCT FROM k.value) AS mean_abs_change,
       max(abs(d.value - k.value)) FILTER (WHERE d.value IS DISTINCT FROM k.value) AS max_abs_change
FROM d JOIN clean_panel k USING (indicator_code, Country, Year)
GROUP BY d.indicator_code, strftime(d.fetched_at, '%Y-%m')
"""
