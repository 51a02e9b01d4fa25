"""Reference SQL (DuckDB dialect) for the jobs on the panel over time.

Requests are joined with all values before them, and months with each other, which the jobs
avoid, so the two share no logic.
"""

from chartframe.operators.panel_sql import CLEAN_PANEL_CTE

_W = "WITH " + CLEAN_PANEL_CTE

PANEL_SMOOTHED_SERIES_SQL = _W + """,
present AS (SELECT indicator_code, Country, Year, value FROM clean_panel WHERE value IS NOT NULL AND NOT isnan(value)),
spans AS (SELECT indicator_code, Country, min(Year) AS lo, max(Year) AS hi FROM present GROUP BY ALL),
years AS (SELECT indicator_code, Country, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS Year FROM spans)
SELECT y.indicator_code, y.Country, y.Year, max(p.value) FILTER (WHERE p.Year = y.Year) AS value,
       CAST(count(p.value) AS INTEGER) AS n, avg(p.value) AS smoothed
FROM years y LEFT JOIN present p
  ON p.indicator_code = y.indicator_code AND p.Country = y.Country AND p.Year BETWEEN y.Year - 2 AND y.Year
GROUP BY y.indicator_code, y.Country, y.Year
"""

DOWNLOAD_MONTH_CHANGES_SQL = _W + """,
d AS (SELECT DISTINCT obs_id, indicator_code, Country, Year, CAST(date_trunc('month', fetched_at) AS DATE) AS month
      FROM cells WHERE Year IS NOT NULL),
spans AS (SELECT indicator_code, min(month) AS lo, max(month) AS hi FROM d GROUP BY 1),
months AS (SELECT indicator_code, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
numbered AS (SELECT *, row_number() OVER (PARTITION BY indicator_code, month, Country, Year ORDER BY obs_id) AS k FROM d),
kept AS (SELECT a.indicator_code, a.month, count(*) AS kept FROM numbered a JOIN numbered b
           ON a.indicator_code = b.indicator_code AND a.Country = b.Country AND a.Year = b.Year AND a.k = b.k
          AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE) GROUP BY ALL),
sizes AS (SELECT indicator_code, month, count(*) AS n FROM d GROUP BY ALL)
SELECT m.indicator_code, m.month, coalesce(s.n, 0) AS downloaded, coalesce(k.kept, 0) AS kept,
       coalesce(s.n, 0) - coalesce(k.kept, 0) AS added, coalesce(b.n, 0) - coalesce(k.kept, 0) AS dropped
FROM months m
LEFT JOIN sizes s ON s.indicator_code = m.indicator_code AND s.month = m.month
LEFT JOIN sizes b ON b.indicator_code = m.indicator_code AND b.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN kept k ON k.indicator_code = m.indicator_code AND k.month = m.month
"""

# Every place of a name in a text, less those that lie within a place of a longer name.
REQUESTED_SERIES_CTE = """,
texts AS (SELECT request_id, session_id, submitted_at, lower(instruction) AS t FROM chart_requests WHERE instruction IS NOT NULL),
names AS (SELECT 'i' AS kind, indicator_code AS v, lower(indicator_name) AS n FROM indicator_codes
          UNION ALL SELECT 'c', entity_name, lower(entity_name) FROM entity_codes),
hits AS (SELECT t.request_id, n.kind, n.v, n.n, unnest(range(1, length(t.t) + 1)) AS pos, t.t
         FROM texts t JOIN names n ON contains(t.t, n.n)),
places AS (SELECT request_id, kind, v, pos, pos + length(n) AS til FROM hits WHERE substr(t, pos, length(n)) = n),
free AS (SELECT DISTINCT request_id, kind, v FROM places p WHERE NOT EXISTS (
           SELECT 1 FROM places q WHERE q.request_id = p.request_id AND q.kind = p.kind
              AND q.pos <= p.pos AND q.til >= p.til AND q.til - q.pos > p.til - p.pos)),
asked AS (SELECT i.request_id, x.session_id, x.submitted_at, i.v AS indicator_code, c.v AS Country
          FROM free i JOIN free c USING (request_id) JOIN texts x USING (request_id) WHERE i.kind = 'i' AND c.kind = 'c')
"""

REQUESTED_SERIES_COVERAGE_SQL = _W + REQUESTED_SERIES_CTE + """,
held AS (SELECT indicator_code, Country, count(*) AS present, max(Year) AS last_year
         FROM clean_panel WHERE value IS NOT NULL GROUP BY ALL)
SELECT a.indicator_code, a.Country, count(*) AS requests, count(DISTINCT a.session_id) AS sessions,
       coalesce(any_value(h.present), 0) AS present, any_value(h.last_year) AS last_year
FROM asked a LEFT JOIN held h ON h.indicator_code = a.indicator_code AND h.Country = a.Country
GROUP BY a.indicator_code, a.Country
"""

OUTDATED_REQUEST_CHARTS_SQL = _W + REQUESTED_SERIES_CTE + """,
past AS (
  SELECT a.request_id, a.indicator_code, a.Country, c.Year, c.value,
         row_number() OVER (PARTITION BY a.request_id, a.indicator_code, a.Country, c.Year ORDER BY c.fetched_at DESC, c.obs_id DESC) AS rn
  FROM asked a JOIN cells c ON c.indicator_code = a.indicator_code AND c.Country = a.Country AND c.fetched_at <= a.submitted_at
)
SELECT a.request_id, a.indicator_code, a.Country, count(p.Year) AS cells_then,
       count(*) FILTER (WHERE p.Year IS NOT NULL AND p.value IS DISTINCT FROM k.value) AS changed,
       count(*) FILTER (WHERE p.Year IS NULL) AS added
FROM asked a JOIN clean_panel k ON k.indicator_code = a.indicator_code AND k.Country = a.Country
LEFT JOIN past p ON p.rn = 1 AND p.request_id = a.request_id AND p.indicator_code = a.indicator_code AND p.Country = a.Country AND p.Year = k.Year
GROUP BY a.request_id, a.indicator_code, a.Country
"""
