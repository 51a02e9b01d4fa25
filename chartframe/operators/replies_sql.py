"""Reference SQL (DuckDB dialect) for the model-call log and request jobs.

Copies are removed with ``SELECT DISTINCT`` and finals are picked with
``row_number``, unlike the jobs, which aggregate with ``max_by``.
"""

FINALS_CTE = """
d AS (SELECT DISTINCT * FROM model_replies),
f AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, stage
                               ORDER BY attempt DESC, replied_at DESC, reply_id DESC) AS rn
  FROM d
),
log_final AS (
  SELECT request_id, stage, count(*) AS calls,
         max(CASE WHEN rn = 1 THEN reply_id END) AS final_reply_id,
         bool_or(rn = 1 AND reply IS NOT NULL) AS ok,
         max(CASE WHEN rn = 1 THEN reply END) AS reply,
         max(CASE WHEN rn = 1 THEN model END) AS model,
         CAST(sum(latency_ms) AS BIGINT) AS total_latency_ms,
         min(replied_at) AS first_at, max(replied_at) AS last_at
  FROM f GROUP BY request_id, stage
)
"""

REPLY_LOG_FINAL_SQL = "WITH " + FINALS_CTE + "SELECT * FROM log_final"

MODEL_CALL_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_replies)
SELECT CAST(replied_at AS DATE) AS day, model, stage, count(*) AS calls,
       count(*) FILTER (WHERE reply IS NULL) AS failed,
       count(*) FILTER (WHERE reply IS NULL) / count(*) AS failure_rate,
       count(*) FILTER (WHERE attempt > 1) AS retried,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM d GROUP BY 1, 2, 3
"""

LATENCY_CANDLESTICKS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM model_replies WHERE reply IS NOT NULL
),
o AS (
  SELECT strftime(replied_at, '%Y-%m-%d') AS Label, latency_ms,
         row_number() OVER (PARTITION BY CAST(replied_at AS DATE) ORDER BY replied_at, reply_id) AS rf,
         row_number() OVER (PARTITION BY CAST(replied_at AS DATE) ORDER BY replied_at DESC, reply_id DESC) AS rl
  FROM d
)
SELECT Label, min(latency_ms) AS low, min(CASE WHEN rf = 1 THEN latency_ms END) AS open,
       min(CASE WHEN rl = 1 THEN latency_ms END) AS close, max(latency_ms) AS high
FROM o GROUP BY Label
"""

OUTCOMES_CTE = FINALS_CTE + """,
per_request AS (
  SELECT q.request_id, q.app,
         coalesce(max(CASE WHEN f.stage = 'table' AND f.ok THEN 1 END), 0) AS t1,
         coalesce(max(CASE WHEN f.stage = 'sql' AND f.ok THEN 1 END), 0) AS t2,
         coalesce(max(CASE WHEN f.stage = 'spec' AND f.ok THEN 1 END), 0) AS t3,
         coalesce(max(CASE WHEN f.stage = 'options' AND f.ok THEN 1 END), 0) AS t4,
         CAST(coalesce(sum(f.calls), 0) AS BIGINT) AS calls,
         CAST(coalesce(sum(f.total_latency_ms), 0) AS BIGINT) AS latency_ms
  FROM chart_requests q LEFT JOIN log_final f ON f.request_id = q.request_id
  GROUP BY q.request_id, q.app
),
outcomes AS (
  SELECT request_id, app,
         CASE WHEN t1 = 0 THEN 'table' WHEN t2 = 0 THEN 'sql' WHEN t3 = 0 THEN 'spec'
              WHEN t4 = 0 THEN 'options' END AS stopped_at,
         CAST(CASE WHEN t1 = 0 THEN 0 WHEN t2 = 0 THEN 1 WHEN t3 = 0 THEN 2 WHEN t4 = 0 THEN 3 ELSE 4 END AS INTEGER)
           AS stages_ok,
         calls, latency_ms
  FROM per_request
)
"""

REQUEST_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE + "SELECT * FROM outcomes"

STAGE_FUNNEL_SQL = "WITH " + OUTCOMES_CTE + """,
grid AS (
  SELECT a.app, s.stage, s.stage_no FROM (VALUES ('table_flow'), ('dataset_flow')) a(app),
       (VALUES ('table', 1), ('sql', 2), ('spec', 3), ('options', 4)) s(stage, stage_no)
)
SELECT g.app, g.stage, g.stage_no,
       count(o.request_id) FILTER (WHERE o.stages_ok >= g.stage_no - 1) AS reached,
       count(o.request_id) FILTER (WHERE o.stages_ok >= g.stage_no) AS passed,
       count(o.request_id) FILTER (WHERE o.stages_ok >= g.stage_no)
         / nullif(count(o.request_id) FILTER (WHERE o.stages_ok >= g.stage_no - 1), 0) AS pass_rate
FROM grid g LEFT JOIN outcomes o ON o.app = g.app
GROUP BY g.app, g.stage, g.stage_no
"""

REPLY_COST_BY_OUTCOME_SQL = "WITH " + OUTCOMES_CTE + """,
pr AS (
  SELECT request_id, count(*) FILTER (WHERE reply IS NULL) AS failed,
         count(*) FILTER (WHERE attempt > 1) AS retried
  FROM d GROUP BY request_id
)
SELECT o.app, coalesce(o.stopped_at, 'done') AS outcome, count(*) AS requests,
       CAST(sum(o.calls) AS BIGINT) AS calls,
       CAST(sum(coalesce(pr.failed, 0)) AS BIGINT) AS failed_calls,
       CAST(sum(coalesce(pr.retried, 0)) AS BIGINT) AS retried_calls,
       CAST(sum(o.latency_ms) AS BIGINT) AS latency_ms,
       avg(o.latency_ms) AS mean_latency_ms
FROM outcomes o LEFT JOIN pr USING (request_id)
GROUP BY o.app, coalesce(o.stopped_at, 'done')
"""

RESOLVE_TABLE_REPLIES_SQL = "WITH " + FINALS_CTE + r"""
SELECT request_id,
       CASE WHEN reply IS NULL THEN 'failed'
            WHEN lower(regexp_replace(reply, '^\s+|\s+$', '', 'g'))
                 IN ('petal_measures', 'vine_measures', 'country_panel', 'sensor_readings') THEN 'ok'
            ELSE 'unknown' END AS status,
       CASE WHEN lower(regexp_replace(reply, '^\s+|\s+$', '', 'g'))
                 IN ('petal_measures', 'vine_measures', 'country_panel', 'sensor_readings')
            THEN lower(regexp_replace(reply, '^\s+|\s+$', '', 'g')) END AS table_name,
       calls AS attempts
FROM log_final WHERE stage = 'table'
"""

ROUTE_REQUESTS_SQL = """
WITH cat(table_name, idx) AS (
  VALUES ('petal_measures', 0), ('vine_measures', 1), ('country_panel', 2), ('sensor_readings', 3)
),
s AS (
  SELECT r.request_id, c.table_name, c.idx, count(k.keyword) AS score
  FROM chart_requests r CROSS JOIN cat c
  LEFT JOIN route_keywords k
    ON k.table_name = c.table_name AND contains(lower(coalesce(r.instruction, '')), k.keyword)
  GROUP BY r.request_id, c.table_name, c.idx
)
SELECT request_id, table_name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, idx) AS rn FROM s
) WHERE rn = 1
"""

RENDER_REQUEST_PROMPTS_SQL = """
SELECT request_id,
       'Request: ' || coalesce(instruction, '') || chr(10) || 'Columns: '
       || coalesce(array_to_string(list_filter(columns, lambda x: x IS NOT NULL), ', '), '') || chr(10)
       || 'Chart: ' || coalesce(graphtype, '') || chr(10) || 'Reply as {"graphtype": ...}' AS prompt
FROM chart_requests
"""

REQUEST_VALIDATION_SQL = """
WITH c AS (
  SELECT request_id, instruction,
         regexp_replace(regexp_replace(instruction, '^[ \\t\\r\\n　]+|[ \\t\\r\\n　]+$', '', 'g'),
                        '[ \\t\\r\\n　]+', ' ', 'g') AS clean
  FROM chart_requests
)
SELECT request_id, clean, CAST(length(clean) AS INTEGER) AS chars,
       CASE WHEN instruction IS NULL THEN 'null' WHEN length(clean) = 0 THEN 'empty'
            WHEN length(clean) > 2000 THEN 'too_long' END AS problem
FROM c
"""

# Chart-choice parsing: fence removal, strict JSON object with typed fields, then the status chain.
SPECS_CTE = FINALS_CTE + r""",
spec_text AS (
  SELECT f.request_id, f.reply, q.columns AS available,
         regexp_replace(f.reply, '^\s+|\s+$', '', 'g') AS t0
  FROM log_final f LEFT JOIN chart_requests q ON q.request_id = f.request_id
  WHERE f.stage = 'spec'
),
unfenced AS (
  SELECT *, regexp_replace(
           CASE WHEN regexp_matches(t0, '(?s)^```(?:json)?[ \t]*\r?\n?(.*?)\r?\n?[ \t]*```$')
                THEN regexp_extract(t0, '(?s)^```(?:json)?[ \t]*\r?\n?(.*?)\r?\n?[ \t]*```$', 1) ELSE t0 END,
           '^\s+|\s+$', '', 'g') AS body
  FROM spec_text
),
valid_json AS (
  SELECT request_id, reply, available, CAST(body AS JSON) AS j FROM unfenced WHERE coalesce(json_valid(body), false)
),
typed_valid AS (
  SELECT request_id, reply, available, j,
         json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.graphtype'), '') = 'VARCHAR'
         AND coalesce(json_type(j, '$.columns'), '') = 'ARRAY' AS shaped
  FROM valid_json
),
typed AS (
  SELECT request_id, reply, available, j AS body,
         shaped AND list_bool_and(list_transform(CAST(json_extract(j, '$.columns') AS JSON[]),
                                                 lambda x: json_type(x) IN ('VARCHAR', 'NULL'))) IS NOT FALSE AS parsed
  FROM typed_valid WHERE shaped
  UNION ALL
  SELECT request_id, reply, available, j, false FROM typed_valid WHERE NOT shaped
  UNION ALL
  SELECT request_id, reply, available, NULL, false FROM unfenced WHERE NOT coalesce(json_valid(body), false)
),
specs AS (
  SELECT request_id,
         CASE WHEN reply IS NULL THEN 'failed'
              WHEN NOT parsed THEN 'bad_json'
              WHEN json_extract_string(body, '$.graphtype') NOT IN (
                'LineChart', 'ColumnChart', 'BarChart', 'PieChart', 'ScatterChart', 'AreaChart',
                'SteppedAreaChart', 'BubbleChart', 'CandlestickChart', 'ComboChart', 'Histogram',
                'Line', 'OrgChart', 'Sankey', 'Table', 'TreeMap', 'Gauge', 'GeoChart', 'Timeline',
                'WordTree', 'AnnotationChart', 'Calendar', 'Candlestick', 'Gantt', 'Intervals', 'MotionChart')
                THEN 'unknown_type'
              WHEN json_extract_string(body, '$.graphtype') NOT IN (
                'ScatterChart', 'BarChart', 'PieChart', 'LineChart', 'ColumnChart', 'AreaChart',
                'SteppedAreaChart', 'ComboChart', 'BubbleChart', 'Histogram', 'CandlestickChart')
                THEN 'unsupported_type'
              WHEN available IS NOT NULL AND len(list_filter(
                     CAST(json_extract(body, '$.columns') AS VARCHAR[]), lambda c: NOT list_contains(available, c))) > 0
                THEN 'unknown_column'
              ELSE 'ok' END AS status,
         CASE WHEN parsed THEN json_extract_string(body, '$.graphtype') END AS graphtype,
         CASE WHEN parsed THEN CAST(json_extract(body, '$.columns') AS VARCHAR[]) END AS columns
  FROM typed
)
"""

PARSE_CHART_SPECS_SQL = "WITH " + SPECS_CTE + "SELECT request_id, status, graphtype, columns FROM specs"

CHART_CHANNEL_SELECT_SQL = "WITH " + SPECS_CTE + """
SELECT request_id, CAST(u.pos - 1 AS INTEGER) AS position, u.column_name, graphtype,
       CASE WHEN graphtype IN ('ScatterChart', 'BubbleChart') THEN
              CASE WHEN u.pos = 1 THEN 'x' WHEN u.pos = 2 THEN 'y' ELSE 'extra' END
            WHEN u.pos = 1 THEN 'label' ELSE 'value' END AS channel
FROM specs, LATERAL (SELECT unnest(columns) AS column_name, generate_subscripts(columns, 1) AS pos) u
WHERE status = 'ok'
"""

SESSION_ACTIVITY_SQL = "WITH " + SPECS_CTE + """
SELECT q.session_id, count(*) AS requests,
       count(*) FILTER (WHERE q.app = 'table_flow') AS table_flow,
       count(*) FILTER (WHERE q.app = 'dataset_flow') AS dataset_flow,
       min(q.submitted_at) AS first_at, max(q.submitted_at) AS last_at,
       CAST(floor(epoch_us(max(q.submitted_at) - min(q.submitted_at)) / 1000000) AS BIGINT) AS span_seconds,
       count(*) FILTER (WHERE q.instruction IS NULL OR
             regexp_replace(q.instruction, '^[ \\t\\r\\n　]+|[ \\t\\r\\n　]+$', '', 'g') = '')
         AS empty_instructions,
       count(s.request_id) FILTER (WHERE s.status = 'ok') AS charted
FROM chart_requests q LEFT JOIN specs s ON s.request_id = q.request_id
GROUP BY q.session_id
"""

CHART_TYPE_USAGE_SQL = "WITH " + SPECS_CTE + """,
entries AS (
  SELECT app, graphtype, 1 AS r, 0 AS c, 0 AS u FROM chart_requests WHERE graphtype IS NOT NULL
  UNION ALL
  SELECT q.app, s.graphtype, 0, 1, CASE WHEN s.status = 'ok' THEN 1 ELSE 0 END
  FROM specs s JOIN chart_requests q ON q.request_id = s.request_id WHERE s.graphtype IS NOT NULL
)
SELECT app, graphtype, CAST(sum(r) AS BIGINT) AS requested, CAST(sum(c) AS BIGINT) AS chosen,
       CAST(sum(u) AS BIGINT) AS usable
FROM entries GROUP BY app, graphtype
"""
