"""Reference SQL (DuckDB dialect) for the feature-sample jobs.

DuckDB lists are 1-based; an index past the end gives NULL, as ``get`` does in
Spark. Latest labels are picked with ``row_number`` here and ``max_by`` there.
"""

LABELS_CTE = """
ranked AS (
  SELECT sample_id, target,
         row_number() OVER (PARTITION BY sample_id ORDER BY labeled_at DESC, target DESC NULLS LAST) AS rn
  FROM sample_classes
),
latest AS (SELECT sample_id, target FROM ranked WHERE rn = 1),
label_stats AS (
  SELECT sample_id, count(*) AS label_rows, count(DISTINCT target) >= 2 AS relabelled
  FROM sample_classes GROUP BY sample_id
)
"""

SAMPLE_LATEST_LABELS_SQL = "WITH " + LABELS_CTE + """
SELECT s.sample_id, s.dataset, l.target, coalesce(a.relabelled, false) AS relabelled,
       CAST(coalesce(a.label_rows, 0) AS BIGINT) AS label_rows
FROM feature_samples s LEFT JOIN latest l ON l.sample_id = s.sample_id
LEFT JOIN label_stats a ON a.sample_id = s.sample_id
"""

FEATURE_VECTOR_QUALITY_SQL = """
WITH c AS (
  SELECT s.sample_id, s.dataset, s.source_file, CAST(len(f.feature_names) AS INTEGER) AS expected,
         CAST(len(s.features) AS INTEGER) AS width, s.features
  FROM feature_samples s LEFT JOIN feature_sets f ON f.dataset = s.dataset
)
SELECT sample_id, dataset, source_file, expected, width,
       CASE WHEN features IS NULL THEN 'null_vector' WHEN width < expected THEN 'short'
            WHEN width > expected THEN 'long'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element' END AS problem
FROM c
WHERE features IS NULL OR width <> expected OR list_bool_or(list_transform(features, lambda x: x IS NULL))
"""

LONG_CTE = LABELS_CTE + """,
long AS (
  SELECT s.sample_id, s.dataset, l.target, n.feature, n.pos,
         CASE WHEN isnan(s.features[n.pos]) THEN NULL ELSE s.features[n.pos] END AS value
  FROM feature_samples s
  JOIN (SELECT dataset, unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS pos
        FROM feature_sets) n ON n.dataset = s.dataset
  LEFT JOIN latest l ON l.sample_id = s.sample_id
)
"""

CLASS_FEATURE_SUMMARY_SQL = "WITH " + LONG_CTE + """
SELECT dataset, target, feature, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS low, max(value) AS high
FROM long GROUP BY dataset, target, feature
"""

FEATURE_CORRELATIONS_SQL = """
WITH n AS (
  SELECT dataset, unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS pos FROM feature_sets
),
pairs AS (
  SELECT a.dataset, a.feature AS feature_a, b.feature AS feature_b, a.pos AS i, b.pos AS j
  FROM n a JOIN n b ON a.dataset = b.dataset AND a.pos < b.pos
),
v AS (
  SELECT p.dataset, p.feature_a, p.feature_b,
         CASE WHEN isnan(s.features[p.i]) THEN NULL ELSE s.features[p.i] END AS x,
         CASE WHEN isnan(s.features[p.j]) THEN NULL ELSE s.features[p.j] END AS y
  FROM pairs p JOIN feature_samples s ON s.dataset = p.dataset
),
both_present AS (SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT p.dataset, p.feature_a, p.feature_b, count(b.x) AS n,
       CASE WHEN count(b.x) >= 2 AND var_pop(b.x) > 0 AND var_pop(b.y) > 0 THEN corr(b.x, b.y) END AS corr
FROM pairs p LEFT JOIN both_present b
  ON b.dataset = p.dataset AND b.feature_a = p.feature_a AND b.feature_b = p.feature_b
GROUP BY p.dataset, p.feature_a, p.feature_b
"""

FEATURE_CLASS_SCATTER_SQL = "WITH " + LABELS_CTE + """,
p AS (
  SELECT s.sample_id, s.features[list_position(f.feature_names, 'petal span (mm)')] AS x,
         s.features[list_position(f.feature_names, 'petal depth (mm)')] AS y
  FROM feature_samples s JOIN feature_sets f ON f.dataset = s.dataset
  WHERE s.dataset = 'petal_set'
)
SELECT p.sample_id, CASE WHEN l.target IS NULL THEN 'unlabelled' ELSE 'class ' || CAST(l.target AS VARCHAR) END AS series,
       x, y
FROM p LEFT JOIN latest l ON l.sample_id = p.sample_id
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
"""

LABEL_NOISE_REVIEW_SQL = "WITH " + LABELS_CTE + """,
lab AS (
  SELECT s.sample_id, s.source_file, l.target FROM feature_samples s
  JOIN latest l ON l.sample_id = s.sample_id WHERE l.target IS NOT NULL
),
counts AS (SELECT source_file, target, count(*) AS c FROM lab GROUP BY 1, 2),
maj AS (
  SELECT source_file, target AS majority_target, c AS top,
         sum(c) OVER (PARTITION BY source_file) AS file_samples,
         row_number() OVER (PARTITION BY source_file ORDER BY c DESC, target ASC) AS rn
  FROM counts
)
SELECT lab.sample_id, lab.source_file, lab.target, maj.majority_target, CAST(maj.file_samples AS BIGINT) AS file_samples,
       maj.top / maj.file_samples AS majority_share
FROM lab JOIN maj ON maj.source_file = lab.source_file AND maj.rn = 1
WHERE lab.target <> maj.majority_target
"""

PETAL_MEASURES_SQL = "WITH " + LABELS_CTE + """
SELECT s.sample_id, s.features[1] AS petal_span_mm, s.features[2] AS petal_depth_mm,
       s.features[3] AS sepal_span_mm, s.features[4] AS sepal_depth_mm, l.target
FROM feature_samples s LEFT JOIN latest l ON l.sample_id = s.sample_id
WHERE s.dataset = 'petal_set'
"""

VINE_MEASURES_SQL = """
SELECT sample_id, features[1] AS acidity, features[2] AS sugar_g_l, features[3] AS ash,
       features[4] AS alkalinity_of_ash, features[5] AS colour_depth, features[6] AS hue,
       features[7] AS phenols_total, features[8] AS tannin, features[9] AS proline_mg,
       features[10] AS magnesium, features[11] AS flavour_idx, features[12] AS od_ratio, features[13] AS alcohol
FROM feature_samples WHERE dataset = 'vine_set'
"""

SENSOR_READINGS_SQL = """
SELECT sample_id, features[1] AS temp_c, features[2] AS humidity, features[3] AS pressure_hpa,
       features[4] AS lux, features[5] AS co2_ppm, features[6] AS noise_db
FROM feature_samples WHERE dataset = 'sensor_set'
"""
