archived AS (
  SELECT v.build,
         CAST(CASE WHEN TRY_CAST(f[2] AS INTEGER) <> -1 THEN TRY_CAST(f[2] AS INTEGER) END AS INTEGER) AS defect_category,
         CASE WHEN TRY_CAST(f[3] AS BIGINT) <> -1 THEN TRY_CAST(f[3] AS BIGINT) END AS test_case,
         TRY_CAST(f[4] AS INTEGER) AS test_approach,
         CASE WHEN f[5] NOT IN ('NA', '') THEN f[5] END AS test_tool,
         CASE WHEN NOT isnan(TRY_CAST(f[6] AS DOUBLE)) THEN TRY_CAST(f[6] AS DOUBLE) END AS runtime_s,
         CASE WHEN NOT isnan(TRY_CAST(f[7] AS DOUBLE)) THEN TRY_CAST(f[7] AS DOUBLE) END AS cost_usd
  FROM (SELECT build, string_split(line, ',') AS f FROM validated) v
),
logged AS (
  SELECT build, nullif(defect_category, -1) AS defect_category, nullif(test_case, -1) AS test_case, test_approach, test_tool,
         runtime_s, CASE WHEN NOT isnan(cost_usd) THEN cost_usd END AS cost_usd
  FROM log
),
sides AS (
  SELECT *, 1 AS l, 0 AS a FROM logged
  WHERE NOT (defect_category IS NULL AND test_case IS NULL AND test_approach IS NULL AND test_tool IS NULL AND runtime_s IS NULL AND cost_usd IS NULL)
  UNION ALL
  SELECT *, 0, 1 FROM archived
),
counted AS (
  SELECT build, sum(l) AS l, sum(a) AS a FROM sides
  GROUP BY build, defect_category, test_case, test_approach, test_tool, runtime_s, cost_usd
),
metadata AS (
  SELECT l.build, bool_and(l.revision IS NOT DISTINCT FROM d.revision AND l.build_start IS NOT DISTINCT FROM d.build_start
                           AND l.build_duration IS NOT DISTINCT FROM d.build_duration) AS ok
  FROM log l JOIN dimension d ON d.build = l.build GROUP BY l.build
)
SELECT f.build,
       CAST(coalesce((SELECT sum(least(l, a)) FROM counted c WHERE c.build = f.build), 0) AS INTEGER) AS matched,
       CAST(coalesce((SELECT sum(l - least(l, a)) FROM counted c WHERE c.build = f.build), 0) AS INTEGER) AS only_log,
       CAST(coalesce((SELECT sum(a - least(l, a)) FROM counted c WHERE c.build = f.build), 0) AS INTEGER) AS only_archive,
       (SELECT ok FROM metadata m WHERE m.build = f.build) AS metadata_ok
FROM measurement_files f
WHERE EXISTS (SELECT 1 FROM log WHERE log.build = f.build)
  AND replace(f.header, '$', 'USD') || ',revision,build_start,build_duration(hh:mm:ss)' = (SELECT header FROM schema_registry WHERE version = 3)
