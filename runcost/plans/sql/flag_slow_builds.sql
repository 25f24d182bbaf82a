new_rows AS (
  SELECT build, TRY_CAST(f[4] AS INTEGER) AS test_approach, CASE WHEN f[5] NOT IN ('NA', '') THEN f[5] END AS test_tool,
         CASE WHEN NOT isnan(TRY_CAST(f[6] AS DOUBLE)) THEN TRY_CAST(f[6] AS DOUBLE) END AS runtime_s
  FROM (SELECT build, string_split(line, ',') AS f FROM collected WHERE schema_version = 3)
),
new_totals AS (
  SELECT build, test_approach, test_tool, sum(runtime_s) AS runtime_s FROM new_rows
  WHERE runtime_s IS NOT NULL AND test_approach IS NOT NULL AND test_tool IS NOT NULL GROUP BY ALL
),
old_totals AS (
  SELECT build, test_approach, test_tool, sum(runtime_s) AS runtime_s FROM log
  WHERE runtime_s IS NOT NULL AND test_approach IS NOT NULL AND test_tool IS NOT NULL GROUP BY ALL
),
usual AS (
  SELECT test_approach, test_tool, count(*) AS n, quantile_cont(runtime_s, 0.5) AS median_s,
         2.5 * quantile_cont(runtime_s, 0.25) - 1.5 * quantile_cont(runtime_s, 0.75) AS low_s,
         2.5 * quantile_cont(runtime_s, 0.75) - 1.5 * quantile_cont(runtime_s, 0.25) AS high_s
  FROM old_totals GROUP BY test_approach, test_tool
)
SELECT t.build, t.test_approach, t.test_tool, t.runtime_s, coalesce(u.n, 0) AS history_builds, u.median_s, u.low_s, u.high_s,
       CASE WHEN u.n IS NULL THEN 'unknown' WHEN t.runtime_s > u.high_s THEN 'slow' WHEN t.runtime_s < u.low_s THEN 'fast' ELSE 'usual' END AS verdict
FROM new_totals t LEFT JOIN usual u ON u.test_approach = t.test_approach AND u.test_tool = t.test_tool
