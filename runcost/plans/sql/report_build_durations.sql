shapes AS (
  SELECT build,
         CASE WHEN max(test_approach) IS NULL THEN 'no runs' WHEN max(test_approach) <= 3 THEN 'lint-only'
              WHEN max(test_approach) = 4 THEN 'static' ELSE 'full' END AS label,
         CAST(min(TRY_CAST(split_part(build_duration, ':', 1) AS BIGINT) * 3600
                  + TRY_CAST(split_part(build_duration, ':', 2) AS BIGINT) * 60
                  + TRY_CAST(split_part(build_duration, ':', 3) AS BIGINT)) AS DOUBLE) AS duration_s
  FROM log GROUP BY build
)
SELECT label,
       CAST(CASE label WHEN 'no runs' THEN 1 WHEN 'lint-only' THEN 2 WHEN 'static' THEN 3 ELSE 4 END AS INTEGER) AS ord,
       count(*) AS builds, avg(duration_s) AS mean, quantile_cont(duration_s, 0.5) AS median,
       quantile_cont(duration_s, 0.25) AS q1, quantile_cont(duration_s, 0.75) AS q3,
       quantile_cont(duration_s, 0.75) - quantile_cont(duration_s, 0.25) AS iqr,
       min(duration_s) AS min, max(duration_s) AS max, stddev_samp(duration_s) AS std
FROM shapes GROUP BY label
