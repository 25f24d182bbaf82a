prices AS (
  SELECT revision, min(build) AS first_build, count(DISTINCT build) AS builds, count(*) AS runs, 3600 * sum(cost_usd) / sum(runtime_s) AS hourly_usd
  FROM log
  WHERE test_approach IN (5, 6) AND runtime_s > 60 AND cost_usd IS NOT NULL AND NOT isnan(cost_usd) AND revision IS NOT NULL
  GROUP BY revision
)
SELECT revision, CAST(row_number() OVER (ORDER BY first_build, revision) AS INTEGER) AS ord, first_build, builds, runs, hourly_usd,
       hourly_usd / nullif(lag(hourly_usd) OVER (ORDER BY first_build, revision), 0) AS ratio
FROM prices
