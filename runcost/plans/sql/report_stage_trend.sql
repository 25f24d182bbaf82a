stage_builds AS (
  SELECT build, test_approach, test_tool, sum(runtime_s) AS runtime_s, min(revision) AS revision
  FROM (
    SELECT build, test_approach, test_tool, runtime_s, revision FROM static_stages
    UNION ALL
    SELECT build, test_approach, test_tool, runtime_s, revision FROM dynamic_stages
  )
  GROUP BY build, test_approach, test_tool
),
stage_revisions AS (
  SELECT test_approach, test_tool, revision, min(build) AS first_build, count(*) AS builds,
         avg(runtime_s) AS avg_runtime_s
  FROM stage_builds GROUP BY test_approach, test_tool, revision
)
SELECT test_tool || ' (TA' || CAST(test_approach AS VARCHAR) || ')' AS label, test_approach, test_tool, revision,
       first_build, builds, avg_runtime_s,
       CAST(row_number() OVER w AS INTEGER) AS ord,
       avg_runtime_s - lag(avg_runtime_s) OVER w AS delta_s
FROM stage_revisions
WINDOW w AS (PARTITION BY test_approach, test_tool ORDER BY first_build)
