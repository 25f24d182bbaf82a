shares AS (
  SELECT s.build, s.cycle_no, len(s.test_cases) AS k, s.runtime_s AS whole_s,
         (SELECT CASE WHEN count(t.runtime_s) = 2 THEN sum(t.runtime_s) END FROM tagged t
          WHERE t.build = s.build AND t.cycle_no = s.cycle_no AND t.cycle_role <> 'inner') AS phases_s
  FROM cycle_summaries s
),
runs AS (
  SELECT build, defect_category, test_approach, runtime_s, CAST(NULL AS DOUBLE) AS billed_s, 1 AS k FROM static_cases
  UNION ALL
  SELECT t.build, t.defect_category, t.test_approach,
         CASE WHEN t.closed THEN t.runtime_s + s.phases_s / s.k ELSE t.runtime_s END,
         CASE WHEN t.closed THEN s.whole_s ELSE t.runtime_s END,
         CASE WHEN t.closed THEN s.k ELSE 1 END
  FROM tagged t LEFT JOIN shares s ON t.closed AND s.build = t.build AND s.cycle_no = t.cycle_no
  WHERE t.complete AND t.test_case <> -1 AND t.test_approach IN (5, 6)
    AND coalesce(t.test_tool NOT IN ('terraform apply', 'terraform destroy'), true)
),
costs AS (
  SELECT *, CASE WHEN billed_s IS NOT NULL THEN
           (SELECT ((sum(CAST(round(r.hourly_usd * 1000000) AS HUGEINT)
                        * greatest(r.min_billed_s, CAST(ceil(floor(runs.billed_s) / r.increment_s) AS BIGINT) * r.increment_s))
                     + 18000 * runs.k) // (36000 * runs.k)) / 100000.0
            FROM rate_card r) END AS cost_usd
  FROM runs
)
SELECT defect_category, test_approach, count(*) AS runs, count(DISTINCT build) AS builds, avg(runtime_s) AS avg_runtime_s,
       avg(CAST(cost_usd AS DOUBLE)) AS avg_cost_usd
FROM costs GROUP BY defect_category, test_approach
