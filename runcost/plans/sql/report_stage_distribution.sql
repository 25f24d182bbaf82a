firsts AS (
  SELECT label, part, build AS first_build, test_approach, test_tool FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY part, build, test_approach NULLS FIRST, test_tool NULLS FIRST) AS rn
    FROM stage_totals
  ) WHERE rn = 1
)
SELECT v.label,
       CAST(row_number() OVER (ORDER BY f.part, f.first_build, f.test_approach NULLS FIRST, f.test_tool NULLS FIRST) AS INTEGER) AS ord,
       v.mean, v.median, v.q1, v.q3, v.q3 - v.q1 AS iqr, v.min, v.max, v.std
FROM (
  SELECT label, avg(runtime_s) AS mean, quantile_cont(runtime_s, 0.5) AS median, quantile_cont(runtime_s, 0.25) AS q1,
         quantile_cont(runtime_s, 0.75) AS q3, min(runtime_s) AS min, max(runtime_s) AS max, stddev_samp(runtime_s) AS std
  FROM stage_totals GROUP BY label
) v JOIN firsts f ON v.label IS NOT DISTINCT FROM f.label
