SELECT label, test_approach, test_case, avg_runtime_s,
       CAST(row_number() OVER (ORDER BY grp, test_approach NULLS FIRST, test_case NULLS FIRST, label) AS INTEGER) AS ord
FROM (
  SELECT 0 AS grp, label, min(test_approach) AS test_approach, min(test_case) AS test_case, avg(runtime_s) AS avg_runtime_s
  FROM case_labeled GROUP BY label
  UNION ALL
  SELECT 1, phase, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), avg(runtime_s) FROM phases GROUP BY phase
)
