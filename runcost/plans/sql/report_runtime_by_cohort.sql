SELECT CASE cohort WHEN 1 THEN 'static' WHEN 2 THEN 'net' ELSE 'standalone' END AS panel, label, avg(runtime_s) AS avg_runtime_s
FROM case_labeled GROUP BY cohort, label
UNION ALL
SELECT 'phases', phase, avg(runtime_s) FROM phases GROUP BY phase
