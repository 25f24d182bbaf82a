SELECT test_approach, test_tool, label, avg(runtime_s) AS avg_runtime_s
FROM stage_totals GROUP BY test_approach, test_tool, label
