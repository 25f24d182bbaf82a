SELECT build, test_approach, test_tool, test_tool || ' (TA' || CAST(test_approach AS VARCHAR) || ')' AS label,
       sum(runtime_s) AS runtime_s
FROM log
WHERE runtime_s IS NOT NULL AND test_approach IS NOT NULL AND test_tool IS NOT NULL
GROUP BY build, test_approach, test_tool
