SELECT panel, label,
       CAST(row_number() OVER (PARTITION BY panel, label ORDER BY build, line_no NULLS FIRST, stage_approach NULLS FIRST, stage_tool NULLS FIRST) AS INTEGER) AS ord,
       build, runtime_s
FROM runtime_panels
