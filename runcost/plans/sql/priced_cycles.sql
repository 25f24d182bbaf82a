SELECT build, apply_line_no, destroy_line_no, test_cases, test_case, defect_category, runtime_s,
       CAST(cost_usd AS DOUBLE) AS cost_usd, revision
FROM cycles
