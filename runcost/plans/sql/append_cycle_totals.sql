SELECT line_no, is_cycle, build, defect_category, test_case, test_cases, test_approach, test_tool, runtime_s,
       cost_usd, revision
FROM appended
