SELECT line_no, build, seq, defect_category, test_case, test_approach, test_tool, runtime_s, cost_usd,
       revision, build_start, build_duration
FROM scanned
