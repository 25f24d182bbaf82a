SELECT build, apply_line_no, destroy_line_no,
       'TC' || CASE WHEN len(test_cases) > 0 THEN array_to_string(test_cases, ',') ELSE '-1' END AS label,
       runtime_s, CAST(cost_usd AS DOUBLE) AS cost_usd, stored_cost_usd,
       CAST(cost_usd AS DOUBLE) - stored_cost_usd AS cost_gap
FROM cycles WHERE complete
