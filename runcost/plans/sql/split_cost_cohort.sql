SELECT line_no, is_cycle, CASE WHEN test_case IN (4, 7, 9) THEN 'net' ELSE 'complete' END AS panel FROM dynamic_costs
