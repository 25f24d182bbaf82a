SELECT line_no, is_cycle, build, test_case, test_approach, test_cases, cost_usd FROM dynamic_costs
