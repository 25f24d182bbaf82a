SELECT line_no, is_cycle, build, test_case, test_approach, test_tool, runtime_s FROM dynamic_stages
