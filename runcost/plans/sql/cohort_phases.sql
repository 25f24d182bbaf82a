SELECT line_no, build, test_case, test_approach, test_tool, runtime_s, phase FROM phases
