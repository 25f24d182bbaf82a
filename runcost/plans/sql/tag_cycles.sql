SELECT line_no, build, cycle_no, closed FROM tagged
