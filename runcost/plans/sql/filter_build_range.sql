SELECT line_no, build FROM measurement_log WHERE build > 140
