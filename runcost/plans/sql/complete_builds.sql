SELECT line_no, build FROM scanned WHERE complete
