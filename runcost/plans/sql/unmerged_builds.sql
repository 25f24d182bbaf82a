SELECT build FROM folders WHERE build NOT IN (SELECT build FROM measurement_log)
