SELECT build FROM dimension WHERE result = 'SUCCESS' AND build IN (SELECT build FROM measurement_files)
