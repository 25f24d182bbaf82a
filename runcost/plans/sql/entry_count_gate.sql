SELECT build, entries FROM measurement_files WHERE entries = 18
