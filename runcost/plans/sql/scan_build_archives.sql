SELECT build, seq, header, line FROM archive_lines
