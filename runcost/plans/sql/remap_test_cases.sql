SELECT build, seq, new_line AS line FROM renumbered
