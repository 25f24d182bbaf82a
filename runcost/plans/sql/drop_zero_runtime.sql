SELECT build, seq, line FROM renumbered WHERE NOT zero
