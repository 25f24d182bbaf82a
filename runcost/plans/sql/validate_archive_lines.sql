SELECT build, seq, line FROM validated
