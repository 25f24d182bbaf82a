SELECT build, seq, line FROM line_fields WHERE own
