SELECT build, seq, line, CASE WHEN NOT own THEN 'foreign' ELSE 'zero_runtime' END AS reason
FROM renumbered WHERE NOT own OR zero
