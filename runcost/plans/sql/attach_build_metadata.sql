SELECT v.build, v.seq, v.line, d.revision, d.build_start, d.build_duration
FROM validated v JOIN dimension d ON d.build = v.build
