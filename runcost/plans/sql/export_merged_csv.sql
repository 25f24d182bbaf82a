SELECT schema_version, build, seq,
       line || ',' || coalesce(revision, 'NA') || ',' || coalesce(CAST(build_start AS VARCHAR), 'NA') || ',' || coalesce(build_duration, 'NA') AS text
FROM collected
