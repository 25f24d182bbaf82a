SELECT build, result, sha1, start_ms, duration_ms FROM raw_records
