SELECT build, result, revision, build_start, build_duration FROM dimension
