SELECT header, version, first_build, is_new FROM versions
