"""Build folders as landed on the build server: measurement files and build records.

Files are rows of ``(path, body, landed_at)``. A build's number is the name of its folder in
``.../builds/<build>/``. The measurement file is ``builds/<build>/archive/measurements.csv``: a
header line, then one comma-separated line per run. The build record is
``builds/<build>/build.xml``; its values are taken from the first match of each tag anywhere in
the text, so nesting is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcost.functions.buildmeta import duration_text, start_stamp

# Path patterns of the files that matter; group 1 is the build folder's number.
FOLDER_PATTERN = r"(?:^|/)builds/([0-9]+)/"
MEASUREMENT_FILE_PATTERN = r"(?:^|/)builds/([0-9]+)/archive/measurements\.csv$"
ARCHIVE_CSV_PATTERN = r"(?:^|/)builds/([0-9]+)/archive/([^/]+\.csv)$"
RECORD_FILE_PATTERN = r"(?:^|/)builds/([0-9]+)/build\.xml$"

# First-match patterns of the build record's tags; group 1 is the value.
RESULT_TAG = r"<result>([A-Z]*)</result>"
SHA1_TAG = r"<sha1>([a-z0-9]*)</sha1>"
START_TAG = r"<startTime>([0-9]*)</startTime>"
DURATION_TAG = r"<duration>([0-9]*)</duration>"


def folder_build(path: Column, pattern: str = FOLDER_PATTERN) -> Column:
    """The build number of the folder a path lies in, or null."""
    digits = F.regexp_extract(path, pattern, 1)
    return F.when(digits != "", digits).try_cast("long")


def _tag(body: Column, pattern: str) -> Column:
    value = F.regexp_extract(body, pattern, 1)
    return F.when(value != "", value)


def measurement_files(archive_files: DataFrame) -> DataFrame:
    """One row per measurement file: ``build``, ``header`` (first line without CR, trimmed),
    ``entries`` (data lines, a final empty piece after the last line end not counted) and
    ``body``."""
    files = archive_files.filter(F.col("path").rlike(MEASUREMENT_FILE_PATTERN))
    pieces = F.split(F.col("body"), "\n", -1)
    trailing = F.when((F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0)
    first = F.regexp_replace(F.element_at(pieces, 1), "\r", "")
    return files.select(
        folder_build(F.col("path"), MEASUREMENT_FILE_PATTERN).alias("build"),
        F.regexp_replace(first, r"^\s+|\s+$", "").alias("header"),
        (F.size(pieces) - 1 - trailing).cast("int").alias("entries"),
        "body",
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Explode measurement files (from :func:`measurement_files`) into ordered data lines.

    ``seq`` is a line's 1-based position among the file's data lines; every CR is removed and
    nothing else changes, so repeated, foreign and malformed lines all stay.
    """
    pieces = F.split(F.col("body"), "\n", -1)
    data = F.slice(pieces, 2, F.col("entries"))
    extra = [c for c in files.columns if c not in ("body",)]
    exploded = files.select(*extra, F.posexplode(data).alias("_pos", "_piece"))
    return exploded.select(
        *[c for c in extra if c != "entries"],
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.regexp_replace(F.col("_piece"), "\r", "").alias("line"),
    )


def scan_build_archives(archive_files: DataFrame) -> DataFrame:
    """Every data line of every measurement file: ``build, seq, header, line``."""
    return file_lines(measurement_files(archive_files)).select("build", "seq", "header", "line")


def scan_build_records(build_records: DataFrame) -> DataFrame:
    """The raw tag values of every build record: ``build, result, sha1, start_ms, duration_ms``.

    Empty or missing values are null; text is taken as written.
    """
    records = build_records.filter(F.col("path").rlike(RECORD_FILE_PATTERN))
    body = F.col("body")
    return records.select(
        folder_build(F.col("path"), RECORD_FILE_PATTERN).alias("build"),
        _tag(body, RESULT_TAG).alias("result"),
        _tag(body, SHA1_TAG).alias("sha1"),
        _tag(body, START_TAG).try_cast("long").alias("start_ms"),
        _tag(body, DURATION_TAG).try_cast("long").alias("duration_ms"),
    )


def build_dimension(build_records: DataFrame) -> DataFrame:
    """Each build's result and its three report columns: short revision, start stamp (UTC
    ``yyyyMMddHHmmss``) and duration text (``hh:mm:ss``)."""
    raw = scan_build_records(build_records)
    return raw.select(
        "build",
        "result",
        F.substring("sha1", 1, 7).alias("revision"),
        start_stamp(F.col("start_ms")).alias("build_start"),
        duration_text(F.col("duration_ms")).alias("build_duration"),
    )


def archive_csv_names(archive_files: DataFrame) -> DataFrame:
    """``build, name`` of every CSV file directly in a build's archive folder."""
    matched = archive_files.filter(F.col("path").rlike(ARCHIVE_CSV_PATTERN))
    return matched.select(
        folder_build(F.col("path"), ARCHIVE_CSV_PATTERN).alias("build"),
        F.regexp_extract("path", ARCHIVE_CSV_PATTERN, 2).alias("name"),
    )


def build_folders(archive_files: DataFrame, build_records: DataFrame) -> DataFrame:
    """Distinct build numbers of every folder holding any file."""
    paths = archive_files.select("path").unionByName(build_records.select("path"))
    return paths.select(folder_build(F.col("path")).alias("build")).filter(F.col("build").isNotNull()).distinct()
