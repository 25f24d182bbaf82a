"""Deciding which landed builds to merge, and with which metadata and schema generation.

Every decision is made per build on small per-build tables (one row per folder, record or
measurement file); the data lines are only exploded for the builds that are merged, after their
per-build values are attached, so the lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcost import schema as S

OUTCOMES = ("already merged", "not successful", "file missing", "wrong entry count", "merged")


def _check_int(name: str, value) -> int:
    """``value`` as an integer; text must be decimal digits, optionally signed."""
    if isinstance(value, bool) or isinstance(value, float):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if not text.lstrip("+-").isdigit():
        raise ValueError(f"{name} must be an integer, got {value!r}")
    return int(text)


def select_builds(folders: DataFrame, lo=None, hi=None) -> DataFrame:
    """Build folders to collect: all of them, or those with ``lo <= build <= hi``.

    With bounds, both must be integers with ``lo <= hi``, both must be existing folders and the
    range must hold a build; otherwise :class:`ValueError` is raised. The check is one aggregate.
    """
    if lo is None and hi is None:
        return folders.select("build")
    if lo is None or hi is None:
        raise ValueError("give both bounds or neither")
    lo_n, hi_n = _check_int("lo", lo), _check_int("hi", hi)
    if lo_n > hi_n:
        raise ValueError(f"lower bound {lo_n} is above upper bound {hi_n}")
    in_range = F.col("build").between(lo_n, hi_n)
    check = folders.agg(
        F.max(F.when(F.col("build") == lo_n, 1).otherwise(0)).alias("has_lo"),
        F.max(F.when(F.col("build") == hi_n, 1).otherwise(0)).alias("has_hi"),
    ).first()
    if not check or not check.has_lo:
        raise ValueError(f"build {lo_n} has no folder")
    if not check.has_hi:
        raise ValueError(f"build {hi_n} has no folder")
    return folders.filter(in_range).select("build")


def unmerged_builds(folders: DataFrame, merged_builds: DataFrame) -> DataFrame:
    """Folders with no row at all in the merged log (metadata-only rows count as present)."""
    return folders.join(merged_builds.select("build").distinct(), "build", "left_anti")


def successful_builds(dimension: DataFrame, files: DataFrame) -> DataFrame:
    """Builds whose record reads exactly ``SUCCESS`` and whose archive holds the measurement file."""
    ok = dimension.filter(F.col("result") == "SUCCESS").select("build")
    return ok.join(files.select("build"), "build", "left_semi")


def entry_count_gate(files: DataFrame, n: int) -> DataFrame:
    """Builds whose measurement file has exactly ``n`` data lines, counted before cleaning."""
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError("the entry count must be a positive integer")
    return files.filter(F.col("entries") == n).select("build", "entries")


def attach_build_metadata(files: DataFrame, dimension: DataFrame) -> DataFrame:
    """Measurement files of builds with a record, with revision, start stamp and duration text.

    Files are joined before their lines are exploded, one row per build on both sides.
    """
    return files.join(dimension.select("build", "revision", "build_start", "build_duration"), "build")


def normalized_header(header: Column) -> Column:
    """A measurement-file header as a merged-log header: ``$`` becomes ``USD`` and the three
    metadata columns are appended (the header is already trimmed and free of CR)."""
    return F.concat(F.regexp_replace(header, r"\$", "USD"), F.lit(S.METADATA_HEADER_SUFFIX))


def schema_versions(headers: DataFrame, registry: DataFrame) -> DataFrame:
    """Generation number of each distinct merged header among ``headers`` (``build, header``).

    A header found exactly in ``registry`` keeps its version; new headers are numbered from the
    registry's maximum plus one, in order of their smallest build. The distinct headers are few,
    so the numbering runs on that small table.
    """
    distinct = headers.groupBy(normalized_header(F.col("header")).alias("header")).agg(
        F.min("build").alias("first_build")
    )
    known = registry.select(F.col("header").alias("_known"), F.col("version").alias("_version"))
    top = registry.agg(F.coalesce(F.max("version"), F.lit(0)).alias("_top"))
    matched = distinct.join(known, distinct["header"] == known["_known"], "left")
    new_rank = F.row_number().over(Window.partitionBy(F.col("_version").isNull()).orderBy("first_build", "header"))
    ranked = matched.withColumn("_rank", new_rank)
    top_value = top.first()._top
    return ranked.select(
        "header",
        F.coalesce(F.col("_version"), F.lit(top_value) + F.col("_rank")).cast("int").alias("version"),
        "first_build",
        F.col("_version").isNull().alias("is_new"),
    )


def ingest_audit(
    folders: DataFrame,
    dimension: DataFrame,
    files: DataFrame,
    csv_names: DataFrame,
    merged_builds: DataFrame,
    entries: int | None = None,
) -> DataFrame:
    """One outcome per build folder, the first that applies of: already merged, not
    successful, file missing, wrong entry count, merged.

    Columns: ``build, outcome, result, entries, kept, other_csv``, then ``header``, ``revision``,
    ``build_start`` and ``build_duration`` of the build's files; ``kept`` is null unless merged.
    """
    merged = merged_builds.select("build").distinct().withColumn("_merged", F.lit(True))
    results = dimension.select("build", "result", "revision", "build_start", "build_duration")
    counts = files.select("build", "entries", "kept", "header", F.lit(True).alias("_has_file"))
    others = csv_names.filter(F.col("name") != "measurements.csv").groupBy("build").agg(
        F.sort_array(F.collect_list("name")).alias("other_csv")
    )
    base = (
        folders.select("build")
        .join(merged, "build", "left")
        .join(results, "build", "left")
        .join(counts, "build", "left")
        .join(others, "build", "left")
    )
    outcome = (
        F.when(F.coalesce(F.col("_merged"), F.lit(False)), F.lit(OUTCOMES[0]))
        .when(~F.coalesce(F.col("result") == "SUCCESS", F.lit(False)), F.lit(OUTCOMES[1]))
        .when(F.col("_has_file").isNull(), F.lit(OUTCOMES[2]))
    )
    if entries is not None:
        outcome = outcome.when(F.col("entries") != F.lit(entries), F.lit(OUTCOMES[3]))
    outcome = outcome.otherwise(F.lit(OUTCOMES[4]))
    return base.select(
        "build",
        outcome.alias("outcome"),
        "result",
        F.col("entries").cast("int").alias("entries"),
        F.when(outcome == OUTCOMES[4], F.col("kept")).cast("int").alias("kept"),
        F.coalesce(F.col("other_csv"), F.array().cast("array<string>")).alias("other_csv"),
        "header",
        "revision",
        "build_start",
        "build_duration",
    )
