"""Checks of the merged log and of newly collected builds against what is known of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.operators.cleaning import validate_archive_lines
from runcost.operators.ingest import normalized_header
from runcost.operators.stats import exact_quartiles, value_counts
from runcost.plans.collect import typed_fields
from runcost.plans.reports import stage_runtime_per_build
from runcost.sources import archives as A

_MEASURED = ("defect_category", "test_case", "test_approach", "test_tool", "runtime_s", "cost_usd")
_METADATA = ("revision", "build_start", "build_duration")


def _known(name: str) -> Column:
    """A measured value; the numbers that stand for a missing one are null."""
    if name in ("defect_category", "test_case"):
        return F.nullif(F.col(name), F.lit(S.NO_ID)).alias(name)
    if name in ("runtime_s", "cost_usd"):
        return F.when(~F.isnan(name), F.col(name)).alias(name)
    return F.col(name)


def verify_log(log: DataFrame, archive_files: DataFrame, build_records: DataFrame, registry: DataFrame) -> DataFrame:
    """Each merged build beside the archived file it came from.

    Rows of both sides match one to one if their six measured values are equal, in any order. ``matched``
    counts the pairs, ``only_log`` and ``only_archive`` the rows left over, and ``metadata_ok`` tells whether
    all the build's log rows carry its record's revision, start and duration (null without a record).
    Covered are builds in the log whose archived file has the log's own layout.
    """
    header = registry.where(F.col("version") == S.LOG_VERSION).select(F.col("header").alias("_header"))
    files = A.measurement_files(archive_files)
    files = files.join(header, normalized_header(F.col("header")) == F.col("_header"), "left_semi")
    metadata = log.groupBy("build", *_METADATA).agg(F.lit(1).alias("_one"))
    builds = files.select("build").join(log.select("build").distinct(), "build", "left_semi")

    fields, _ = typed_fields("line", S.V3_FIELDS[1:7], skip=1)
    lines = validate_archive_lines(A.file_lines(files.select("build", "entries", "body")))
    archived = lines.select("build", *fields).select("build", *map(_known, _MEASURED), F.lit(0).alias("l"), F.lit(1).alias("a"))
    logged = log.select("build", *map(_known, _MEASURED), F.lit(1).alias("l"), F.lit(0).alias("a"))
    logged = logged.where(F.coalesce(*[F.col(c).cast("string") for c in _MEASURED]).isNotNull())
    # Equal rows are counted, never paired, so a row repeated many times costs one group.
    counts = logged.unionByName(archived).groupBy("build", *_MEASURED).agg(F.sum("l").alias("l"), F.sum("a").alias("a"))
    pairs = F.least("l", "a")
    matches = counts.groupBy("build").agg(
        F.sum(pairs).alias("matched"), F.sum(F.col("l") - pairs).alias("only_log"), F.sum(F.col("a") - pairs).alias("only_archive")
    )

    records = A.build_dimension(build_records).select("build", *[F.col(c).alias(f"_{c}") for c in _METADATA])
    agrees = F.lit(True)
    for c in _METADATA:
        agrees = agrees & F.col(c).eqNullSafe(F.col(f"_{c}"))
    metadata = metadata.join(records, "build").groupBy("build").agg(F.every(agrees).alias("metadata_ok"))
    found = builds.join(matches, "build", "left").join(metadata, "build", "left")
    return found.select("build", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("matched", "only_log", "only_archive")], "metadata_ok")


def flag_slow_builds(new_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Each stage of the new builds against the same stage's totals in the builds of ``history``.

    ``low_s`` and ``high_s`` lie one and a half interquartile ranges outside the quartiles. A stage beyond
    them is ``fast`` or ``slow``, else ``usual``, and ``unknown`` without history. New builds never count as
    history.
    """
    stage = ["test_approach", "test_tool"]
    usual = exact_quartiles(value_counts(stage_runtime_per_build(history), stage, "runtime_s"), stage)
    spread = F.col("q3") - F.col("q1")
    usual = usual.select(*stage, "n", "median", (F.col("q1") - 1.5 * spread).alias("low_s"), (F.col("q3") + 1.5 * spread).alias("high_s"))
    verdict = (
        F.when(F.col("n").isNull(), "unknown")
        .when(F.col("runtime_s") > F.col("high_s"), "slow")
        .when(F.col("runtime_s") < F.col("low_s"), "fast")
        .otherwise("usual")
    )
    return stage_runtime_per_build(new_rows).join(usual, stage, "left").select(
        "build",
        *stage,
        "runtime_s",
        F.coalesce("n", F.lit(0)).cast("long").alias("history_builds"),
        F.col("median").alias("median_s"),
        "low_s",
        "high_s",
        verdict.alias("verdict"),
    )
