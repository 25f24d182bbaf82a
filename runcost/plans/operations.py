"""Reports on how builds ran: at the same time as others, on which infrastructure, and to what end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.functions.pricing import billing_modes, price_expr
from runcost.operators.cycles import collapse_cycles
from runcost.operators.ingest import normalized_header
from runcost.operators.cleaning import validate_archive_lines
from runcost.operators.positions import Running, ordered_scan, position_within
from runcost.plans.collect import typed_fields
from runcost.session import shared_dir
from runcost.sources import archives as A
from runcost.sources.log import scan_log

#: Seconds whose starts and ends one task orders.
SPAN_S = 7 * 86_400


def _start_seconds(stamp: Column) -> Column:
    """Unix time of a ``yyyyMMddHHmmss`` number in UTC; null if it is none."""
    text = stamp.cast("string")
    parts = F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:$6+00:00")
    return F.when(F.length(text) == 14, F.unix_seconds(parts.try_cast("timestamp")))


def _duration_seconds(text: Column) -> Column:
    """Seconds of an ``hh:mm:ss`` text with any number of hours; null if it is none."""
    part = lambda i: F.regexp_extract(text, r"^(\d+):([0-5]\d):([0-5]\d)$", i).try_cast("long")
    return part(1) * 3600 + part(2) * 60 + part(3)


def find_overlapping_builds(log: DataFrame) -> DataFrame:
    """How many other deploying builds ran during each one, and for how many of its seconds.

    Deploying builds have a run of a dynamic approach. One build's cleanup deletes what the others deployed,
    so measurements of overlapping builds are suspect. A build that starts in the second another ends does
    not overlap it. Builds without a valid start, or without a duration above zero, are left out.

    Starts and ends are ordered in time once, week by week. Running counts at a build's two ends then give its
    figures, so no pairs of builds are formed.
    """
    # A build's rows repeat its start and duration: each pair is parsed once.
    deploys = F.when(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES), 1)
    spans = log.groupBy("build", "build_start", "build_duration").agg(F.max(deploys).alias("deploys"))
    started = _start_seconds(F.col("build_start"))
    builds = spans.groupBy("build").agg(
        F.max("deploys").alias("deploys"),
        F.min(F.when(started.isNotNull(), F.col("build_start"))).alias("build_start"),
        F.min(started).alias("begins"),
        F.max(_duration_seconds(F.col("build_duration"))).alias("duration_s"),
    )
    builds = builds.where("deploys = 1 and begins is not null and duration_s > 0").withColumn("ends", F.col("begins") + F.col("duration_s")).drop("deploys")
    # One small row per build, stored because the counts below read it several times.
    shared_dir(log.sparkSession)
    builds = builds.checkpoint()
    moments = builds.select(F.explode(F.array(*[F.struct(F.col(c).alias("t"), F.lit(s).alias("s"), F.lit(e).alias("e")) for c, s, e in (("begins", 1, 0), ("ends", 0, 1))])).alias("m"))
    moments = moments.groupBy("m.t").agg(F.sum("m.s").alias("s"), F.sum("m.e").alias("e")).withColumn("all", F.lit(0))
    span = F.floor(F.col("t") / SPAN_S)
    # All sums look back: those to a span's end would be taken anew for each moment.
    counted = ordered_scan(
        moments,
        ["all"],
        span,
        ["t"],
        [
            Running("begun_before", "sum", F.col("s"), "prefix_excl"),
            Running("ended", "sum", F.col("e"), "prefix"),
            Running("running", "sum", F.col("s") - F.col("e"), "prefix_excl"),
            Running("before", "max", F.col("t"), "prefix_excl"),
        ],
    )
    # Seconds since the moment before each one during which two builds or more ran.
    shared = F.when(F.col("running") > 1, F.col("t") - F.col("before")).otherwise(0)
    counted = ordered_scan(counted.checkpoint(), ["all"], span, ["t"], [Running("shared_s", "sum", shared, "prefix")])
    at = lambda end, *kept: counted.select(F.col("t").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in kept])
    found = builds.join(at("begins", "ended", "shared_s"), "begins").join(at("ends", "begun_before", "shared_s"), "ends")
    return found.select(
        "build",
        "build_start",
        "duration_s",
        (F.col("begun_before_ends") - F.col("ended_begins") - 1).alias("overlaps"),
        (F.col("shared_s_ends") - F.col("shared_s_begins")).alias("overlap_s"),
    )


def report_infrastructure_price(log: DataFrame, shortest_s: float = S.NET_THRESHOLD_S) -> DataFrame:
    """What the deployed infrastructure cost per hour at each revision, in order of their first builds.

    The stored costs of dynamic runs over ``shortest_s`` seconds show it, since every build prices its own
    revision's resources. ``ratio`` compares a revision with the one before.
    """
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    runs = log.where(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES) & (F.col("runtime_s") > shortest_s))
    runs = runs.where(known("runtime_s") & known("cost_usd") & F.col("revision").isNotNull())
    per_build = runs.groupBy("revision", "build").agg(F.count("*").alias("runs"), F.sum("cost_usd").alias("cost"), F.sum("runtime_s").alias("time"))
    prices = per_build.groupBy("revision").agg(
        F.min("build").alias("first_build"),
        F.count("*").alias("builds"),
        F.sum("runs").alias("runs"),
        (3600 * F.sum("cost") / F.sum("time")).alias("hourly_usd"),
    )
    slices = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = position_within(prices.withColumn("all", F.lit(0)), ["all"], ["first_build", "revision"], "ord", slices)
    before = placed.select((F.col("ord") + 1).alias("ord"), F.nullif("hourly_usd", F.lit(0.0)).alias("before"))
    return placed.join(before, "ord", "left").select(
        "revision", "ord", "first_build", "builds", "runs", "hourly_usd", (F.col("hourly_usd") / F.col("before")).alias("ratio")
    )


def report_cost_by_result(archive_files: DataFrame, build_records: DataFrame, registry: DataFrame, rate_card: DataFrame) -> DataFrame:
    """What the builds of each result cost, failed and aborted ones included, which never reach the log.

    Costs are priced afresh from the archived measurements of every build folder whose file has the log's own
    layout (``measured``): each closed cycle once, other dynamic runs alone. ``cost_share`` is a result's part of
    all costs.
    """
    header = registry.where(F.col("version") == S.LOG_VERSION).select(F.col("header").alias("_header"))
    files = A.measurement_files(archive_files)
    files = files.join(header, normalized_header(F.col("header")) == F.col("_header"), "left_semi").select("build", "entries", "body")
    fields, _ = typed_fields("line", S.V3_FIELDS[1:7], skip=1)
    rows = validate_archive_lines(A.file_lines(files)).select("build", F.col("seq").cast("long").alias("line_no"), *fields)
    blank = [F.lit(None).cast(S.MEASUREMENT_LOG[c].dataType).alias(c) for c in ("revision", "build_start", "build_duration")]
    modes = billing_modes(rate_card)
    folded = collapse_cycles(scan_log(rows.select("*", *blank), cycles=True), rate_card, modes=modes)
    cost = F.when(F.col("is_cycle"), F.col("cost_usd")).otherwise(price_expr(F.col("runtime_s"), modes)).cast("decimal(28,5)")
    costs = folded.where(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES)).groupBy("build").agg(F.sum(cost).alias("cost"))
    builds = (
        A.build_folders(archive_files, build_records)
        .join(A.build_dimension(build_records).select("build", "result"), "build", "left")
        .join(files.select("build", F.lit(1).alias("has_file")), "build", "left")
        .join(costs, "build", "left")
    )
    per_result = builds.groupBy("result").agg(F.count("*").alias("builds"), F.count("has_file").alias("measured"), F.sum("cost").cast("double").alias("cost_usd"))
    # One row per result: a handful.
    total = F.sum("cost_usd").over(Window.partitionBy())
    return per_result.select("*", (F.col("cost_usd") / F.nullif(total, F.lit(0.0))).alias("cost_share"))
