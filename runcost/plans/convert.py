"""Bringing collected builds of other file generations into the log's layout, seconds and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.functions.pricing import billing_modes, price_expr
from runcost.operators.positions import join_null_safe
from runcost.operators.stats import exact_quartiles, value_counts
from runcost.plans.collect import typed_fields, version_headers

_NAMES = ["build", "defect_category", "test_case", "test_approach", "test_tool", "runtime"]
#: In a column of mixed units, a value this many times the usual seconds is in milliseconds.
MILLIS_FACTOR = 30


def convertible_versions(headers: dict[int, str]) -> dict[int, tuple[bool, bool]]:
    """Generations with the log's columns, ``costs`` optional: whether each has costs, and mixes milliseconds in."""
    found = {}
    for version, header in headers.items():
        columns = header.removesuffix(S.METADATA_HEADER_SUFFIX).lower().split(",")
        names = [c.partition("(")[0].strip() for c in columns]
        if version != S.LOG_VERSION and names in (_NAMES, [*_NAMES, "costs"]):
            found[version] = (len(names) > len(_NAMES), columns[5].partition("(")[2].startswith("millis"))
    return found


def convert_generations(rows: DataFrame, registry: DataFrame, log: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Collected ``rows`` of other generations than the log's as typed rows in seconds, with a cost.

    Files whose runtime column is headed ``millis`` mix seconds and milliseconds. There, a value far above the
    median of the same run in ``log``, or of a run that the log does not know, is in milliseconds. Dynamic runs
    of files without costs are priced from the rate card. Generations with other columns stay out.
    """
    layouts = convertible_versions(version_headers(registry))
    version = F.col("schema_version")
    with_costs, mixed = ([v for v, layout in layouts.items() if layout[i]] for i in (0, 1))
    fields, _ = typed_fields("line", S.V3_FIELDS[1:7], skip=1)
    typed = rows.where(version.isin(list(layouts))).select(
        "build", "seq", "schema_version", *fields, "revision", "build_start", "build_duration"
    )
    run = ["test_case", "test_approach", "test_tool"]
    usual = exact_quartiles(value_counts(log, run, "runtime_s"), run).select(*run, "median")
    known = join_null_safe(typed.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("runtime_s", "cost_usd")}), usual, run, "left")
    in_millis = version.isin(mixed) & (F.col("median").isNull() | (F.col("runtime_s") > MILLIS_FACTOR * F.greatest("median", F.lit(1.0))))
    seconds = known.withColumn("runtime_s", F.when(in_millis, F.col("runtime_s") / 1000).otherwise(F.col("runtime_s")))
    fresh = F.when(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES), price_expr(F.col("runtime_s"), billing_modes(rate_card)))
    cost = F.when(version.isin(with_costs), F.col("cost_usd")).otherwise(fresh)
    return seconds.withColumn("cost_usd", cost).select(
        "build", "seq", "schema_version", "defect_category", *run, "runtime_s", "cost_usd", "revision", "build_start", "build_duration"
    )
