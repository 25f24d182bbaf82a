"""Distribution statistics per group: summaries, box-and-whisker figures and density curves.

Exact quantiles are computed from value counts. Rows are first reduced to one row per
``(group, value)`` with a count, map-side before the shuffle; runtimes and costs repeat a lot,
so this is far smaller than the data. Windows over ranges of a group's distinct values then give each
value's rank range, so a group of all-distinct values spreads over many tasks, and the values at the
interpolation positions are picked by a conditional aggregate. Moments use the same counts, so every statistic comes from one reduced table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcost.operators.positions import Running, join_null_safe, ordered_scan


QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
STAT_COLUMNS = ["mean", "median", "q1", "q3", "iqr", "min", "max", "std"]


def value_counts(df: DataFrame, group: list[str], value: str, first: Column | None = None) -> DataFrame:
    """One row per group and non-null value: ``v`` and its multiplicity ``c``.

    With ``first``, rows whose value is null or NaN are kept as ``v`` null with ``c`` 0, and
    ``_first`` holds the least ``first`` of each ``(group, v)``, so a group's order key and its
    counts come from one aggregate.
    """
    valid = F.col(value).isNotNull() & ~F.isnan(value)
    if first is None:
        return df.filter(valid).groupBy(*group, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    v = F.when(valid, F.col(value))
    return df.groupBy(*group, v.alias("v")).agg(F.count(v).alias("c"), F.min(first).alias("_first"))


#: Ranges that a doubling of the value is divided into.
RANGES_PER_DOUBLING = 4096


def value_range(v: Column) -> Column:
    """A number that never falls as ``v`` rises: neighbouring values share it, values 0.025 % apart do not.

    It is the piecewise linear logarithm of the value; those below a millionth share one range.
    """
    size = F.least(F.abs(v), F.lit(2.0**1000)) * F.lit(float(1 << 20))
    doublings = F.floor(F.log2(size)).cast("double")
    place = F.floor((doublings + size / F.pow(F.lit(2.0), doublings)) * RANGES_PER_DOUBLING)
    return F.when(size < 1, F.lit(0)).otherwise(place * F.signum(v)).cast("long")


def _ranked(counts: DataFrame, group: list[str]) -> DataFrame:
    """Value counts with the 0-based ranks ``[lo_rank, hi_rank)`` of each value, and the group's ``n`` and ``mean``.

    A group's values are ranked range by range, in many tasks; one small row per range gives the offsets.
    """
    keyed = counts.withColumn("_group", F.struct(*group))
    ranges = F.coalesce(value_range(F.col("v")), F.lit(-(1 << 62)))
    aggregates = [
        Running("hi_rank", "sum", F.col("c"), "prefix"),
        Running("n", "sum", F.col("c"), "total"),
        Running("_sum", "sum", F.col("v") * F.col("c"), "total"),
    ]
    ranked = ordered_scan(keyed, ["_group"], ranges, ["v"], aggregates)
    return ranked.select(
        *counts.columns,
        "hi_rank",
        (F.col("hi_rank") - F.col("c")).alias("lo_rank"),
        "n",
        F.when(F.col("n") > 0, F.col("_sum") / F.col("n")).alias("mean"),
    )


def _value_at(rank: Column) -> Column:
    """The value whose 0-based rank range ``[lo_rank, hi_rank)`` holds ``rank``."""
    return F.min(F.when((F.col("lo_rank") <= rank) & (rank < F.col("hi_rank")), F.col("v")))


def _interpolated(name: str, p: float) -> list[Column]:
    pos = (F.col("n") - 1) * F.lit(p)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    return [_value_at(lo).alias(f"_lo_{name}"), _value_at(hi).alias(f"_hi_{name}"), F.first(pos - lo).alias(f"_fr_{name}")]


def _sample_std(n: Column, sum_sq_dev: Column, lo: Column, hi: Column) -> Column:
    """Sample standard deviation from the sum of squared deviations; null below two values and
    exactly 0 when all values are equal (the mean of equal values can carry rounding error)."""
    return F.when(n > 1, F.when(lo == hi, F.lit(0.0)).otherwise(F.sqrt(sum_sq_dev / (n - 1))))


def exact_quartiles(counts: DataFrame, group: list[str]) -> DataFrame:
    """Per group: ``n``, ``mean``, ``q1``, ``median``, ``q3`` (linear interpolation at p·(n−1)),
    ``min``, ``max`` and ``std`` (sample standard deviation, null below two values)."""
    ranked = _ranked(counts, group)
    aggs = []
    for name, p in QUARTILES:
        aggs += _interpolated(name, p)
    dev = F.col("c") * (F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean"))
    if "_first" in counts.columns:
        aggs.append(F.min("_first").alias("_first"))
    out = ranked.groupBy(*group).agg(
        F.first("n").alias("n"),
        F.first("mean").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.sum(dev).alias("_ss"),
        *aggs,
    )
    quartiles = {}
    for name, p in QUARTILES:
        lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        quartiles[name] = (lo + (hi - lo) * fr).alias(name)
    std = _sample_std(F.col("n"), F.col("_ss"), F.col("min"), F.col("max")).alias("std")
    keys = ["_first"] if "_first" in counts.columns else []
    return out.select(*group, "n", "mean", quartiles["q1"], quartiles["median"], quartiles["q3"], "min", "max", std, *keys)


def summary_statistics(df: DataFrame, group: list[str], value: str, approximate: bool = False,
                       accuracy: int = 10000, first: Column | None = None) -> DataFrame:
    """Eight statistics of ``value`` per group, over non-null values.

    ``approximate`` uses ``percentile_approx`` for the quartiles (rank error at most n/accuracy);
    mean, min, max and std stay exact. Without ``first``, a group without values is absent.
    With ``first``, every group is present (its statistics null when it has no values) and
    ``_first`` is the least ``first`` over all its rows: the group's order key, computed in the
    same pass as its statistics instead of in a second aggregate joined back.
    """
    keys = ["_first"] if first is not None else []
    if not approximate:
        quart = exact_quartiles(value_counts(df, group, value, first), group)
    else:
        v = F.when(F.col(value).isNotNull() & ~F.isnan(value), F.col(value))
        rows = df.filter(v.isNotNull()) if first is None else df
        quart = rows.groupBy(*group).agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.percentile_approx(v, [p for _, p in QUARTILES], accuracy).alias("_q"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.stddev_samp(v).alias("std"),
            *([F.min(first).alias("_first")] if first is not None else []),
        )
        quart = quart.select(
            *group, "n", "mean", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)], "min", "max", "std", *keys
        )
    stats = {c: F.col(c) for c in STAT_COLUMNS}
    stats["iqr"] = F.col("q3") - F.col("q1")
    return quart.select(*group, *[expr.alias(name) for name, expr in stats.items()], *keys)


def box_statistics(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: quartiles, whisker ends within 1.5·IQR of the quartiles, and outliers.

    ``whisker_low`` is the smallest value at or above q1 − 1.5·iqr, ``whisker_high`` the largest at
    or below q3 + 1.5·iqr; ``outliers`` lists the values beyond, ascending, duplicates kept.
    """
    counts = value_counts(df, group, value)
    marked = join_null_safe(counts, exact_quartiles(counts, group).select(*group, "q1", "median", "q3"), group)
    iqr = F.col("q3") - F.col("q1")
    inside = (F.col("v") >= F.col("q1") - 1.5 * iqr) & (F.col("v") <= F.col("q3") + 1.5 * iqr)
    return marked.groupBy(*group).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.sort_array(F.flatten(F.collect_list(F.when(~inside, F.array_repeat(F.col("v"), F.col("c").cast("int")))))).alias("outliers"),
    )


def density_curves(df: DataFrame, group: list[str], value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth ``h = std · n^(−1/5)``; points run from ``min − 2h`` to ``max + 2h``. A group with
    fewer than two values or no spread has no curve. Each distinct value adds its count-weighted
    kernel to every point, a fixed fan-out of ``points`` rows per distinct value that is summed
    map-side per ``(group, point)``.
    """
    counts = value_counts(df, group, value)
    shape = exact_quartiles(counts, group).select(*group, "n", "min", "max", "std")
    h = F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    shape = shape.filter((F.col("n") >= 2) & (F.col("std") > 0)).select(
        *group,
        "n",
        h.alias("h"),
        (F.col("min") - 2 * h).alias("start"),
        ((F.col("max") - F.col("min") + 4 * h) / F.lit(points - 1)).alias("step"),
    )
    joined = join_null_safe(counts, shape, group)
    per_point = joined.select(
        *group,
        "n",
        "h",
        "c",
        "v",
        "start",
        "step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    x = F.col("start") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    contrib = F.col("c") * F.exp(-(z * z) / 2)
    norm = 1.0 / math.sqrt(2 * math.pi)
    return (
        per_point.groupBy(*group, "point")
        .agg(F.sum(contrib).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h"), F.first("start").alias("start"), F.first("step").alias("step"))
        .select(
            *group,
            F.col("point").cast("int").alias("point"),
            (F.col("start") + F.col("point") * F.col("step")).alias("x"),
            (F.col("_k") * F.lit(norm) / (F.col("n") * F.col("h"))).alias("density"),
        )
    )
