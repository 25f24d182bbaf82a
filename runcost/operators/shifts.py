"""Find where the level of a series changes for good."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcost.operators.positions import Running, ordered_scan
from runcost.operators.stats import exact_quartiles, value_counts
from runcost.session import shared_dir

#: Most rows of one window group; a longer series is scanned in chunks.
CHUNK_ROWS = 1 << 20


def _best_cuts(rows: DataFrame, part: list[str], at: str, alpha: float) -> DataFrame:
    """The last ``at`` before the change of level (``_cut``) of every segment that has one."""
    # Values are whole numbers, so a chunk of CHUNK_ROWS consecutive ones has no more distinct values.
    counts = rows.groupBy(*part, "_value").agg(F.count("*").alias("_same"))
    counts = ordered_scan(counts, part, F.floor(F.col("_value") / CHUNK_ROWS), ["_value"], [Running("_less", "sum", F.col("_same"), "prefix_excl")])
    # Twice the mean rank of equal values is a whole number.
    ranks = counts.select(*part, "_value", (2 * F.col("_less") + F.col("_same") + 1).alias("_rank"))
    sums = [
        Running("_k", "sum", F.lit(1), "prefix"),
        Running("_ranks", "sum", F.col("_rank"), "prefix"),
        Running("_n", "sum", F.lit(1), "total"),
    ]
    scanned = ordered_scan(rows.join(ranks, [*part, "_value"]), part, F.floor(F.col(at) / CHUNK_ROWS), [at], sums)
    lead = F.abs(F.col("_ranks") - F.col("_k") * (F.col("_n") + 1))
    best = scanned.where("_k < _n").groupBy(*part, "_n").agg(F.min(F.struct((-lead).alias("lead"), F.col(at).alias("at"))).alias("_best"))
    n, lead = F.col("_n").cast("double"), F.col("_best.lead").cast("double")
    return best.where(2 * F.exp(-6 * lead * lead / (n * n * n + n * n)) < alpha).select(*part, F.col("_best.at").alias("_cut"))


def level_segments(series: DataFrame, key: list[str], at: str, value: str, alpha: float = 0.05) -> DataFrame:
    """The stretches of each series between lasting changes of level, numbered from 1 (``segment``).

    ``series`` has one row per ``key`` and whole number ``at``, neither of them null. Pettitt's rank test looks for
    the likeliest change in a segment; if chance explains it with a probability below ``alpha``, the segment is split
    there and both parts are tested anew. Ranks ignore how large a change is, so single outliers split nothing.
    Values count in thousandths. Each row has the segment's first and last ``at``, its number of values ``n``, their
    ``median``, and its ``ratio`` to the previous segment's median (null for the first, or after a median of 0).
    """
    shared_dir(series.sparkSession)
    part = [*key, "_from"]
    thousandths = F.round(F.round(value, 3) * 1000).cast("long")
    # A segment is named by the last place before it; the first has none, and a string keeps that apart from all others.
    rows = series.select(*key, at, F.lit("").alias("_from"), thousandths.alias("_value")).checkpoint()
    done = []
    # All segments of all series are tested at once, so the passes follow the depth of the splits, not their number.
    while True:
        cuts = _best_cuts(rows, part, at, alpha)
        tested = rows.join(cuts, part, "left").checkpoint()
        done.append(tested.where("_cut is null").select(*part, at, "_value"))
        after = F.when(F.col(at) > F.col("_cut"), F.col("_cut").cast("string")).otherwise(F.col("_from"))
        rows = tested.where("_cut is not null").select(*key, at, after.alias("_from"), "_value")
        if rows.isEmpty():
            break
    settled = reduce(DataFrame.union, done).withColumn("_value", F.col("_value") / 1000)
    spans = settled.groupBy(*part).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    medians = exact_quartiles(value_counts(settled, part, "_value"), part).select(*part, "median")
    # One row per segment is left, so a series fits a window.
    order = Window.partitionBy(*key).orderBy("first")
    before = F.nullif(F.lag("median").over(order), F.lit(0.0))
    return spans.join(medians, part).select(
        *key, F.row_number().over(order).alias("segment"), "first", "last", "n", "median", (F.col("median") / before).alias("ratio")
    )
