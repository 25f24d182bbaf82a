"""Mix document sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times. The mean is its source's target
share of the output over its share of the input. The draw inverts the distribution at a hash of the
document's id, so a rerun or a lost task repeats it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rates are broadcast up to this many sources; beyond, sources are joined in SALTS parts each.
MAX_BROADCAST_SOURCES = 10_000
SALTS = 64
#: A larger mean is drawn as a sum of independent parts with means up to this.
MAX_PART_MEAN = 16.0
#: Beyond this count, the probability of a part is below the resolution of the draw.
_MAX_PART_COUNT = 80


def _poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2 and so on."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def grow(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_PART_COUNT)), start, grow, lambda acc: acc["sums"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, source: str, total: int | None) -> DataFrame:
    """Per source, the parts of its mean repetition rate and their cumulative probabilities."""
    sizes = docs.groupBy(F.col(source).alias("__of")).agg(F.count("*").alias("n"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("__of") == name, F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    sums = sizes.agg(F.sum("n").alias("all_rows"), F.sum("weight").alias("all_weight"))
    size = F.col("all_rows") if total is None else F.lit(total)
    rate = F.when(F.col("all_weight") > 0, size * F.col("weight") / F.col("all_weight") / F.col("n")).otherwise(F.lit(0.0))
    rates = sizes.join(F.broadcast(sums)).select("__of", rate.alias("rate"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_PART_MEAN)).cast("int")
    return rates.select("__of", parts.alias("__parts"), _poisson_steps(F.col("rate") / parts).alias("__steps"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    key: str = "doc_id",
    source: str = "source",
    total: int | None = None,
    seed: int = 0,
    copy: str = "copy",
) -> DataFrame:
    """Documents repeated so that sources reach their weights, in random order over all partitions.

    ``weights`` are relative shares of documents; sources without one are left out, and None gives
    all sources, a null one included, the same weight. ``total`` is the expected number of rows, by
    default that of ``docs``. The result has the columns of ``docs`` and the copy's number from 1,
    which replaces a column named ``copy``. Rows with equal ids are drawn alike.
    """
    rates = source_rates(docs, weights, source, total)
    rows = docs.select(F.struct("*").alias("__row"), F.col(key).alias("__key"), F.col(source).alias("__source"))
    same = F.col("__source").eqNullSafe(F.col("__of"))
    if rates.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(rates), same)
    else:
        salted = rates.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.xxhash64("__key"), F.lit(SALTS)).cast("int")
        rows = rows.withColumn("__salt", salt).join(salted, same & (F.col("__salt") == F.col("__part")))

    def draw(part: Column) -> Column:
        place = (F.pmod(F.xxhash64("__key", F.lit(seed), part), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.size(F.filter("__steps", lambda step: step <= place))

    count = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda n, part: n + draw(part))
    copies = rows.withColumn("__count", count).where("__count > 0")
    copies = copies.select("__row", "__key", F.explode(F.sequence(F.lit(1), F.col("__count"))).alias("__copy"))
    place = F.xxhash64("__key", "__copy", F.lit(seed + 1))
    mixed = copies.withColumn("__place", place).repartition("__place").sortWithinPartitions(F.xxhash64("__place"))
    return mixed.select(*[F.col("__row")[c].alias(c) for c in docs.columns if c.lower() != copy.lower()], F.col("__copy").alias(copy))
