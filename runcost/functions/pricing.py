"""Pricing a runtime against a resource rate card.

Each resource bills ``max(min_billed_s, ceil(s / increment_s) * increment_s)`` seconds for a run
of ``s`` whole seconds (the runtime rounded down). The cost is the sum over resources of
``hourly_usd * billed / 3600``, divided by ``split_by`` and rounded half up to 5 decimals.

Resources that share a billing mode ``(increment_s, min_billed_s)`` are billed the same seconds,
so the card is first reduced to one summed hourly price per mode. The modes, a handful on a usual
card, become one literal array that the pricing expression sums over: pricing is a projection with
no join. All money arithmetic is exact: prices are taken in millionths of a dollar and the total is
kept as a decimal integer until the final rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def billing_modes(rate_card: DataFrame) -> list[tuple[int, int, int]]:
    """``(increment_s, min_billed_s, hourly price in millionths of a dollar)`` per billing mode, from
    one small aggregate read on the driver."""
    modes = (
        rate_card.groupBy("increment_s", "min_billed_s")
        .agg(F.sum(F.col("hourly_usd").cast("decimal(38,6)")).alias("hourly_usd"))
        .orderBy("increment_s", "min_billed_s")
        .collect()
    )
    out = []
    for row in modes:
        if row.increment_s is None or row.increment_s <= 0 or row.min_billed_s is None or row.hourly_usd is None:
            raise ValueError(f"invalid rate card billing mode: {row}")
        out.append((int(row.increment_s), int(row.min_billed_s), int(Decimal(row.hourly_usd) * 1_000_000)))
    return out


def billed_seconds(seconds: Column, increment_s: Column, min_billed_s: Column) -> Column:
    """Seconds one resource bills for a run of ``seconds`` whole seconds (a long column)."""
    remainder = F.pmod(seconds, increment_s)
    whole_increments = ((seconds - remainder) / increment_s).cast("long")
    increments = whole_increments + F.when(remainder > 0, F.lit(1)).otherwise(F.lit(0))
    return F.greatest(min_billed_s.cast("long"), increments * increment_s)


def price_expr(runtime_s: Column, modes: list[tuple[int, int, int]], split_by: int | Column = 1) -> Column:
    """Cost in USD of a run lasting ``runtime_s`` seconds; null for a null or NaN runtime.

    ``split_by``, a positive number or a column of them, divides the cost.
    """
    if not isinstance(split_by, Column):
        if split_by <= 0:
            raise ValueError("split_by must be a positive integer")
        split_by = F.lit(split_by)
    dec = "decimal(38,0)"
    seconds = F.floor(runtime_s).cast("long")

    def add(total: Column, mode: Column) -> Column:
        billed = billed_seconds(seconds, mode["increment_s"], mode["min_billed_s"]).cast(dec)
        return (total + mode["micro_usd"].cast(dec) * billed).cast(dec)

    names = ("increment_s", "min_billed_s", "micro_usd")
    rates = [F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(names, mode, strict=True)]) for mode in modes]
    total = F.aggregate(F.array(*rates), F.lit(0).cast(dec), add) if rates else F.lit(0).cast(dec)
    # total millionths of a dollar-hour / 3600 / split_by, in units of 1e-5 dollars, half up.
    denominator = (split_by * 36000).cast(dec)
    shifted = (total + (split_by * 18000).cast(dec)).cast(dec)
    units = ((shifted - F.pmod(shifted, denominator)) / denominator).cast(dec)
    cost = (units / F.lit(100000).cast(dec)).cast("double")
    valid = runtime_s.isNotNull() & ~F.isnan(runtime_s)
    return F.when(valid, cost)


def price_runs(df: DataFrame, rate_card: DataFrame, runtime_col: str = "runtime_s", split_by: int = 1, out: str = "cost_usd") -> DataFrame:
    """Add ``out``, the fresh cost of each row's runtime under ``rate_card``."""
    return df.withColumn(out, price_expr(F.col(runtime_col), billing_modes(rate_card), split_by))
