"""Order-dependent aggregates within a key, computed in bounded window groups.

A window partitioned by a key alone puts every row of one key into one task. A build, a label or
a group of copies can be huge, so these helpers never do that:

* :func:`ordered_scan` splits a key's rows into chunks of a monotone chunk column (for the log,
  ``line_no div chunk_rows``). Running aggregates are computed inside each ``(key, chunk)`` window
  group and combined with the aggregates of the key's earlier or later chunks, which come from a
  small per-chunk table (one row per key and chunk, pre-aggregated before its shuffle).
* :func:`position_within` ranks rows within a group by any order. The rows are range-partitioned
  on ``(group, order)`` so a hot group spreads over many tasks; each task ranks its slice and a
  small table of per-slice counts supplies the offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcost.session import new_run_dir

_FUNCS = {"sum": F.sum, "max": F.max, "min": F.min}
_FRAMES = ("prefix", "prefix_excl", "suffix", "suffix_excl", "total")


@dataclass(frozen=True)
class Running:
    """One aggregate to compute for every row.

    ``func`` is ``sum``, ``max`` or ``min``; ``frame`` picks the rows it covers, relative to the
    current row in scan order: ``prefix`` (up to and including it), ``prefix_excl`` (before it),
    ``suffix`` (from it on), ``suffix_excl`` (after it) or ``total`` (the whole key).
    """

    name: str
    func: str
    expr: Column
    frame: str

    def __post_init__(self) -> None:
        if self.func not in _FUNCS or self.frame not in _FRAMES:
            raise ValueError(f"unsupported aggregate {self.func} over {self.frame}")


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; the key columns appear once."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def _combine(func: str, a: Column, b: Column) -> Column:
    if func == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if func == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def ordered_scan(
    df: DataFrame,
    key: list[str],
    chunk: Column,
    order: list[str],
    aggregates: list[Running],
) -> DataFrame:
    """Add one column per aggregate, computed along ``order`` within ``key``.

    ``chunk`` must not decrease along ``order`` within a key and should bound the rows of one
    ``(key, chunk)`` group; key and chunk must not be null. A sum over no rows is 0; a max or min
    over no rows is null.
    """
    chunked = df.withColumn("_chunk", chunk)
    local_w = Window.partitionBy(*key, "_chunk").orderBy(*order)
    bounds = {
        "prefix": (Window.unboundedPreceding, Window.currentRow),
        "prefix_excl": (Window.unboundedPreceding, -1),
        "suffix": (Window.currentRow, Window.unboundedFollowing),
        "suffix_excl": (1, Window.unboundedFollowing),
    }
    # One projection holds every window column, so they share one sort and one Window operator.
    local = chunked.select(
        "*",
        *[
            _FUNCS[agg.func](agg.expr).over(local_w.rowsBetween(*bounds[agg.frame])).alias(f"_l_{agg.name}")
            for agg in aggregates
            if agg.frame != "total"
        ],
    )

    # One row per (key, chunk), reduced map-side before it is shuffled.
    per_chunk = chunked.groupBy(*key, "_chunk").agg(
        *[_FUNCS[agg.func](agg.expr).alias(f"_c_{agg.name}") for agg in aggregates]
    )
    chunk_w = Window.partitionBy(*key).orderBy("_chunk")
    chunk_bounds = {
        "prefix": (Window.unboundedPreceding, -1),
        "prefix_excl": (Window.unboundedPreceding, -1),
        "suffix": (1, Window.unboundedFollowing),
        "suffix_excl": (1, Window.unboundedFollowing),
        "total": (Window.unboundedPreceding, Window.unboundedFollowing),
    }
    carried = per_chunk.select(
        *key,
        "_chunk",
        *[
            _FUNCS[agg.func](F.col(f"_c_{agg.name}")).over(chunk_w.rowsBetween(*chunk_bounds[agg.frame])).alias(f"_o_{agg.name}")
            for agg in aggregates
        ],
    )
    # Keys are never null here, so a plain equi-join keeps the window's (key, chunk) partitioning:
    # only the small carried table moves.
    joined = local.join(carried, [*key, "_chunk"], "inner")
    values = []
    for agg in aggregates:
        if agg.frame == "total":
            value = F.col(f"_o_{agg.name}")
            if agg.func == "sum":
                value = F.coalesce(value, F.lit(0))
        else:
            value = _combine(agg.func, F.col(f"_o_{agg.name}"), F.col(f"_l_{agg.name}"))
        values.append(value.alias(agg.name))
    helper = {"_chunk"} | {f"_l_{a.name}" for a in aggregates} | {f"_o_{a.name}" for a in aggregates}
    names = {a.name for a in aggregates}
    return joined.select(*[c for c in joined.columns if c not in helper and c not in names], *values)


def position_within(df: DataFrame, group: list[str], order: list[str], name: str, slices: int, dtype: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group`` ordered by ``order``.

    ``order`` must identify a row within its group. The rows are range-partitioned into
    ``slices`` slices on ``group + order``, so a group larger than one task spreads over several.
    The sliced rows are sorted, numbered and checkpointed (written) once, which also cuts the lineage
    behind them; a small table with one row per group and slice turns the numbers into positions.
    That table is written too, so its size is known when the rows are joined with it: they are shuffled once
    more only if it is large. Groups are keyed by one struct column, so null group values match in a plain equi-join.
    """
    # Numbers depend on sampled range bounds, so they are written once to the shared
    # checkpoint folder; the rows and the counts then read the same ones.
    folder = new_run_dir(df.sparkSession, "positions")
    ranged = (
        df.withColumn("_group", F.struct(*group))
        .repartitionByRange(slices, *group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The upper bits of the id number the slices, the lower ones the rows of a slice in order.
    ranged = ranged.withColumn("_slice", F.shiftright("_at", 33))
    per_slice = ranged.groupBy("_group", "_slice").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("_group", "_slice", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_from")).alias("_offset"))
    offsets.write.parquet(folder)
    offsets = df.sparkSession.read.schema(offsets.schema).parquet(folder)
    joined = ranged.join(offsets, ["_group", "_slice"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_at")).cast(dtype)).drop("_group", "_slice", "_at", "_offset")
