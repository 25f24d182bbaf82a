"""Folding closed deploy-test-destroy cycles into priced summary rows.

A closed cycle is an apply, the rows between, and the destroy that closes it (see
:mod:`runcost.sources.log`). Its summary row carries:

* ``test_cases``: the inner rows' case ids other than -1, ascending, duplicates kept;
* ``test_case``: their digits concatenated as one number (4, 7, 9 give 479), -1 when there are
  none and null when the number leaves the 64-bit range;
* ``defect_category``: the inner rows' common category, else -1 (also without inner rows);
* ``runtime_s``: the sum over apply, inner rows and destroy, null if any of them is null;
* ``cost_usd``: that runtime priced afresh from the rate card, not a sum of row costs;
* ``stored_cost_usd``: the sum of the rows' stored costs, null unless every row has one;
* approach 5 and tool ``terraform test``; build and revision (and start, duration) of the apply.

Summaries are one grouped aggregate over ``(build, cycle_apply)``, reduced map-side before the
shuffle; the member list is the only collected value and holds a cycle's inner case ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.functions.pricing import billing_modes, price_expr


def priced_cycles(tagged: DataFrame, rate_card: DataFrame, split_by: int = 1,
                  modes: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """One summary per closed cycle of a cycle-tagged log (``scan_log(..., cycles=True)``).

    ``modes`` are the rate card's billing modes when the caller has read them already.
    """
    # Roles follow from the tool within a closed cycle: its apply, its closing destroy, the rest.
    inner = (F.col("test_tool") != S.APPLY_TOOL) & (F.col("test_tool") != S.DESTROY_TOOL) | F.col("test_tool").isNull()
    members = tagged.filter(F.col("closed"))
    summary = members.groupBy("build", "cycle_apply").agg(
        F.min("line_no").alias("apply_line_no"),
        F.max("line_no").alias("destroy_line_no"),
        F.sort_array(F.collect_list(F.when(inner & (F.col("test_case") != S.NO_ID), F.col("test_case")))).alias("test_cases"),
        F.sum(F.when(inner, 1).otherwise(0)).alias("_inner"),
        F.min(F.when(inner, F.col("defect_category"))).alias("_cat_lo"),
        F.max(F.when(inner, F.col("defect_category"))).alias("_cat_hi"),
        F.sum("runtime_s").alias("_runtime"),
        F.count("runtime_s").alias("_timed"),
        F.sum("cost_usd").alias("_stored"),
        F.count("cost_usd").alias("_priced"),
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("revision", "line_no").alias("revision"),
        F.min_by("build_start", "line_no").alias("build_start"),
        F.min_by("build_duration", "line_no").alias("build_duration"),
    )
    modes = billing_modes(rate_card) if modes is None else modes
    runtime = F.when(F.col("_timed") == F.col("_rows"), F.col("_runtime"))
    # One projection: each step of a withColumn chain would analyze the whole scan plan again.
    return summary.select(
        "build",
        "apply_line_no",
        "destroy_line_no",
        "test_cases",
        F.when(F.size("test_cases") == 0, F.lit(S.NO_ID).cast("long"))
        .otherwise(F.expr("try_cast(array_join(test_cases, '') as bigint)"))
        .alias("test_case"),
        F.when((F.col("_inner") > 0) & (F.col("_cat_lo") == F.col("_cat_hi")), F.col("_cat_lo"))
        .otherwise(F.lit(S.NO_ID))
        .cast("int")
        .alias("defect_category"),
        runtime.alias("runtime_s"),
        price_expr(runtime, modes, split_by).alias("cost_usd"),
        F.when(F.col("_priced") == F.col("_rows"), F.col("_stored")).alias("stored_cost_usd"),
        "revision",
        "build_start",
        "build_duration",
    )


def _summary_rows(summaries: DataFrame, line_col: str) -> DataFrame:
    return summaries.select(
        F.col(line_col).alias("line_no"),
        F.lit(True).alias("is_cycle"),
        "build",
        "defect_category",
        "test_case",
        "test_cases",
        F.lit(S.CYCLE_APPROACH).cast("int").alias("test_approach"),
        F.lit(S.CYCLE_TOOL).alias("test_tool"),
        "runtime_s",
        "cost_usd",
        "revision",
        "build_start",
        "build_duration",
    )


def _plain_rows(tagged: DataFrame) -> DataFrame:
    return tagged.select(
        "line_no",
        F.lit(False).alias("is_cycle"),
        "build",
        "defect_category",
        "test_case",
        F.lit(None).cast("array<bigint>").alias("test_cases"),
        "test_approach",
        "test_tool",
        "runtime_s",
        "cost_usd",
        "revision",
        "build_start",
        "build_duration",
    )


def collapse_cycles(tagged: DataFrame, rate_card: DataFrame, split_by: int = 1,
                    modes: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """Replace every closed cycle by its summary row, placed at the apply's ``line_no``.

    Rows outside closed cycles (unclosed applies, stray destroys, abandoned cycles) stay.
    """
    kept = _plain_rows(tagged.filter(~F.coalesce(F.col("closed"), F.lit(False))))
    return kept.unionByName(_summary_rows(priced_cycles(tagged, rate_card, split_by, modes), "apply_line_no"))


def append_cycle_totals(tagged: DataFrame, rate_card: DataFrame, split_by: int = 1,
                        modes: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """Keep every row and add each closed cycle's summary at its destroy's ``line_no``.

    Ordered by ``(build, line_no, is_cycle)``, a summary comes right after its destroy.
    """
    return _plain_rows(tagged).unionByName(_summary_rows(priced_cycles(tagged, rate_card, split_by, modes), "destroy_line_no"))
