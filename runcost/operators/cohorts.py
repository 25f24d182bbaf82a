"""Named, filtered views of the measurement log that the reports aggregate.

Static cohorts keep recent builds (above a cutoff). Dynamic cohorts split the runs against
deployed infrastructure at a runtime threshold: short runs share one deployed environment
(``net``), long runs stand alone and, in complete builds with cycles folded, include the cycle
summaries (``standalone``). Row filters come after cycle tagging, because an early filter on
the case id would remove the apply and destroy markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcost import schema as S


def filter_build_range(log: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo < build <= hi``; either bound may be omitted, not both."""
    if lo is None and hi is None:
        raise ValueError("give a lower bound, an upper bound or both")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("build") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("build") <= F.lit(hi))
    return log.filter(cond)


def complete_builds(scanned: DataFrame) -> DataFrame:
    """All rows of builds that have a row with the final test case (``scan_log`` ``complete``)."""
    return scanned.filter(F.col("complete"))


def static_cases(scanned: DataFrame, cutoff: int = S.STATIC_CUTOFF) -> DataFrame:
    """Static test-case runs of builds above ``cutoff``; null runtimes stay."""
    return scanned.filter(
        (F.col("test_case") != S.NO_ID)
        & F.col("test_approach").isin(*S.STATIC_APPROACHES)
        & (F.col("build") > F.lit(cutoff))
    )


def dynamic_net(scanned: DataFrame, threshold: float = S.NET_THRESHOLD_S) -> DataFrame:
    """Dynamic test-case runs of at most ``threshold`` seconds, any build, unfolded."""
    return scanned.filter(
        (F.col("test_case") != S.NO_ID)
        & F.col("test_approach").isin(*S.DYNAMIC_APPROACHES)
        & (F.col("runtime_s") <= F.lit(threshold))
    )


def dynamic_standalone(folded: DataFrame, threshold: float = S.NET_THRESHOLD_S) -> DataFrame:
    """Folded dynamic rows over ``threshold`` seconds; rows without a case are kept."""
    return folded.filter(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES) & (F.col("runtime_s") > F.lit(threshold)))


def phases(scanned: DataFrame) -> DataFrame:
    """Apply and destroy rows of complete builds, paired or not, with their ``phase``."""
    return (
        scanned.filter(F.col("complete") & F.col("test_tool").isin(S.APPLY_TOOL, S.DESTROY_TOOL))
        .withColumn("phase", F.when(F.col("test_tool") == S.APPLY_TOOL, F.lit("deploy")).otherwise(F.lit("destroy")))
    )


def static_stages(scanned: DataFrame, cutoff: int = S.STATIC_CUTOFF) -> DataFrame:
    """Static rows with a runtime in builds above ``cutoff``, rows without a case included."""
    return scanned.filter(
        F.col("runtime_s").isNotNull() & F.col("test_approach").isin(*S.STATIC_APPROACHES) & (F.col("build") > F.lit(cutoff))
    )


def dynamic_stages(folded: DataFrame) -> DataFrame:
    """Folded dynamic rows with a runtime; cycle summaries count as the ``terraform test`` stage."""
    return folded.filter(F.col("runtime_s").isNotNull() & F.col("test_approach").isin(*S.DYNAMIC_APPROACHES))


def dynamic_costs(appended: DataFrame) -> DataFrame:
    """Dynamic test-case rows of complete builds plus cycle summaries (stored vs fresh cost)."""
    return appended.filter(F.col("test_approach").isin(*S.DYNAMIC_APPROACHES) & ~F.col("test_case").eqNullSafe(S.NO_ID))


def split_cost_panels(costs: DataFrame) -> DataFrame:
    """``panel``: ``net`` for the cases sharing one cycle, ``complete`` for all others."""
    return costs.withColumn(
        "panel", F.when(F.col("test_case").isin(*S.SHARED_CYCLE_CASES), F.lit("net")).otherwise(F.lit("complete"))
    )
