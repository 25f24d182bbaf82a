"""The merged measurement log as typed rows in execution order.

The merged log is one flat table with one row per test or phase run. File order is execution
order, kept as ``line_no``. :func:`scan_log` normalizes values and adds everything that depends
on a build's row order, in one ordered scan:

* ``seq``: the 1-based rank of ``line_no`` among the rows of the same build;
* ``complete``: whether the build has a row with the final test case;
* cycle tags: which apply-to-destroy cycle a row belongs to, and whether that cycle closed.

Cycle rules: each ``terraform apply`` opens a new cycle (numbered 1, 2, ... in its build) and
abandons any open one; the rows after it up to and including the first ``terraform destroy``
belong to it, and that destroy closes it. Rows before the first apply or between a closing
destroy and the next apply (stray destroys included) belong to no cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcost import schema as S
from runcost.operators.positions import Running, ordered_scan


def normalize_log(log: DataFrame) -> DataFrame:
    """Missing defect category and test case become -1 and a NaN runtime becomes null."""
    return log.withColumns(
        {
            "defect_category": F.coalesce(F.col("defect_category"), F.lit(S.NO_ID)).cast("int"),
            "test_case": F.coalesce(F.col("test_case"), F.lit(S.NO_ID)).cast("long"),
            "runtime_s": F.when(~F.isnan("runtime_s"), F.col("runtime_s")),
        }
    )


_ORDER_COLUMNS = ("line_no", "build", "test_tool")


def scan_log(
    log: DataFrame,
    chunk_rows: int = S.DEFAULT_CHUNK_ROWS,
    complete_case: int | None = None,
    cycles: bool = False,
    whole_rows: bool = False,
) -> DataFrame:
    """Normalized log rows with ``seq`` and, on request, ``complete`` and the cycle tags.

    Cycle tags are ``cycle_no`` (int), ``cycle_apply`` (the ``line_no`` of the cycle's apply, its
    key) and ``closed`` (boolean), all null outside a cycle. ``chunk_rows`` bounds the rows of one
    window group; it never changes the result.

    Only the columns that the caller goes on to use are read and shuffled. Callers that want nearly all
    of them, in several branches (kept rows and cycle summaries), set ``whole_rows``: the columns
    then travel as one struct, every branch asks for the same, and Spark reuses one exchange.
    """
    if chunk_rows <= 0:
        raise ValueError("chunk_rows must be positive")
    rows = normalize_log(log)
    payload = [c for c in rows.columns if c not in _ORDER_COLUMNS]
    carried = rows.select(*_ORDER_COLUMNS, F.struct(*payload).alias("_row")) if whole_rows else rows
    at = "_row." if whole_rows else ""
    is_apply = F.col("test_tool") == S.APPLY_TOOL
    is_destroy = F.col("test_tool") == S.DESTROY_TOOL
    line = F.col("line_no")
    aggregates = [Running("seq", "sum", F.lit(1), "prefix")]
    if complete_case is not None:
        has_case = F.when(F.col(f"{at}test_case") == F.lit(complete_case), 1).otherwise(0)
        aggregates.append(Running("_complete", "max", has_case, "total"))
    if cycles:
        aggregates += [
            Running("_applies", "sum", F.when(is_apply, 1).otherwise(0), "prefix"),
            Running("_last_apply", "max", F.when(is_apply, line), "prefix"),
            Running("_prev_destroy", "max", F.when(is_destroy, line), "prefix_excl"),
            Running("_next_destroy", "min", F.when(is_destroy, line), "suffix"),
            Running("_next_apply", "min", F.when(is_apply, line), "suffix_excl"),
        ]
    chunk = F.expr(f"line_no div {int(chunk_rows)}")
    scanned = ordered_scan(carried, ["build"], chunk, ["line_no"], aggregates)
    extra = {"seq": F.col("seq").cast("int")}
    if complete_case is not None:
        extra["complete"] = F.col("_complete") == 1
    if cycles:
        in_cycle = F.col("_last_apply").isNotNull() & (
            F.col("_prev_destroy").isNull() | (F.col("_prev_destroy") < F.col("_last_apply"))
        )
        closes = F.col("_next_destroy").isNotNull() & (
            F.col("_next_apply").isNull() | (F.col("_next_destroy") < F.col("_next_apply"))
        )
        extra["cycle_no"] = F.when(in_cycle, F.col("_applies").cast("int"))
        extra["cycle_apply"] = F.when(in_cycle, F.col("_last_apply"))
        extra["closed"] = F.when(in_cycle, closes)
    return scanned.select(
        "line_no",
        "build",
        *[F.col(f"{at}{c}").alias(c) for c in payload],
        "test_tool",
        *[value.alias(name) for name, value in extra.items()],
    ).select(*[c for c in rows.columns], *extra.keys())
