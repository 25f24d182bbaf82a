"""Report labels of test cases, phases and stages, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runcost import schema as S


def case_id_text(test_case: Column, test_cases: Column | None = None, is_cycle: Column | None = None) -> Column:
    """Text of a case id.

    A cycle summary shows its member ids joined by commas (``-1`` when it has none). Any other
    id longer than two characters shows its characters joined by commas, so 123 reads ``1,2,3``
    while 12 and -1 stay as they are.
    """
    plain = test_case.cast("string")
    spread = F.when(F.length(plain) > 2, F.regexp_replace(plain, "(?<=.)(?=.)", ",")).otherwise(plain)
    if test_cases is None or is_cycle is None:
        return spread
    members = F.when(F.size(test_cases) > 0, F.array_join(test_cases, ",")).otherwise(F.lit(str(S.NO_ID)))
    return F.when(F.coalesce(is_cycle, F.lit(False)), members).otherwise(spread)


def case_label(id_text: Column, test_approach: Column) -> Column:
    """``TC<id> (TA<approach>)``, e.g. ``TC12 (TA4)`` or ``TC4,7,9 (TA5)``; null without an approach."""
    return F.concat(F.lit("TC"), id_text, F.lit(" (TA"), test_approach.cast("string"), F.lit(")"))


def short_case_label(id_text: Column) -> Column:
    """``TC<id>``, the label of a case with its approaches pooled."""
    return F.concat(F.lit("TC"), id_text)


def phase_label(test_tool: Column) -> Column:
    """``deploy`` for an apply row, ``destroy`` for a destroy row, else null."""
    return F.when(test_tool == S.APPLY_TOOL, F.lit("deploy")).when(test_tool == S.DESTROY_TOOL, F.lit("destroy"))


def stage_label(test_tool: Column, test_approach: Column) -> Column:
    """``<tool> (TA<approach>)``, e.g. ``tfsec (TA3)``; the tool text is kept as stored."""
    return F.concat(test_tool, F.lit(" (TA"), test_approach.cast("string"), F.lit(")"))
