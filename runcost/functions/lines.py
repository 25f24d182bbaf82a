"""Field rules for raw measurement lines: build prefix, case renumbering and zero runtimes.

A measurement line is comma-separated and unquoted. Fields are numbered from 1: build,
defect category, test case, test approach, test tool, runtime, and (in newer files) cost.
Lines are never typed here; every rule compares text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runcost import schema as S


def fields(line: Column) -> Column:
    """The line split at every comma, empty pieces kept."""
    return F.split(line, ",", -1)


def field(parts: Column, number: int) -> Column:
    """Field ``number`` (1-based) of split ``parts``; null when the line has fewer fields."""
    return F.get(parts, number - 1)


def belongs_to_build(line: Column, build: Column) -> Column:
    """True when the line starts with the decimal build number followed by a comma."""
    return F.coalesce(line.startswith(F.concat(build.cast("string"), F.lit(","))), F.lit(False))


def renumbered_case(parts: Column) -> Column:
    """The current case id for a line written with an old per-category id, else null.

    ``parts`` is the line split by :func:`fields`. A rule applies when fields 2, 3 and 4 equal its
    category, old case and approach as text and field 5 starts with its tool prefix (any tool
    when the rule has none).
    """
    category, case, approach, tool = (field(parts, n) for n in (2, 3, 4, 5))
    result = None
    for cat, old, appr, prefix, new in S.CASE_RENUMBERING:
        cond = (category == str(cat)) & (case == str(old)) & (approach == str(appr))
        if prefix is not None:
            cond = cond & F.coalesce(tool.startswith(prefix), F.lit(False))
        result = F.when(cond, F.lit(str(new))) if result is None else result.when(cond, F.lit(str(new)))
    return result


def with_case_renumbered(line: Column, new_case: Column) -> Column:
    """The line with field 3 replaced by ``new_case`` when that is not null; else unchanged."""
    head = F.regexp_extract(line, r"^([^,]*,[^,]*,)", 1)
    tail = F.regexp_extract(line, r"(?s)^[^,]*,[^,]*,[^,]*(.*)\z", 1)
    return F.when(new_case.isNotNull(), F.concat(head, new_case, tail)).otherwise(line)


def zero_runtime(parts: Column) -> Column:
    """True when field 6 is exactly ``0`` and field 5 does not end with ``fmt``.

    A formatting check legitimately takes no time; for any other tool a text ``0`` marks a run
    that did not happen. ``0.0``, ``00``, ``NA`` and an empty or missing field are not zero here.
    Renumbering never touches fields 5 and 6, so the split of the original line serves.
    """
    runtime = field(parts, 6)
    tool = field(parts, 5)
    is_zero = F.coalesce(runtime == "0", F.lit(False))
    formatting = F.coalesce(tool.endswith("fmt"), F.lit(False))
    return is_zero & ~formatting
