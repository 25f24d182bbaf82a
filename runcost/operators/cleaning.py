"""Cleaning archived measurement lines before they are merged.

Three rules, in this order: keep a line only if it starts with its folder's build number and a
comma; renumber old per-category case ids; drop a line whose runtime reads exactly ``0`` unless
its tool is a formatting check. No field is typed or trimmed, lines with extra or missing fields
pass if the rules allow, and no rule's output matches another rule, so cleaning is idempotent.
Each rule is a projection or a filter: the whole job is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcost.functions.lines import belongs_to_build, fields, renumbered_case, with_case_renumbered, zero_runtime


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_parts", fields(F.col("line")))


def _renumbered(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_new_case", renumbered_case(F.col("_parts"))).withColumn(
        "line", with_case_renumbered(F.col("line"), F.col("_new_case"))
    )


def drop_foreign_rows(lines: DataFrame) -> DataFrame:
    """Lines that start with their folder's build number followed by a comma."""
    return lines.filter(belongs_to_build(F.col("line"), F.col("build")))


def remap_test_cases(lines: DataFrame) -> DataFrame:
    """Lines with old per-category case ids renumbered; other lines unchanged."""
    return _renumbered(_split(lines)).drop("_parts", "_new_case")


def drop_zero_runtime(lines: DataFrame) -> DataFrame:
    """Lines whose runtime is not the text ``0``, or whose tool ends with ``fmt``."""
    return _split(lines).filter(~zero_runtime(F.col("_parts"))).drop("_parts")


def validate_archive_lines(lines: DataFrame) -> DataFrame:
    """The lines cleaning keeps, renumbered, with their original ``seq``."""
    own = _split(drop_foreign_rows(lines))
    return _renumbered(own.filter(~zero_runtime(F.col("_parts")))).drop("_parts", "_new_case")


def count_kept_lines(files: DataFrame) -> DataFrame:
    """Measurement files with ``kept``, how many of their lines cleaning keeps, counted without exploding them."""
    lines = F.slice(F.split(F.col("body"), "\n", -1), 2, F.col("entries"))

    def stays(piece: Column) -> Column:
        line = F.regexp_replace(piece, "\r", "")
        return belongs_to_build(line, F.col("build")) & ~zero_runtime(fields(line))

    return files.withColumn("kept", F.size(F.filter(lines, stays)))


def rejected_archive_lines(lines: DataFrame) -> DataFrame:
    """The lines cleaning drops, with their original text and ``reason``.

    ``foreign`` when the line does not start with its build's number and a comma; otherwise
    ``zero_runtime`` when, after renumbering, its runtime is a text zero of a tool that is not a
    formatting check.
    """
    foreign = ~belongs_to_build(F.col("line"), F.col("build"))
    zero = zero_runtime(F.col("_parts"))
    reason = F.when(foreign, F.lit("foreign")).when(zero, F.lit("zero_runtime"))
    return _split(lines).withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_parts")
