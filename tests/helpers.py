"""Small builders of in-memory test inputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from runcost import schema as S

LOG_COLUMNS = [f.name for f in S.MEASUREMENT_LOG.fields]


def log_frame(spark: SparkSession, rows: list[dict]):
    """A measurement log from partial rows; missing columns are null, line_no defaults to position."""
    full = []
    for i, row in enumerate(rows):
        values = {c: None for c in LOG_COLUMNS}
        values["line_no"] = i + 1
        values["build_duration"] = "00:10:00"
        values.update(row)
        full.append(tuple(values[c] for c in LOG_COLUMNS))
    return spark.createDataFrame(full, S.MEASUREMENT_LOG)


def rate_card(spark: SparkSession):
    """Three invented prices, one per billing mode."""
    from decimal import Decimal

    rows = [
        ("cluster", Decimal("0.100000"), 1, 0),
        ("database", Decimal("0.036000"), 1, 600),
        ("gateway", Decimal("0.050000"), 3600, 3600),
    ]
    return spark.createDataFrame(rows, S.RATE_CARD)


def cycle_rows(build: int, spec: str, start_line: int = 1) -> list[dict]:
    """Rows from a compact spec such as ``A:100 9/3:4 D:50``.

    ``A`` is an apply, ``D`` a destroy and ``9/3`` case 9 in defect category 3, all approach 5;
    the runtime follows the colon.
    """
    rows = []
    for i, token in enumerate(spec.split()):
        head, runtime = token.split(":")
        row = {"line_no": start_line + i, "build": build, "test_approach": 5, "runtime_s": float(runtime)}
        if head == "A":
            row["test_tool"] = S.APPLY_TOOL
        elif head == "D":
            row["test_tool"] = S.DESTROY_TOOL
        else:
            case, category = head.split("/")
            row.update(test_tool="terraform test", test_case=int(case), defect_category=int(category))
        rows.append(row)
    return rows
