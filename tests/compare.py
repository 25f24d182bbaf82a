"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import numpy as np

TABLES = ("measurement_log", "rate_card", "archive_files", "build_records", "schema_registry")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, (float, np.floating, Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def _full(value):
    """A value in comparable form at full precision: plain floats and ints, NaN as null."""
    if value is None:
        return None
    if isinstance(value, (float, np.floating, Decimal)):
        f = float(value)
        return None if math.isnan(f) else f
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_full(v) for v in value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def _paired(rows, digits: int) -> list[tuple]:
    """Rows at full precision, sorted on their values rounded to ``digits`` significant digits."""
    full = [tuple(_full(v) for v in row) for row in rows]
    key = lambda r: tuple((v is None, repr(_norm(v, digits))) for v in r) + tuple(repr(v) for v in r)
    return sorted(full, key=key)


def _close(x, y, rel: float) -> bool:
    """Equal values, or doubles within a relative difference of ``rel``."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    """Same columns and the same multiset of rows; doubles agree within a relative difference of
    10^-digits, so two sums that land on either side of a rounding boundary still match. Rows
    are paired by sorting on values rounded to fewer digits, then compared at full precision."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = _paired(got, digits - 3), _paired(expected, digits - 3)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, 10.0 ** -digits)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
