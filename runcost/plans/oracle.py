"""Reference SQL of the log queries, for DuckDB, used to check the Spark plans.

Each ``sql/<query>.sql`` file holds the end of one statement; ``sql/common.sql`` holds the
shared views of the log (normalization, positions, cycles, cohorts and labels) written in plain
window-and-group SQL. :func:`reference_sql` joins them into one statement that reads the tables
``measurement_log`` and ``rate_card`` under those names.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("runcost.plans") / "sql"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "common.sql")


def reference_sql(name: str) -> str:
    """The full DuckDB statement of query ``name``."""
    common = (_SQL / "common.sql").read_text().strip()
    tail = (_SQL / f"{name}.sql").read_text().strip()
    common_body = "\n".join(line for line in common.splitlines() if not line.startswith("--"))
    if tail.upper().startswith("SELECT"):
        return f"WITH {common_body}\n{tail}"
    return f"WITH {common_body},\n{tail}"
