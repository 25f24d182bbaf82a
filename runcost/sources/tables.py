"""Readers for the stored tables: the merged log, landed files, rate card and schema registry.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. Tables are read
with declared schemas so that a file written by another tool cannot change a column's type. The
merged log may instead be a folder of comma-separated files, ``measurement_log.csv``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from runcost import schema as S
from runcost.sources.merged_csv import read_log_csv

_DECLARED = {
    "measurement_log": S.MEASUREMENT_LOG,
    "archive_files": S.LANDED_FILE,
    "build_records": S.LANDED_FILE,
    "rate_card": S.RATE_CARD,
    "schema_registry": S.SCHEMA_REGISTRY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema, if it has one."""
    reader = spark.read
    declared = _DECLARED.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    try:
        return reader.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if name != "measurement_log" or error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_log_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv")
