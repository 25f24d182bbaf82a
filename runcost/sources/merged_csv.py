"""The merged log as a folder of comma-separated files, the form in which other tools keep it.

Every file starts with the log's header. Rows are in order of execution within a file and, by file
name, across files. Missing values read ``NA``; texts with commas or quotes are quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runcost import schema as S
from runcost.operators.positions import Running, ordered_scan

_OPTIONS = {"header": True, "nullValue": "NA", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Bits of a row's number that count rows within one block of a file.
_PLACE_BITS = 33


def write_log_csv(log: DataFrame, folder: str) -> None:
    """Write a log to ``folder``, which must not exist, as files in order of ``line_no``."""
    names = S.V3_HEADER.split(",")
    values = []
    for (column, kind), name in zip(S.V3_FIELDS, names, strict=True):
        value = F.col(column)
        values.append((F.when(~F.isnan(value), value) if isinstance(kind, T.DoubleType) else value).alias(name))
    ordered = log.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select(*values).write.options(**_OPTIONS, emptyValue="").csv(folder)


def read_log_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The log kept in ``folder``, in the layout that every report reads.

    ``line_no`` is unique and rises in file order, with gaps. ``NA`` and empty fields are null, as is a
    field that does not parse as its type; texts stay as written.
    """
    schema = T.StructType([T.StructField(name, kind) for name, kind in S.V3_FIELDS])
    rows = spark.read.schema(schema).options(**_OPTIONS, enforceSchema=True).csv(folder)
    rows = rows.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place"),
    )
    # Blocks of all files in order: one row per block, numbered in one small task.
    blocks = rows.select("_file", "_start").distinct()
    blocks = blocks.withColumn("_block", F.row_number().over(Window.orderBy("_file", "_start")).cast("long"))
    line = F.shiftleft("_block", _PLACE_BITS).bitwiseOR(F.col("_place")).alias("line_no")
    # Without the hint, every row would be shuffled by its file to meet this list, which is no longer than
    # the list of files and blocks that Spark plans the scan from.
    return rows.join(F.broadcast(blocks), ["_file", "_start"]).select(line, *[f.name for f in S.MEASUREMENT_LOG.fields[1:]])


def number_rows(log: DataFrame) -> DataFrame:
    """The log with ``seq``, each row's position among its build's rows from 1."""
    chunk = F.expr(f"line_no div {S.DEFAULT_CHUNK_ROWS}")
    numbered = ordered_scan(log, ["build"], chunk, ["line_no"], [Running("seq", "sum", F.lit(1), "prefix")])
    rest = [f.name for f in S.MEASUREMENT_LOG.fields if f.name not in ("build", "line_no")]
    return numbered.select("build", F.col("seq").cast("int").alias("seq"), "line_no", *rest)
