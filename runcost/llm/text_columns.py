"""Apply a function of whole texts to a text column in Arrow batches, with bounded memory."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BODY = "__body"
#: Bytes of text handed to a function at once; a single longer text is handed over alone.
SLICE_BYTES = 8 << 20


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Let Spark hand this package to its workers, once per application, in case they lack it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with this package on the workers."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts hold at most SLICE_BYTES together."""
    start, held = 0, 0
    for i, value in enumerate(batch.column(column)):
        size = value.as_buffer().size if value.is_valid else 0
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def annotate(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    added: Sequence[StructField],
    function: Callable[[list[bytes | None]], Sequence[Sequence]],
) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, then the ``added`` ones.

    ``function`` gets a list of UTF-8 texts (None for null) and returns one sequence of values per
    added column. Other columns of ``docs`` are not read, so their names cannot clash.
    """
    schema = StructType([docs.schema[c] for c in keep] + list(added))
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("binary").alias(BODY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added]
        names = [f.name for f in schema]
        for batch in batches:
            for part in slices(batch, BODY):
                values = function(part.column(BODY).to_pylist())
                new = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + new, names=names)

    return map_batches(rows, run, schema)
