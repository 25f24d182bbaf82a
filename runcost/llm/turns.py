"""Rows of conversations in turn order, and digests over them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from runcost.llm.text_columns import map_batches


def turn_order(turn: Column, role: Column, text: Column) -> list[Column]:
    """Sort keys of a conversation's rows: by turn, null first, and equal turns by role and text."""
    return [turn.asc_nulls_first(), role.asc_nulls_first(), F.md5(text.cast("binary")).asc_nulls_first()]


def record_batch(rows: list, schema: StructType) -> pa.RecordBatch:
    """An Arrow batch of ``rows``, sequences of one value per field of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_type

    types: list[DataType] = [to_arrow_type(f.dataType) for f in schema]
    return pa.RecordBatch.from_arrays([pa.array(v, type=t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names=schema.names)


def digest_runs(rows: DataFrame, key: str, piece: Column, digest: str = "sha256") -> DataFrame:
    """One row per ``key``: the SHA-256, in hexadecimal, of its rows' pieces one after another.

    ``rows`` must hold each key in one partition, in order, as the operators on conversations return
    them. A null piece counts as empty.
    """
    schema = StructType([rows.schema[key], StructField(digest, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for own, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if running is None or own != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = own, hashlib.sha256()
                running.update(part.as_py() or b"")
            if done:
                yield record_batch(done, schema)
        if running is not None:
            yield record_batch([(current, running.hexdigest())], schema)

    return map_batches(rows.select(F.col(f"`{key}`"), piece.cast("binary").alias("__piece")), run, schema)
