"""Helpers shared by the operators: Arrow batches in tasks, tables between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from adsieve.sources import tables

#: Bytes of a batch that are worked on at a time.
SLICE = 4 << 20
#: Bytes of a batch that passes between Spark and Python.
BATCH = 8 << 20


def utf8(df: DataFrame, text: str) -> F.Column:
    """The text column as UTF-8 bytes, null as empty."""
    return F.coalesce(df[text].cast("binary"), F.lit(b""))


def bound_batches(df: DataFrame) -> None:
    """Let Spark send texts to Python in batches of about ``BATCH`` bytes.

    By default a batch takes ten thousand rows or 64 MB, which every task holds twice, in the JVM and in Python.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE`` bytes, so that Python copies of texts stay small."""
    for batch in batches:
        step = max(1, batch.num_rows * SLICE // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict | pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to Arrow batches of bounded size; it returns a batch or a dict of columns in schema order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = fn(batch)
            yield pa.RecordBatch.from_pydict(out) if isinstance(out, dict) else out

    bound_batches(df)
    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back; its Arrow batches are of bounded size."""
    bound_batches(df)
    return tables.stored(df, name)


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Scramble unsigned 64-bit values, differently for each seed."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def extended(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` with more columns, given as name and type."""
    return StructType([*df.schema.fields, *(StructField(name, DataType.fromDDL(kind)) for name, kind in columns.items())])
