"""Counts in a table of fixed size, gathered over all tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adsieve.llm.batches import bound_batches, slices

SLICES = 64


def tally(df: DataFrame, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """Sum what ``count`` adds to an array of ``size`` numbers for each batch.

    Every task sums its own batches first, and the sums meet in slices; the
    driver gets one array of ``size``, whatever the number of rows.
    ``size`` is a multiple of the number of slices.
    """
    bound_batches(df)
    width = size // SLICES

    def partial(batches):
        own = np.zeros(size, dtype=np.int64)
        for batch in slices(batches):
            count(batch, own)
        for k, part in enumerate(own.reshape(SLICES, width)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "counts": pa.array([part.tobytes()], pa.binary())})

    def total(batches):
        sums = defaultdict(lambda: np.zeros(width, dtype=np.int64))
        for batch in batches:
            for k, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[k] += np.frombuffer(counts, dtype=np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()), "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})

    shape = "slice int, counts binary"
    found = np.zeros((SLICES, width), dtype=np.int64)
    for row in df.mapInArrow(partial, shape).repartition("slice").mapInArrow(total, shape).toLocalIterator():
        found[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return found.reshape(size)
