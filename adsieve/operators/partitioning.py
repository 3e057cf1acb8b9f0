"""Partition counts for CPU-heavy stages.

Text annotation and scoring cost far more CPU per byte than scanning, so
their input is spread over at least twice the cluster's cores, and over
more partitions as the (estimated) input grows.  A partition count given
explicitly is kept by adaptive execution, which would otherwise merge a
small shuffle into a few partitions and leave cores idle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Ads grow about a hundredfold from compressed files to rows of single words, which a task should sort in memory.
TARGET_BYTES = 2 * 1024 * 1024
MAX_PARTITIONS = 200_000
# Catalyst gives inputs that it knows nothing about the largest number there is.
UNKNOWN = 2 ** 62


def estimated_bytes(df: DataFrame) -> int:
    """Size of what the DataFrame reads, by Catalyst's estimate (no job runs); inputs of unknown size count as 0.

    The estimate of the DataFrame itself takes every text for 20 characters.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.length())]
    return sum(size for size in sizes if size < UNKNOWN)


def cpu_partitions(df: DataFrame, target_bytes: int = TARGET_BYTES, floor: int | None = None) -> int:
    """Partitions for ``df``: one per ``target_bytes``, at least ``floor`` (2 x cores by default)."""
    if floor is None:
        floor = 2 * df.sparkSession.sparkContext.defaultParallelism
    by_size = math.ceil(estimated_bytes(df) / target_bytes)
    return max(floor, min(by_size, MAX_PARTITIONS))


def spread(df: DataFrame, *keys: str, target_bytes: int = TARGET_BYTES, floor: int | None = None) -> DataFrame:
    """Repartition for CPU-heavy work, hashing by ``keys`` when given.

    With ``floor=1`` a small input is left as it is (no shuffle), which suits
    micro-batches whose fixed cost outweighs their work.
    """
    n = cpu_partitions(df, target_bytes, floor)
    if n <= 1 and not keys:
        return df
    return df.repartition(n, *keys) if keys else df.repartition(n)
