"""Category indexes and feature scaling, as plain DataFrame jobs.

These state the encodings the model's stages learn, so they can be
inspected and checked outside a fitted pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, rows) for every value of every column, null included."""
    long = df.select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols)))
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def category_indexes(df: DataFrame, cols, scratch: str | None = None) -> DataFrame:
    """Per column: values numbered 0, 1, ... by falling count, ties by value; null last.

    Value counts are aggregated first, so only distinct values are ranked.
    With ``scratch`` (a folder for one written table) the ranking is fully
    distributed (see ``global_rank``); without it one window per column
    ranks that column's distinct values in one task.
    """
    counts = value_counts(df, cols)
    order = [F.col("value").isNull().asc(), F.desc("rows"), F.col("value").asc()]
    if scratch is None:
        w = Window.partitionBy("column_name").orderBy(*order)
        return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("double"))
    ranked = global_rank(counts, "column_name", [F.col("value").isNull().alias("_null"), F.col("rows"),
                                                 F.col("value")], [True, False, True], scratch)
    return ranked.withColumn("idx", F.col("_rank").cast("double")).drop("_rank")


def global_rank(df: DataFrame, group: str, keys, ascending, scratch: str) -> DataFrame:
    """Adds ``_rank`` (0-based) within each ``group`` value, ordered by ``keys``.

    The rows are range-partitioned in rank order and written once with their
    partition number, so every later pass sees the same layout.  Rows per
    (partition, group) - one small row each - give each partition's offset;
    a window over a single partition then numbers its rows.  No task ever
    holds more than one range partition, whatever the group's size.
    """
    spark = df.sparkSession
    named = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    sort_cols = [F.col(group)] + [
        F.col(f"_k{i}").asc() if asc else F.col(f"_k{i}").desc() for i, asc in enumerate(ascending)
    ]
    n = max(1, spark.sparkContext.defaultParallelism)
    laid = (
        df.select("*", *named)
        .repartitionByRange(n, *sort_cols)
        .withColumn("_part", F.spark_partition_id())
    )
    laid.write.parquet(scratch)
    laid = spark.read.parquet(scratch)
    sizes = laid.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_part", group).orderBy(*sort_cols[1:])
    ranked = laid.join(F.broadcast(offsets), ["_part", group]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(local) - 1
    )
    return ranked.drop("_part", "_offset", *(f"_k{i}" for i in range(len(keys))))


def scale_by_deviation(df: DataFrame, features, key: str = "posting_id") -> DataFrame:
    """(key, feature, value, scaled): each value over its feature's sample deviation.

    Nulls are 0 first; a feature with zero (or undefined) deviation scales
    to 0.  The deviations are one aggregation; only those scalars reach the
    driver.
    """
    filled = df.select(key, *(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features))
    sd = filled.agg(*(F.stddev_samp(f).alias(f) for f in features)).first()
    long = filled.select(
        key, F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features)))
    )
    factor = F.create_map(
        *(x for f in features for x in (F.lit(f), F.lit(float(sd[f]) if sd[f] else 0.0)))
    )[F.col("feature")]
    scaled = F.when(factor == 0.0, F.lit(0.0)).otherwise(F.col("value") / factor)
    return long.withColumn("scaled", scaled)
