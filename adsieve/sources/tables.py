"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsieve.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet dataset, under a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as an unpartitioned Parquet dataset."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The written table replaces the steps behind it, so a lost executor costs a
    reread and nothing is computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
