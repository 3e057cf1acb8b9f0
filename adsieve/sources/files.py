"""File-system helpers that work on any Hadoop-compatible store.

They go through the JVM's Hadoop ``FileSystem`` so that the same code runs
against a local folder, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file, used as a commit marker."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (scheme included)."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().toString())


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Give a file a name that is not taken yet."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"cannot rename {path} to {new}")


def glob_parents(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders holding files that match ``pattern``, in one listing call."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return [status.getPath().getParent().getName() for status in found]
