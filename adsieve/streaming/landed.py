"""Streaming jobs on raw ad files: load them with a quarantine, or screen them with a full account of each file.

Both take as many files as have landed in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.operators import registry as rg
from adsieve.operators.partitioning import spread
from adsieve.schemas import RECORD_COLUMNS
from adsieve.sources import snapshots
from adsieve.sources.raw_files import raw_file_stream, split_records
from adsieve.streaming import screening
from adsieve.streaming.source import start

def load(spark: SparkSession, landing: str, out_root: str, checkpoint: str, available_now: bool = True, seconds: int = 100,
         files_per_trigger: int = 1_000, pattern: str | None = None):
    """Append well-formed records to ``out_root/records`` and malformed ones to ``out_root/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = split_records(spread(batch, floor=1)).persist()
        try:
            bad = rows.where(F.col("reason").isNotNull())
            snapshots.write(bad.select("file_name", "record_no", "reason", "record"), f"{out_root}/quarantine", batch_id)
            good = rows.where((F.col("record_no") > 0) & F.col("reason").isNull())
            snapshots.write(good.select(*RECORD_COLUMNS), f"{out_root}/records", batch_id)
        finally:
            rows.unpersist()

    return start(raw_file_stream(spark, landing, files_per_trigger, pattern), handle, checkpoint, available_now, seconds)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    """``(file_name, record_no, reason, record)`` of all malformed records loaded so far."""
    rows = snapshots.read_all(spark, f"{out_root}/quarantine")
    return rows if rows is not None else spark.createDataFrame([], "file_name string, record_no int, reason string, record string")


def screen(spark: SparkSession, landing: str, store: str, checkpoint: str, scorer, available_now: bool = True, seconds: int = 100,
           files_per_trigger: int = 1_000, pattern: str | None = None, threshold: int = rg.THRESHOLD):
    """Set malformed records aside, block repeat offenders, score the rest and keep the registry.

    ``screening.seed`` must have committed the starting registry, and ``screening`` reports on what was done.
    """
    handle = screening.batch_handler(store, checkpoint, lambda batch: split_records(spread(batch, floor=1)), scorer, threshold)
    return start(raw_file_stream(spark, landing, files_per_trigger, pattern), handle, checkpoint, available_now, seconds)
