"""How far the model's inputs in each arriving file have moved from the labelled history.

The history is read once, when the stream first starts; its profile stays with the results, so all files are
held against the same one.  A batch leaves counts behind, which add up however a file's records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsieve.operators import drift
from adsieve.sources import snapshots
from adsieve.streaming.source import start

COUNTS = "file_name string, feature string, place int, records bigint"


def keep_profile(postings: DataFrame, out_root: str) -> None:
    """Store the profile of the labelled ads, unless ``out_root`` has one; repeated exports count once."""
    spark = postings.sparkSession
    if snapshots.latest(spark, f"{out_root}/profile") is None:
        # Copies of an ad are equal, so only numbers are shuffled to remove them.
        values = drift.model_inputs(postings, "posting_id").dropDuplicates(["posting_id"]).drop("posting_id")
        snapshots.write(drift.profile(values), f"{out_root}/profile", 0)


def _profile(spark: SparkSession, out_root: str) -> DataFrame:
    return snapshots.read(spark, f"{out_root}/profile", schema=drift.PROFILE)


def follow(records: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, seconds: int = 100):
    """Count the model's inputs in a stream of ads with their ``file_name``.  ``keep_profile`` must have run before."""
    reference = _profile(records.sparkSession, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(drift.count_places(drift.model_inputs(batch, "file_name"), reference, "file_name"), f"{out_root}/counts", batch_id)

    return start(records, handle, checkpoint, available_now, seconds)


def drift_per_file(spark: SparkSession, out_root: str) -> DataFrame:
    """``(file_name, feature, records, drift)`` of all files so far."""
    counts = snapshots.read_all(spark, f"{out_root}/counts", COUNTS)
    counts = spark.createDataFrame([], COUNTS) if counts is None else counts
    return drift.drift(counts, _profile(spark, out_root), "file_name")
