"""Ads per day of posting and how many carry spam wording, kept current as records arrive.

An ad counts once, by its first record.  A batch leaves behind the first record that it holds of each ad, and the first of
those counts, so no ad comes too late, a record that precedes the one counted takes its place, and the stream needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.functions import text as tx
from adsieve.sources import snapshots
from adsieve.streaming.source import start

#: An ad's first record: its place in the order of arrival, its day and whether it has spam wording.
FIRST = "posting_id bigint, first struct<seen: bigint, file_name: string, record_no: int, day: date, spam: int>"


def _first_records(records: DataFrame) -> DataFrame:
    return records.groupBy("posting_id").agg(F.min("first").alias("first"))


def count_days(records: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, seconds: int = 100):
    """Follow a stream of ``posting_id, file_name, file_time, record_no, posted_at`` and the ad's texts.

    The texts stay where they are read; only places, days and flags are shuffled and written.
    """
    first = F.struct(
        F.unix_micros("file_time").alias("seen"), "file_name", "record_no",
        F.to_date("posted_at").alias("day"), tx.spam_flag(tx.joined_text()).alias("spam"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(_first_records(batch), f"{out_root}/first", batch_id)

    return start(records.select("posting_id", first.alias("first")), handle, checkpoint, available_now, seconds)


def spam_share(spark: SparkSession, out_root: str) -> DataFrame:
    """``(day, ads, spam_ads, spam_share)`` so far; ads without a day share a row."""
    found = snapshots.read_all(spark, f"{out_root}/first", FIRST)
    found = spark.createDataFrame([], FIRST) if found is None else found
    days = _first_records(found).groupBy("first.day").agg(F.count(F.lit(1)).alias("ads"), F.sum("first.spam").cast("bigint").alias("spam_ads"))
    return days.withColumn("spam_share", F.col("spam_ads") / F.col("ads"))
