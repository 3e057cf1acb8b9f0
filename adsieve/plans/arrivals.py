"""Jobs over the arrival history: current versions, re-sent files, merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsieve.operators import aliases
from adsieve.operators import arrivals as ar
from adsieve.operators import contacts as rings
from adsieve.operators.cleaning import dedupe_postings, raw_columns
from adsieve.session import work_dir
from adsieve.sources import snapshots
from adsieve.sources.tables import read_table


def latest_ad_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving ad's last record and how many versions it had."""
    return ar.latest_versions(read_table(spark, data_dir, "arrivals")).select(
        "posting_id", "file_name", "record_no", "versions", "description"
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving files that repeat an earlier file's records exactly."""
    return ar.redelivered_files(read_table(spark, data_dir, "arrivals"))


def ad_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change made to an ad after it was first seen, and whether it brought in spam wording."""
    return ar.ad_edits(read_table(spark, data_dir, "postings"), read_table(spark, data_dir, "arrivals"))


def contact_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose ads share a phone number or e-mail address, directly or over other companies."""
    return rings.contact_rings(read_table(spark, data_dir, "postings"), read_table(spark, data_dir, "arrivals"))


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that appear under several, slightly reworded profiles, with their registry counts added up."""
    tables = [read_table(spark, data_dir, name).select("company_profile") for name in ("postings", "arrivals", "fraud_registry")]
    return aliases.company_aliases(tables[0].union(tables[1]).union(tables[2]), read_table(spark, data_dir, "fraud_registry"))


def merge_ad_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history with the latest arrivals upserted and return it.

    Each run commits a new snapshot under ``out_dir``; running again with the
    same files gives the same table.
    """
    out = out_dir or work_dir(spark, "merged_ads")
    history = raw_columns(dedupe_postings(read_table(spark, data_dir, "postings")))
    merged = ar.merge_updates(history, read_table(spark, data_dir, "arrivals"))
    last = snapshots.latest(spark, out)
    return spark.read.parquet(snapshots.write(merged, out, last[0] + 1 if last else 0))
