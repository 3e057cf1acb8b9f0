"""Registry jobs over all arrivals taken as one batch.

They show each step of the screening rule on its own; the stream applies
the same operators file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsieve.functions import text as tx
from adsieve.operators import registry as rg
from adsieve.session import work_dir
from adsieve.sources.tables import read_table


def _batch(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "arrivals")


def _registry(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "fraud_registry").select("company_profile", "fake_ads")


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch companies the registry already counts with more than one fake ad."""
    return rg.repeat_offenders(_registry(spark, data_dir), _batch(spark, data_dir))


def exclude_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch records left for scoring once offenders' ads are dropped."""
    batch = _batch(spark, data_dir)
    offenders = rg.repeat_offenders(_registry(spark, data_dir), batch)
    return rg.exclude_offenders(batch, offenders).select("file_name", "record_no", "posting_id", "company_profile")


def bump_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offender's count plus one."""
    return rg.bump_offenders(repeat_offenders(spark, data_dir))


def accumulate_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry plus one per spam-flagged, unblocked record of each company."""
    batch = _batch(spark, data_dir)
    registry = _registry(spark, data_dir)
    offenders = rg.repeat_offenders(registry, batch)
    scored = rg.exclude_offenders(batch, offenders).withColumn("prediction", tx.spam_flag(tx.joined_text()))
    return rg.accumulate_counts(registry, rg.flagged_counts(scored))
