"""Feature jobs: the hand features of every ad and the shared feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.functions import text as tx
from adsieve.functions.lexicon import SPAM_PATTERNS
from adsieve.operators import cleaning as cl
from adsieve.operators import features as ft
from adsieve.session import work_dir
from adsieve.sources.tables import read_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings")


def word_count_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of the model text and the short / ultra-short flags."""
    return ft.word_count_flags(_postings(spark, data_dir))


def uppercase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ASCII capitals in the model text and the legacy word count."""
    text = tx.joined_text()
    return _postings(spark, data_dir).select(
        "posting_id",
        tx.uppercase_ratio(text).alias("upper_ratio_letters"),
        tx.upper_word_count(text).alias("upper_wc"),
    )


def markup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Angle brackets per word, and whether the ad lacks HTML lists."""
    text = tx.joined_text()
    return _postings(spark, data_dir).select(
        "posting_id",
        tx.tag_ratio(text, tx.word_count(text)).alias("tags_ratio"),
        tx.no_html_list_flag().alias("nohtml_benefits"),
    )


def spam_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for ads whose model text matches any spam pattern."""
    return _postings(spark, data_dir).select("posting_id", tx.spam_flag(tx.joined_text()).alias("spamwords"))


def spam_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real and fake ads matched by each spam pattern, in one pass.

    All twenty patterns are counted in a single aggregation whose one row is
    then unpivoted, so the cost does not grow with the lexicon's jobs.
    """
    ads = ft.labelled(_postings(spark, data_dir)).withColumn("_text", tx.joined_text()).withColumn("_lower", F.lower("_text"))
    hits = [F.col("_text" if case_sensitive else "_lower").rlike(pattern).alias(f"h{i}")
            for i, (pattern, case_sensitive) in enumerate(SPAM_PATTERNS)]
    ads = ads.select("posting_id", "fraudulent", *hits).dropDuplicates(["posting_id"])
    aggs = []
    for i in range(len(SPAM_PATTERNS)):
        hit = F.col(f"h{i}")
        aggs.append(F.count_if(hit & (F.col("fraudulent") == "f")).alias(f"r{i}"))
        aggs.append(F.count_if(hit & (F.col("fraudulent") == "t")).alias(f"k{i}"))
    row = ads.agg(*aggs)
    rows = F.array(
        *(
            F.struct(
                F.lit(pattern).alias("pattern"),
                F.col(f"r{i}").alias("real_ads"),
                F.col(f"k{i}").alias("fake_ads"),
            )
            for i, (pattern, _) in enumerate(SPAM_PATTERNS)
        )
    )
    return row.select(F.inline(rows)).withColumn(
        "fake_share", F.try_divide(F.col("fake_ads").cast("double"), (F.col("real_ads") + F.col("fake_ads")).cast("double"))
    )


def company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable company id of every non-empty profile text in history and arrivals."""
    profiles = _postings(spark, data_dir).select("company_profile").unionByName(
        read_table(spark, data_dir, "arrivals").select("company_profile")
    )
    distinct = profiles.where(F.col("company_profile") != "").distinct()
    return distinct.select("company_profile", tx.company_key(F.col("company_profile")).alias("company_id"))


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one feature row per posting_id and return the written table."""
    out = out_dir or work_dir(spark, "feature_table")
    ft.feature_table(_postings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def feature_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each hand feature for real and fake ads."""
    return ft.feature_class_means(ft.hand_features(_postings(spark, data_dir)))


def dedupe_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history with repeated exports removed and return it."""
    out = out_dir or work_dir(spark, "dedupe_postings")
    cl.dedupe_postings(_postings(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def validate_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows and quarantined rows; return (posting_id, reasons) of the latter."""
    out = out_dir or work_dir(spark, "validate_postings")
    checked = _postings(spark, data_dir).withColumn("reasons", cl.failed_rules())
    # One pass writes both outputs: rows are split by a partition column.
    (
        checked.withColumn("_valid", F.size("reasons") == 0)
        .write
        .partitionBy("_valid")
        .parquet(f"{out}/checked")
    )
    written = spark.read.parquet(f"{out}/checked")
    return written.where(~F.col("_valid")).select("posting_id", "reasons")
