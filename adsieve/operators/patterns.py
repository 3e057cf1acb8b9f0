"""Combinations of categorical values that are common among fake ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.functions.text import filled

#: A pattern matches at least one fake ad in so many.
ONE_IN = 20


def fraud_patterns(postings: DataFrame, columns: tuple[str, ...], one_in: int = ONE_IN) -> DataFrame:
    """``columns`` with the values a pattern sets (null where it sets none), ads, fake_ads and fake_share.

    A value that is rare among fake ads is part of no pattern.  At most ``one_in`` values of a column are left, so ads
    shrink to few distinct combinations before all subsets of the columns are counted.
    """
    fake = (F.col("fraudulent") == "t").cast("bigint")
    ads = postings.where(F.col("fraudulent").isin("t", "f")).select(*(filled(c).alias(c) for c in columns), fake.alias("fake"))
    total = ads.agg(F.sum("fake")).first()[0] or 0
    values = ads.where("fake = 1").select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))).alias("v"))
    common: dict[str, list[str]] = {c: [] for c in columns}
    for row in values.groupBy("v.column", "v.value").count().where(F.col("count") * one_in >= total).collect():
        common[row["column"]].append(row["value"])
    told = ads.select(*(F.when(F.col(c).isin(common[c]), F.col(c)).alias(c) for c in columns), "fake")
    merged = told.groupBy(*columns).agg(F.count("*").alias("ads"), F.sum("fake").alias("fake_ads"))
    bit = {c: F.lit(1 << k) for k, c in enumerate(columns)}
    rare = sum((F.when(F.col(c).isNull(), bit[c]).otherwise(0) for c in columns), F.lit(0))
    # Every number stands for the columns that its bits name; rare values are left out of all of them.
    subsets = merged.withColumn("_rare", rare).withColumn("_set", F.explode(F.sequence(F.lit(1), F.lit((1 << len(columns)) - 1))))
    subsets = subsets.where(F.col("_set").bitwiseAND(F.col("_rare")) == 0)
    chosen = [F.when(F.col("_set").bitwiseAND(bit[c]) != 0, F.col(c)).alias(c) for c in columns]
    sums = subsets.groupBy(*chosen).agg(F.sum("ads").alias("ads"), F.sum("fake_ads").alias("fake_ads"))
    found = sums.where((F.col("fake_ads") > 0) & (F.col("fake_ads") * one_in >= total))
    return found.select(*columns, "ads", "fake_ads", (F.col("fake_ads") / F.col("ads")).alias("fake_share"))
