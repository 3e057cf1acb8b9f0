"""Profiling the ad tables: shape, classes, distinct values, nulls, lengths.

Each profile takes a fixed number of passes over the data whatever the
column count: per-column statistics are computed in one aggregation (or one
unpivot feeding one aggregation), never one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsieve.functions import text as tx
from adsieve.schemas import EXPLORE_TEXT_COLUMNS, FILLED_COLUMNS, MODEL_TEXT_COLUMNS
from adsieve.sources.tables import stored


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, row and column counts."""
    columns = F.array(
        *(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        )
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.inline(columns),
        F.col("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    )


def class_counts(df: DataFrame, label: str = "fraudulent") -> DataFrame:
    """Rows per label value; null is a value of its own."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("ads"))


def _as_long(df: DataFrame, cols) -> DataFrame:
    """(column_name, value) rows with every value cast to string."""
    return df.select(
        F.inline(
            F.array(
                *(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols)
            )
        )
    )


def distinct_profile(df: DataFrame, cols=None) -> DataFrame:
    """Exact distinct values per column; null counts as one value when present.

    One unpivot, one distinct, one count: map-side partial aggregation drops
    repeated values (flags, hot companies) before the shuffle, and long texts
    are shuffled as their digests.
    """
    cols = list(cols or df.columns)
    digest = F.when(F.length("value") > 64, F.sha2("value", 256)).otherwise(F.col("value"))
    pairs = _as_long(df, cols).select("column_name", digest.alias("value")).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def null_profile(df: DataFrame, cols=None) -> DataFrame:
    """Nulls per column, in one aggregation; empty strings are not null."""
    cols = list(cols or df.columns)
    counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in cols))
    return counts.select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols)))
    )


def approx_distinct_profile(df: DataFrame, cols=None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct values per column, null counting as one.

    Values are unpivoted to (column_name, value) and sketched per column:
    partial aggregation keeps one fixed-size sketch per column and task, so
    only sketches cross the shuffle, whatever the row count.
    """
    cols = list(cols or df.columns)
    return (
        _as_long(df, cols)
        .groupBy("column_name")
        .agg(
            F.approx_count_distinct("value", rsd).alias("_d"),
            F.max(F.col("value").isNull().cast("int")).alias("_n"),
        )
        .select("column_name", (F.col("_d") + F.col("_n")).cast("bigint").alias("distinct_values"))
    )


def text_lengths(postings: DataFrame) -> DataFrame:
    """Character lengths of title, the four model texts and the exploration text."""
    explore = tx.joined_text(EXPLORE_TEXT_COLUMNS)
    filled = {c: tx.filled(c) for c in FILLED_COLUMNS}
    return postings.select(
        "posting_id",
        "fraudulent",
        F.length("title").alias("title_len"),
        *(F.length(filled[c]).alias(f"{c}_len") for c in MODEL_TEXT_COLUMNS),
        F.length(explore).alias("full_description_len"),
    )


LENGTH_VARIABLES = (
    "title_len",
    "company_profile_len",
    "description_len",
    "requirements_len",
    "benefits_len",
    "full_description_len",
    "label",
)


def mean_ranks(df: DataFrame, cols) -> DataFrame:
    """``df`` with each column replaced by its rank, ties sharing their mean rank.

    All columns are counted by value in one pass, so what is ordered and joined back is
    one row per column and distinct value, however many rows share it.
    """
    cols = list(cols)
    df = stored(df, "values")
    values = df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_value")) for c in cols))).alias("v"))
    counts = values.groupBy("v._col", "v._value").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_col").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(before), F.lit(0))
    ranks = stored(counts.select("_col", "_value", (below + (F.col("_n") + 1) / 2).alias("_rank")), "ranks")
    for c in cols:
        own = ranks.where(F.col("_col") == c).select("_value", "_rank")
        df = df.join(own, df[c].cast("double") == own["_value"]).withColumn(c, F.col("_rank")).drop("_value", "_rank")
    return df


def spearman_matrix(df: DataFrame, cols) -> DataFrame:
    """Spearman rank correlation of ``cols`` as (col_a, col_b, rho) rows.

    For variables with few distinct values, such as lengths and flags.  A
    pair with a constant variable, the variable itself included, gives null.
    """
    cols = list(cols)
    ranks = mean_ranks(df.select(*cols), cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]

    def correlation(a: str, b: str):
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    row = ranks.agg(*(correlation(a, b).alias(f"{a}|{b}") for a, b in pairs), *(F.count_distinct(c).alias(c) for c in cols))

    def rho(a: str, b: str):
        known = F.lit(1.0) if a == b else F.col(f"{a}|{b}" if (a, b) in pairs else f"{b}|{a}")
        return F.when((F.col(a) > 1) & (F.col(b) > 1), known)

    return row.select(F.inline(F.array(*(
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), rho(a, b).alias("rho")) for a in cols for b in cols))))


def length_spearman(lengths: DataFrame) -> DataFrame:
    """Spearman matrix of the six lengths and the 0/1 label over complete rows."""
    rows = lengths.where(F.col("fraudulent").isin("t", "f")).withColumn(
        "label", F.when(F.col("fraudulent") == "t", 1).otherwise(0)
    )
    rows = rows.dropna(subset=list(LENGTH_VARIABLES))
    return spearman_matrix(rows, LENGTH_VARIABLES)


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_length_quantiles(postings: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate word-count quantiles per label (null label as its own group).

    ``percentile_approx`` merges fixed-size sketches, so a hot label costs no
    more than a cold one.  Rank error is at most n / accuracy.
    """
    words = tx.word_count(tx.joined_text())
    per_label = postings.groupBy("fraudulent").agg(
        F.percentile_approx(words, list(quantiles), accuracy).alias("_w")
    )
    qs = F.array(*(F.lit(q) for q in quantiles))
    return per_label.select(
        "fraudulent",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_w").alias("words"))),
    ).select("fraudulent", F.col("q").cast("double"), F.col("words").cast("int"))


def fraud_by_category(distinct_labelled: DataFrame, cols) -> DataFrame:
    """Ads, fake ads and fake share per value of each categorical column."""
    long = distinct_labelled.select(
        "fraudulent",
        F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols))),
    )
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(F.col("fraudulent") == "t").alias("fake_ads"),
    ).withColumn("fake_share", F.col("fake_ads") / F.col("ads"))


def profile_normal_form(profile) -> "F.Column":
    """Lower case, runs of spaces, tabs and line breaks as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(profile), r"[ \t\n\r]+", " "))


def profile_variants(profiles: DataFrame) -> DataFrame:
    """Normal forms reached by two or more exact profile texts.

    ``profiles`` holds one ``company_profile`` column, one row per ad.
    """
    p = profiles.where(F.col("company_profile").isNotNull() & (F.col("company_profile") != ""))
    return (
        p.groupBy(profile_normal_form(F.col("company_profile")).alias("_norm"))
        .agg(
            F.min("company_profile").alias("first_text"),
            F.count_distinct("company_profile").alias("variants"),
            F.count(F.lit(1)).alias("ads"),
        )
        .where(F.col("variants") >= 2)
        .select("first_text", "variants", "ads")
    )


def company_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct companies and rows without one, for one table."""
    comp = tx.company(F.col("company_profile"))
    return df.agg(
        F.count_distinct(comp).alias("companies"),
        F.count_if(comp.isNull()).alias("no_profile_rows"),
    ).select(F.lit(table_name).alias("table_name"), "companies", "no_profile_rows")


def company_fraud_rates(distinct_labelled: DataFrame) -> DataFrame:
    """Ads, fake ads and fake share per company; ads without one form a null group."""
    return (
        distinct_labelled.groupBy(tx.company(F.col("company_profile")).alias("company_profile"))
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.count_if(F.col("fraudulent") == "t").alias("fake_ads"),
        )
        .withColumn("fake_share", F.col("fake_ads") / F.col("ads"))
    )
