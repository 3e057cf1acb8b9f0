"""The feature table shared by training, batch scoring and the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.functions import text as tx
from adsieve.operators.cleaning import dedupe_postings
from adsieve.schemas import FEATURE_COLUMNS, HAND_FEATURES


def with_features(df: DataFrame) -> DataFrame:
    """Adds the hand features to rows holding the raw ad columns.

    Stateless and row-local: identical raw columns give identical features,
    whichever batch, file or partition holds them.
    """
    text = tx.joined_text()
    words = tx.word_count(F.col("full_description"))
    return (
        df.withColumn("full_description", text)
        .withColumn("_words", words)
        .withColumns(
            {
                "short_description": tx.short_flag(F.col("_words"), tx.SHORT_WORDS),
                "ultra_short_description": tx.short_flag(F.col("_words"), tx.ULTRA_SHORT_WORDS),
                "upper_ratio_letters": tx.uppercase_ratio(F.col("full_description")),
                "tags_ratio": tx.tag_ratio(F.col("full_description"), F.col("_words")),
                "spamwords": tx.spam_flag(F.col("full_description")),
                "upper_wc": tx.upper_word_count(F.col("full_description")),
                "nohtml_benefits": tx.no_html_list_flag(),
                "company_id": tx.company_key(F.col("company_profile")),
            }
        )
        .drop("_words")
    )


def feature_rows(df: DataFrame, extra=()) -> DataFrame:
    """Raw ad rows to the feature-table columns (plus ``extra`` leading columns)."""
    return with_features(df).select(*extra, *FEATURE_COLUMNS)


def feature_table(postings: DataFrame) -> DataFrame:
    """One feature row per posting_id; repeated exports count once."""
    return feature_rows(dedupe_postings(postings))


def hand_features(postings: DataFrame) -> DataFrame:
    """The feature table without the text, one row per posting_id.

    Copies of an ad are equal, so features come first and only narrow rows are shuffled.
    """
    return feature_rows(postings).drop("full_description").dropDuplicates(["posting_id"])


def word_count_flags(postings: DataFrame) -> DataFrame:
    words = tx.word_count(tx.joined_text())
    return postings.select(
        "posting_id",
        words.alias("words"),
        tx.short_flag(words, tx.SHORT_WORDS).alias("short_description"),
        tx.short_flag(words, tx.ULTRA_SHORT_WORDS).alias("ultra_short_description"),
    )


def labelled(df: DataFrame, label: str = "fraudulent") -> DataFrame:
    """Rows labelled 't' or 'f'; a null or other label joins neither class."""
    return df.where(F.col(label).isin("t", "f"))


def feature_class_means(features: DataFrame, feats=HAND_FEATURES) -> DataFrame:
    """Per (label, feature): non-null rows, their mean, and null rows."""
    long = labelled(features).select(
        "fraudulent",
        F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                           for f in feats))),
    )
    return long.groupBy("fraudulent", "feature").agg(
        F.count("value").alias("ads"),
        F.avg("value").alias("mean"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
