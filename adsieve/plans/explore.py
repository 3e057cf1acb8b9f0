"""Exploration jobs over the labelled ad history (``postings``).

They answer the project's first questions - how imbalanced are the classes,
which columns are empty, do fake ads lack a logo, how long are they - with
one or two passes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.functions import text as tx
from adsieve.operators import crosstab as ct
from adsieve.operators import patterns
from adsieve.operators import profile as pr
from adsieve.operators.cleaning import clean_postings as _clean
from adsieve.operators.cleaning import dedupe_postings
from adsieve.operators.features import labelled
from adsieve.schemas import AD_SCHEMA, CATEGORY_COLUMNS, FLAG_COLUMNS, UNUSED_EXPORT_FLAG
from adsieve.sources.tables import read_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name, position and type."""
    return pr.table_shape(_postings(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads per label value, every exported row counted."""
    return pr.class_counts(_postings(spark, data_dir))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per raw column (the unused export flag dropped)."""
    df = _postings(spark, data_dir).drop(UNUSED_EXPORT_FLAG)
    return pr.distinct_profile(df)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per raw column before cleaning (the unused export flag dropped)."""
    df = _postings(spark, data_dir).drop(UNUSED_EXPORT_FLAG)
    return pr.null_profile(df)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column over history and arrivals together."""
    shared = AD_SCHEMA.fieldNames()
    history = _postings(spark, data_dir).select(*shared)
    arrivals = read_table(spark, data_dir, "arrivals").select(*shared)
    return pr.approx_distinct_profile(history.unionByName(arrivals))


def _crosstab(spark, data_dir, row, col) -> DataFrame:
    return ct.crosstab_shares(_postings(spark, data_dir), row, col)


def fraud_by_telecommuting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label against remote work, with each label's shares."""
    return _crosstab(spark, data_dir, "fraudulent", "telecommuting")


def fraud_by_logo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label against having a company logo, with each label's shares."""
    return _crosstab(spark, data_dir, "fraudulent", "has_company_logo")


def fraud_by_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label against screening questions, with each label's shares."""
    return _crosstab(spark, data_dir, "fraudulent", "has_questions")


def logo_by_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Having a logo against screening questions, with shares per logo value."""
    return _crosstab(spark, data_dir, "has_company_logo", "has_questions")


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fake-ad rate per value of each categorical column."""
    ads = labelled(dedupe_postings(_postings(spark, data_dir)))
    return pr.fraud_by_category(ads, CATEGORY_COLUMNS)


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character lengths of title, model texts and exploration text per ad."""
    return pr.text_lengths(_postings(spark, data_dir))


def length_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix of the six text lengths and the label."""
    return pr.length_spearman(pr.text_lengths(_postings(spark, data_dir)))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate word-count deciles and quartiles per label."""
    return pr.approx_length_quantiles(_postings(spark, data_dir))


def fraud_description_examples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Full descriptions of the first ``n`` fake ads by posting_id, for review.

    Filtering before de-duplication is safe because copies are identical,
    and the top-n is taken per partition before one small merge.
    """
    fake = _postings(spark, data_dir).where(F.col("fraudulent") == "t").select("posting_id", "description")
    return dedupe_postings(fake).orderBy("posting_id").limit(n)


def profile_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company profiles that differ only in case or white space."""
    profiles = _postings(spark, data_dir).select("company_profile").unionByName(
        read_table(spark, data_dir, "arrivals").select("company_profile")
    )
    return pr.profile_variants(profiles)


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per table and rows without a company."""
    parts = [
        pr.company_counts(read_table(spark, data_dir, name), name)
        for name in ("postings", "arrivals", "fraud_registry")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def company_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads, fake ads and fake share per company in the labelled history."""
    ads = labelled(dedupe_postings(_postings(spark, data_dir)))
    return pr.company_fraud_rates(ads)


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad row without the export flag, with text nulls as empty strings."""
    return _clean(_postings(spark, data_dir))


def model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """posting_id and the model's joined ad text, one row per exported row."""
    return _postings(spark, data_dir).select("posting_id", tx.joined_text().alias("full_description"))


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of categorical values that match one fake ad in twenty or more."""
    return patterns.fraud_patterns(dedupe_postings(read_table(spark, data_dir, "postings")), (*FLAG_COLUMNS, *CATEGORY_COLUMNS))
