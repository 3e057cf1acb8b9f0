"""Cleaning the raw ad table: fill, de-duplicate, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.schemas import FILLED_COLUMNS, RAW_COLUMNS, UNUSED_EXPORT_FLAG


def fill_missing_text(df: DataFrame, cols=FILLED_COLUMNS, value: str = "") -> DataFrame:
    """Null becomes ``value`` in the free-text columns; other columns keep nulls."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(value, subset=present)


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop columns; unknown names are ignored."""
    return df.drop(*cols)


def clean_postings(postings: DataFrame) -> DataFrame:
    """The cleaning every job shares: drop the unused export flag, fill text."""
    return fill_missing_text(drop_columns(postings, [UNUSED_EXPORT_FLAG]))


def dedupe_postings(postings: DataFrame, key: str = "posting_id") -> DataFrame:
    """One row per key.  Rows sharing a key are exact copies, so any copy is right."""
    return postings.dropDuplicates([key])


def not_flag(c: str):
    """True unless the column is exactly 't' or 'f' (null fails)."""
    return ~F.coalesce(F.col(c).isin("t", "f"), F.lit(False))


def missing(c: str):
    return F.col(c).isNull()


# Value rules of the raw table: (rule name, predicate builder, column).
VALIDATION_RULES = (
    ("bad_label", not_flag, "fraudulent"),
    ("bad_logo", not_flag, "has_company_logo"),
    ("bad_questions", not_flag, "has_questions"),
    ("bad_telecommuting", not_flag, "telecommuting"),
    ("no_title", missing, "title"),
)


def failed_rules(rules=VALIDATION_RULES):
    """Array of the names of failed rules, in ascending order."""
    names = F.array(*(F.when(check(c), F.lit(name)) for name, check, c in rules))
    return F.array_sort(F.array_compact(names))


def raw_columns(df: DataFrame) -> DataFrame:
    """posting_id and the 18 raw ad columns, in order."""
    return df.select("posting_id", *RAW_COLUMNS)
