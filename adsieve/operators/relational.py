"""Small relational helpers the jobs share: ordered previews, unions, key sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.functions.text import company


def preview(df: DataFrame, n: int = 20, order_by: str = "posting_id") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a per-partition top-n, then one merge)."""
    return df.orderBy(order_by).limit(n)


def class_examples(df: DataFrame, col: str = "description", value: str = "t", n: int = 20,
                   label: str = "fraudulent", key: str = "posting_id") -> DataFrame:
    """Untruncated ``col`` of the first ``n`` distinct rows of one class, by key."""
    rows = df.where(F.col(label) == value).select(key, col).dropDuplicates([key])
    return rows.orderBy(key).limit(n)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_keys(df: DataFrame, key: str = "company_profile") -> DataFrame:
    """Distinct non-empty companies of a table."""
    return df.select(company(F.col(key)).alias(key)).where(F.col(key).isNotNull()).distinct()


def flagged_predictions(scored: DataFrame, exclude=(), prediction: str = "prediction",
                        key: str = "company_profile") -> DataFrame:
    """Rows predicted fraudulent whose company is known and not excluded."""
    comp = company(F.col(key))
    keep = (F.col(prediction) == 1.0) & comp.isNotNull()
    if exclude:
        keep = keep & ~comp.isin(*exclude)
    return scored.where(keep)
