"""Contingency tables of two flag columns, with row shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_half_up(part, whole, digits: int = 2) -> Column:
    """part / whole rounded half up to ``digits`` decimals, exactly.

    Computed on integers, so 0.285 rounds to 0.29 regardless of binary
    floating-point representation; null when ``whole`` is 0.
    """
    scale = 10 ** digits
    part, whole = F.col(part).cast("long"), F.col(whole).cast("long")
    rounded = (F.lit(2 * scale) * part + whole).cast("long") / (F.lit(2) * whole)
    return F.when(whole == 0, F.lit(None).cast("double")).otherwise(
        F.floor(rounded).cast("double") / F.lit(float(scale))
    )


def crosstab(df: DataFrame, row: str, col: str, values=("f", "t")) -> DataFrame:
    """Rows per value of ``row`` (null shown as 'null'), counts per value of ``col``.

    Counts are 0 where a pair is absent; values of ``col`` outside ``values``
    are not counted.  One aggregation with conditional counts, not a pivot
    that must first discover its values.
    """
    key = f"{row}_{col}"
    return df.groupBy(F.coalesce(F.col(row), F.lit("null")).alias(key)).agg(
        *(F.count_if(F.col(col) == v).alias(v) for v in values)
    )


def crosstab_shares(df: DataFrame, row: str, col: str, values=("f", "t"), digits: int = 2) -> DataFrame:
    """``crosstab`` plus each value's share of the row, rounded half up."""
    counts = crosstab(df, row, col, values)
    counts = counts.withColumn("_n", sum((F.col(v) for v in values), F.lit(0)))
    for v in values:
        counts = counts.withColumn(f"{v}_rp", share_half_up(v, "_n", digits))
    return counts.drop("_n")
