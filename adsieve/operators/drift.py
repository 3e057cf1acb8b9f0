"""How far the values of some records have moved from those of a reference set.

The reference is kept as a profile of fixed size: cut points of each feature, and the exact share of
values up to each of them.  Records are counted by the cuts they lie on or between, so counts
of any parts of the data add up, and no values are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsieve.operators import features as ft
from adsieve.sources.tables import stored

#: Cut points of a feature.  No more than one part in so many of the reference lies between two of them.
CUTS = 100
PROFILE = "feature string, cuts array<double>, shares array<double>"


def model_inputs(ads: DataFrame, *keys: str) -> DataFrame:
    """``keys``, and the model's inputs for each ad as numbers; missing values are 0."""
    values = {
        **{c: F.col(c) for c in ("short_description", "ultra_short_description", "upper_ratio_letters", "tags_ratio", "spamwords")},
        "has_company_logo": (F.col("has_company_logo") == "t").cast("int"),
        "nohtml_benefits": (F.col("nohtml_benefits") == "true").cast("int"),
    }
    return ft.with_features(ads).select(*keys, *(F.coalesce(v.cast("double"), F.lit(0.0)).alias(c) for c, v in values.items()))


def profile(values: DataFrame) -> DataFrame:
    """``(feature, cuts, shares)`` of the columns of ``values``; no rows if there are no values.

    ``shares`` holds the part of the values below the first cut, up to it, below the second, and so on, and at last 1.
    """
    values = stored(values, "reference-values")
    cuts = values.agg(*(F.percentile_approx(c, [k / CUTS for k in range(CUTS + 1)], 100 * CUTS).alias(c) for c in values.columns))
    cuts = _long(cuts, "cuts").where("cuts is not null").select("feature", F.array_distinct("cuts").alias("cuts"))
    held = count_places(values, cuts).groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("place", "records"))).alias("held"), F.sum("records").alias("all"))
    up_to = F.transform(F.sequence(F.lit(0), 2 * F.size("cuts")), lambda place: F.aggregate(
        F.map_entries("held"), F.lit(0).cast("long"), lambda total, own: total + F.when(own["key"] <= place, own["value"]).otherwise(0)) / F.col("all"))
    return cuts.join(held, "feature").select("feature", "cuts", up_to.alias("shares"))


def _long(values: DataFrame, name: str, *keys: str) -> DataFrame:
    """A row for each feature of each row."""
    each = [F.struct(F.lit(c).alias("feature"), F.col(c).alias(name)) for c in values.columns if c not in keys]
    return values.select(*keys, F.inline(F.array(*each)))


def count_places(values: DataFrame, cuts: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, feature, place, records)``: how many values lie on each cut (odd places) or between two (even ones).

    A feature without cuts has one place, 0.
    """
    # ``cuts`` has a row for each feature, of at most CUTS + 1 numbers.
    rows = _long(values, "value", *keys).join(F.broadcast(cuts.select("feature", "cuts")), "feature", "left")
    # The cuts are in order: where a value comes to stand among them tells how many are less.
    less = F.array_position(F.sort_array(F.array_append("cuts", F.col("value"))), F.col("value")) - 1
    place = (2 * less + F.array_contains("cuts", F.col("value")).cast("int")).cast("int")
    return rows.groupBy(*keys, "feature", F.coalesce(place, F.lit(0)).alias("place")).agg(F.count(F.lit(1)).alias("records"))


def drift(counts: DataFrame, reference: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, feature, records, drift)`` from the counts of ``count_places``, which may come in several parts.

    ``drift`` is the largest difference between the share of records and of the reference with a value of at most x, over all x.
    It is exact at the cuts, hence at most about ``1 / CUTS`` too low; null without a reference.
    """
    places = counts.groupBy(*keys, "feature", "place").agg(F.sum("records").alias("records"))
    own = Window.partitionBy(*keys, "feature")
    so_far = F.sum("records").over(own.orderBy("place"))
    rows = places.select(*keys, "feature", "place", "records", so_far.alias("to"), F.sum("records").over(own).alias("all"))
    rows = rows.join(F.broadcast(reference.select("feature", "shares")), "feature", "left")
    # Between two places that hold records only the reference rises, so the largest difference is at one of them.
    after = F.abs(F.col("to") / F.col("all") - F.get("shares", F.col("place")))
    before = F.abs((F.col("to") - F.col("records")) / F.col("all") - F.when(F.col("place") > 0, F.get("shares", F.col("place") - 1)).when(F.col("shares").isNotNull(), 0.0))
    return rows.groupBy(*keys, "feature").agg(F.sum("records").alias("records"), F.max(F.greatest(after, before)).alias("drift"))
