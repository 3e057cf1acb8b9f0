"""Companies that share contact details in their ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsieve.functions.text import company
from adsieve.operators.components import components
from adsieve.operators.registry import seed_from_history
from adsieve.sources.tables import stored

PHONE = r"(?<![0-9-])[0-9]{3}-[0-9]{4}(?![0-9-])"
# A look-ahead, so that an address may start inside the domain of the one before it.
EMAIL = r"(?<![A-Za-z0-9._%+-])(?=([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+))"


def contacts(text: Column) -> Column:
    """The distinct phone numbers and lower-cased e-mail addresses in a text."""
    emails = F.transform(F.regexp_extract_all(text, F.lit(EMAIL), F.lit(1)), F.lower)
    return F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(PHONE), F.lit(0)), emails))


def contact_rings(postings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per company of each ring: company_profile, ring, companies, fake_ads, ring_fake_ads.

    A ring is all companies connected by shared contacts, over any number of
    steps; companies are linked to contacts, never pairwise, so a contact
    that many companies use costs one link for each of them.
    """
    ads = [t.select(company("company_profile").alias("company_profile"), "description") for t in (postings, arrivals)]
    found = ads[0].unionByName(ads[1]).where(F.col("company_profile").isNotNull())
    uses = found.select("company_profile", F.explode(contacts(F.col("description"))).alias("contact")).distinct()
    node = F.sha2("company_profile", 256)
    uses = stored(uses.select("company_profile", node.alias("node"), "contact"), "contacts")
    groups = components(uses.select(F.col("node").alias("a"), F.col("contact").alias("b")))
    members = uses.select("company_profile", "node").distinct().join(groups, "node")
    members = members.join(seed_from_history(postings), "company_profile", "left")
    members = stored(members.select("company_profile", "root", F.coalesce("fake_ads", F.lit(0)).alias("fake_ads")), "ring-members")
    rings = members.groupBy("root").agg(
        F.min("company_profile").alias("ring"), F.count("*").alias("companies"), F.sum("fake_ads").alias("ring_fake_ads")
    )
    return members.join(rings.where("companies > 1"), "root").select(
        "company_profile", "ring", "companies", "fake_ads", "ring_fake_ads"
    )
