"""Companies that appear under several, slightly reworded profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.functions.text import company
from adsieve.operators.components import components
from adsieve.sources.tables import stored

WORD = r"[\p{L}\p{Nd}]+"
#: Two profiles are the same company's if the words they share are this part of all their words.
SHARED, OF = 4, 5
#: 64-bit numbers that hold the marks of a set.
MARKS = 4


def _similar(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between word sets ``(id, words)`` that share enough words.

    With the words of all sets in one order, rarest first, two similar sets share one of their first few words.  Only sets that
    meet there are compared, so common words bring none together, and no pair is missed.

    Each word flips one bit of its set's marks.  Marks never differ in more bits than the sets do in words, which rules out
    nearly all other pairs where they meet, before anything is shuffled for them.
    """
    uses = sets.select("id", F.explode("words").alias("word"))
    rarity = uses.groupBy("word").agg(F.count("*").alias("sets"))
    bit = F.pmod(F.xxhash64("word"), F.lit(64 * MARKS)).cast("int")
    flips = [F.bit_xor(F.when(F.floor(bit / 64) == k, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)).otherwise(0)).alias(f"m{k}") for k in range(MARKS)]
    ranked = uses.join(rarity, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked"), *flips)
    size, marks = F.size("ranked"), [f"m{k}" for k in range(MARKS)]
    # As many as may be missing from the other set, and one more.
    first = F.slice("ranked", F.lit(1), (size - F.floor((size * SHARED + OF - 1) / OF) + 1).cast("int"))
    lists = stored(ranked.select("id", size.alias("n"), *marks, F.explode(first).alias("w")).select("id", "n", *marks, F.col("w.word").alias("word")), "rare-words")
    a, b = (lists.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("n", *marks)), F.col("id").alias(side)) for side in "ab")
    differing = " + ".join(f"bit_count({m}_a ^ {m}_b)" for m in marks)
    met = a.join(b, "word").where(f"a < b and n_a * {OF} >= n_b * {SHARED} and n_b * {OF} >= n_a * {SHARED} "
                                  f"and ({differing}) * {OF + SHARED} <= (n_a + n_b) * {OF - SHARED}").select("a", "b").distinct()
    words = [sets.select(F.col("id").alias(side), F.col("words").alias(f"words_{side}")) for side in "ab"]
    both = met.join(words[0], "a").join(words[1], "b")
    return both.where(F.size(F.array_intersect("words_a", "words_b")) * OF >= F.size(F.array_union("words_a", "words_b")) * SHARED).select("a", "b")


def company_aliases(profiles: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per profile of each company with two or more: company_profile, company, profiles, fake_ads, company_fake_ads.

    Letter case, punctuation, and the order and repetition of words make no difference.  A company is all profiles
    connected by similar wording, over any number of steps; ``company`` is its first profile in text order.
    """
    words = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all("company_profile", F.lit(WORD), F.lit(0)), F.lower)))
    known = profiles.select(company("company_profile").alias("company_profile")).where("company_profile is not null").distinct().withColumn("words", words)
    known = stored(known.where(F.size("words") > 0).withColumn("id", F.sha2(F.array_join("words", " "), 256)), "profiles")
    groups = components(_similar(known.select("id", "words").dropDuplicates(["id"])))
    counts = registry.select("company_profile", F.col("fake_ads").cast("bigint").alias("fake_ads"))
    members = known.select("company_profile", "id").join(groups, F.col("id") == F.col("node"), "left").join(counts, "company_profile", "left")
    members = stored(members.select("company_profile", F.coalesce("root", "id").alias("root"), F.coalesce("fake_ads", F.lit(0)).cast("bigint").alias("fake_ads")), "aliases")
    companies = members.groupBy("root").agg(F.min("company_profile").alias("company"), F.count("*").alias("profiles"), F.sum("fake_ads").alias("company_fake_ads"))
    return members.join(companies.where("profiles > 1"), "root").select("company_profile", "company", "profiles", "fake_ads", "company_fake_ads")
