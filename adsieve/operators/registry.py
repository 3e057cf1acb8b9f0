"""The per-company registry of fake ads and the screening rule for one batch.

A company is the exact, non-empty text of an ad's ``company_profile``.  The
registry holds ``(company_profile, fake_ads)``, one row per company.

Per batch, with ``R`` the registry before it:

1. offenders are the batch's companies with ``R.fake_ads > threshold``;
2. each offender gains 1, once, and none of its ads is scored;
3. every other ad that is flagged adds 1 to its company, if it has one;
4. the new registry is ``R`` plus both kinds of increment.

All steps are joins and aggregations keyed by company.  A hot company costs
one row after map-side aggregation, and the offender list - one row per
company, bounded by the batch's companies - is broadcast only after its size
is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsieve.functions.text import company

THRESHOLD = 1


def with_company(df: DataFrame, profile: str = "company_profile", out: str = "company") -> DataFrame:
    return df.withColumn(out, company(F.col(profile)))


def registry_rows(registry: DataFrame) -> DataFrame:
    """The registry as (company_profile, fake_ads) with empty keys removed."""
    return registry.select(
        company(F.col("company_profile")).alias("company_profile"), F.col("fake_ads").cast("bigint")
    ).where(F.col("company_profile").isNotNull())


def company_ad_counts(batch: DataFrame, with_file: bool = False) -> DataFrame:
    """Records per company in the batch (records without a company left out)."""
    aggs = [F.count(F.lit(1)).alias("batch_ads")]
    cols = [company(F.col("company_profile")).alias("company_profile")]
    if with_file:
        aggs.append(F.max("file_name").alias("file_name"))
        cols.append(F.col("file_name"))
    return (
        batch.select(*cols)
        .where(F.col("company_profile").isNotNull())
        .groupBy("company_profile")
        .agg(*aggs)
    )


def repeat_offenders(registry: DataFrame, batch: DataFrame, threshold: int = THRESHOLD,
                     with_file: bool = False) -> DataFrame:
    """Batch companies the registry counts above ``threshold``: profile, fake_ads, batch_ads.

    ``with_file`` adds ``file_name``, the last file of the batch holding the company's ads.
    """
    above = registry_rows(registry).where(F.col("fake_ads") > threshold)
    return above.join(company_ad_counts(batch, with_file), "company_profile", "inner")


def exclude_offenders(batch: DataFrame, offenders: DataFrame) -> DataFrame:
    """Batch records whose company is not an offender (no-company records kept)."""
    keys = offenders.select(F.col("company_profile").alias("_company"))
    tagged = batch.withColumn("_company", company(F.col("company_profile")))
    kept = tagged.join(keys, "_company", "left_anti")
    return kept.drop("_company")


def screening_outcomes(scored: DataFrame, registry: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """blocked, predicted_fake, fake_ads, real_ads: what blocking and the model each make of labelled ads.

    ``scored`` has ``company_profile``, ``label`` and ``prediction``, also for
    ads of companies that ``registry`` counts above ``threshold``.  All four
    combinations have a row.
    """
    known = registry_rows(registry).where(F.col("fake_ads") > threshold)
    known = known.select(F.col("company_profile").alias("_company"), F.lit(True).alias("_known"))
    judged = with_company(scored, out="_company").join(known, "_company", "left").select(
        F.col("_known").isNotNull().alias("blocked"), (F.col("prediction") == 1.0).alias("predicted_fake"), "label")
    combinations = scored.sparkSession.range(4).select(
        (F.col("id") >= 2).alias("blocked"), (F.col("id") % 2 == 1).alias("predicted_fake"),
        F.lit(None).cast("double").alias("label"))
    return judged.unionByName(combinations).groupBy("blocked", "predicted_fake").agg(
        F.count_if(F.col("label") == 1.0).alias("fake_ads"), F.count_if(F.col("label") == 0.0).alias("real_ads"))


def bump_offenders(offenders: DataFrame) -> DataFrame:
    """Each offender's registry value plus one, however many ads it sent."""
    return offenders.select("company_profile", (F.col("fake_ads") + 1).alias("fake_ads"))


def flagged_counts(scored: DataFrame, flag: str = "prediction") -> DataFrame:
    """Flagged records per company: (company_profile, fake_ads)."""
    return (
        scored.where(F.col(flag) == 1)
        .select(company(F.col("company_profile")).alias("company_profile"))
        .where(F.col("company_profile").isNotNull())
        .groupBy("company_profile")
        .agg(F.count(F.lit(1)).alias("fake_ads"))
    )


def accumulate_counts(registry: DataFrame, increments: DataFrame) -> DataFrame:
    """Registry values plus increments; new companies enter, others carry over."""
    both = registry_rows(registry).unionByName(increments.select("company_profile", F.col("fake_ads").cast("bigint")))
    return both.groupBy("company_profile").agg(F.sum("fake_ads").cast("bigint").alias("fake_ads"))


def registry_upsert(current: DataFrame, updates: DataFrame, key: str = "company_profile") -> DataFrame:
    """Rows of ``updates`` replace rows with the same key; the rest of ``current`` stays."""
    kept = current.select(key, "fake_ads").join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(key, "fake_ads"))


def registry_step(registry: DataFrame, offenders: DataFrame, scored: DataFrame, flag: str = "prediction") -> DataFrame:
    """(company_profile, fake_ads_before, fake_ads_after) for every company after one batch.

    Registry rows, one +1 row per offender and one +1 row per flagged record
    with a company go through a single aggregation by company, which yields
    the new registry and the change log together.  Map-side partial
    aggregation collapses a hot company's rows before the shuffle.
    """
    def file_of(df):
        return F.col("file_name") if "file_name" in df.columns else F.lit(None).cast("string")

    none = F.lit(None).cast("bigint")
    current = registry_rows(registry).select(
        "company_profile", F.col("fake_ads").alias("_before"), F.lit(0).cast("bigint").alias("_add"),
        F.lit(None).cast("string").alias("_file"),
    )
    bumps = offenders.select("company_profile", none.alias("_before"), F.lit(1).cast("bigint").alias("_add"),
                             file_of(offenders).alias("_file"))
    flagged = (
        scored.where(F.col(flag) == 1)
        .select(company(F.col("company_profile")).alias("company_profile"), file_of(scored).alias("_file"))
        .where(F.col("company_profile").isNotNull())
        .select("company_profile", none.alias("_before"), F.lit(1).cast("bigint").alias("_add"), "_file")
    )
    step = current.unionByName(bumps).unionByName(flagged).groupBy("company_profile").agg(
        F.max("_before").alias("fake_ads_before"), F.sum("_add").alias("_added"), F.max("_file").alias("file_name")
    )
    return step.select(
        "company_profile",
        "fake_ads_before",
        (F.coalesce(F.col("fake_ads_before"), F.lit(0)) + F.col("_added")).cast("bigint").alias("fake_ads_after"),
        "file_name",
    )


def screen_batch(registry: DataFrame, batch: DataFrame, scorer, threshold: int = THRESHOLD,
                 offenders: DataFrame | None = None):
    """Apply the registry rule to one batch.

    ``scorer`` maps the unblocked records to the same rows plus a numeric
    ``prediction`` (1 = flagged).  ``offenders`` may be passed in when the
    caller has already computed them.
    Returns ``(new_registry, offenders, scored)``.
    """
    step, offenders, scored = screen_step(registry, batch, scorer, threshold, offenders)
    return step.select("company_profile", F.col("fake_ads_after").alias("fake_ads")), offenders, scored


def screen_step(registry: DataFrame, batch: DataFrame, scorer, threshold: int = THRESHOLD,
                offenders: DataFrame | None = None):
    """Like ``screen_batch`` but returns the before/after table of ``registry_step``."""
    if offenders is None:
        offenders = repeat_offenders(registry, batch, threshold)
    scored = scorer(exclude_offenders(batch, offenders))
    return registry_step(registry, offenders, scored), offenders, scored


def blocked_share(records: DataFrame, blocked: DataFrame) -> DataFrame:
    """Share of each file's records that were blocked, files numbered in the order they were screened.

    ``records`` holds file_name and file_time of every record, ``blocked`` the blocked ones.
    Only one row per file is put in order.
    """
    files = records.groupBy("file_name").agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("records"))
    hits = blocked.groupBy("file_name").agg(F.count(F.lit(1)).alias("blocked"))
    number = F.row_number().over(Window.orderBy("file_time", "file_name")) - 1
    return files.join(hits, "file_name", "left").select(
        number.cast("bigint").alias("batch_id"), "file_name", "file_time", "records",
        F.coalesce("blocked", F.lit(0)).cast("bigint").alias("blocked"),
    ).withColumn("blocked_share", F.col("blocked") / F.col("records"))


def seed_from_history(postings: DataFrame) -> DataFrame:
    """Distinct fake ads per company in the labelled history."""
    fake = postings.where(F.col("fraudulent") == "t").select(
        company(F.col("company_profile")).alias("company_profile"), "posting_id"
    )
    return (
        fake.where(F.col("company_profile").isNotNull())
        .distinct()
        .groupBy("company_profile")
        .agg(F.count(F.lit(1)).alias("fake_ads"))
    )


def screen_files(registry: DataFrame, records: DataFrame, scorer, threshold: int = THRESHOLD) -> DataFrame:
    """Screen many files at once as if each were a batch of its own, oldest first.

    ``records`` carry ``file_name`` and ``file_time``.  A company's count depends on its own ads alone: it rises by the
    flagged ones until it passes ``threshold``, and by one for each file from then on.  Running sums over one
    row for each company and file therefore replace one pass for each file.  Ads of companies that are offenders from
    the start are not scored.

    Returns ``(company_profile, file_name, file_time, ads, flagged, blocked, fake_ads_before, fake_ads_after)``, one row per company and
    file; ads without a company share a row with a null company, which is never blocked and counts nothing.
    """
    known = registry_rows(registry)
    own = company(F.col("company_profile")).alias("company_profile")
    offenders = known.where(F.col("fake_ads") > threshold)
    flags = scorer(exclude_offenders(records, offenders)).where(F.col("prediction") == 1)
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    rows = records.select(own, "file_name", "file_time", one.alias("ads"), none.alias("flagged")).unionByName(
        flags.select(own, "file_name", F.lit(None).cast("timestamp").alias("file_time"), none.alias("ads"), one.alias("flagged")))
    sums = rows.groupBy("company_profile", "file_name").agg(F.max("file_time").alias("file_time"), F.sum("ads").alias("ads"), F.sum("flagged").alias("flagged"))
    told = sums.join(known.withColumnRenamed("fake_ads", "_start"), "company_profile", "left")

    order = Window.partitionBy("company_profile").orderBy("file_time", "file_name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    count = F.coalesce("_start", F.lit(0)) + F.coalesce(F.sum("flagged").over(earlier), F.lit(0))
    named = F.col("company_profile").isNotNull()
    told = told.withColumn("_count", count).withColumn("blocked", named & (F.col("_count") > threshold))
    crossed = F.min(F.when(F.col("blocked"), F.col("_count"))).over(order)
    before = F.when(F.col("blocked"), crossed + F.coalesce(F.sum(F.col("blocked").cast("bigint")).over(earlier), F.lit(0))).otherwise(F.col("_count"))
    told = told.withColumn("_before", before).withColumn("_rise", F.when(F.col("blocked"), 1).when(named, F.col("flagged")).otherwise(0))
    return told.select(
        "company_profile", "file_name", "file_time", "ads", F.when(F.col("blocked"), 0).otherwise(F.col("flagged")).cast("bigint").alias("flagged"), "blocked",
        F.when(named & (F.col("_start").isNotNull() | (F.col("_before") > 0)), F.col("_before")).cast("bigint").alias("fake_ads_before"),
        F.when(named, F.col("_before") + F.col("_rise")).cast("bigint").alias("fake_ads_after"))
