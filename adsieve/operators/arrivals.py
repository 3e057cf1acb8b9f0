"""The arrival history: versions of ads, re-sent files, merging into the history.

Arrival order is (file_time, file_name, record_no).  "Last record" is found
with a ``max`` over a struct led by those three fields, an aggregation with
map-side partial results instead of a sort of every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsieve.functions import text as tx
from adsieve.schemas import LABEL, RAW_COLUMNS, UNUSED_EXPORT_FLAG

ORDER = ("file_time", "file_name", "record_no")


def latest_versions(arrivals: DataFrame, carry=("description",)) -> DataFrame:
    """Per posting_id: its last record's position, the number of versions, and ``carry`` columns."""
    last = F.max(F.struct(*(F.col(c) for c in ORDER), *(F.col(c) for c in carry))).alias("_last")
    per_ad = arrivals.groupBy("posting_id").agg(last, F.count(F.lit(1)).alias("versions"))
    return per_ad.select(
        "posting_id",
        *(F.col(f"_last.{c}").alias(c) for c in ORDER),
        "versions",
        *(F.col(f"_last.{c}").alias(c) for c in carry),
    )


def record_fingerprint(cols) -> F.Column:
    """A 64-bit hash of one record; a null and an empty value hash differently."""
    parts = []
    for c in cols:
        parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    return F.xxhash64(*parts)


def file_fingerprints(arrivals: DataFrame, content_cols) -> DataFrame:
    """Per file: its time, record count and an order-aware hash of its records."""
    h = record_fingerprint(["record_no", *content_cols])
    return arrivals.groupBy("file_name").agg(
        F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("records"),
        F.bit_xor(h).alias("_x"),
        F.sum(h.cast("decimal(20,0)")).alias("_s"),
    )


def redelivered_files(arrivals: DataFrame) -> DataFrame:
    """Files whose records repeat an earlier file exactly: file_name, original, records.

    Files are grouped by fingerprint; within a group the first file in
    (file_time, file_name) order is the original.  Every candidate is then
    verified record by record against its original, so a hash collision can
    never report a file whose content differs.
    """
    content = [c for c in arrivals.columns if c not in ORDER]
    prints = file_fingerprints(arrivals, content)
    first = prints.groupBy("records", "_x", "_s").agg(
        F.min(F.struct("file_time", "file_name")).alias("_first")
    )
    pairs = (
        prints.join(first, ["records", "_x", "_s"])
        .where(F.col("file_name") != F.col("_first.file_name"))
        .select("file_name", F.col("_first.file_name").alias("original"), "records")
    )
    # Record-level check of each candidate against its original.
    copy = arrivals.select("file_name", "record_no", *content)
    orig = arrivals.select(
        F.col("file_name").alias("original"), "record_no", *(F.col(c).alias(f"o_{c}") for c in content)
    )
    cand = copy.join(pairs, "file_name", "inner")
    matched = cand.join(orig, ["original", "record_no"], "inner").where(
        F.expr(" AND ".join(f"({c} <=> o_{c})" for c in content))
    )
    verified = matched.groupBy("file_name", "original", "records").agg(F.count(F.lit(1)).alias("_same"))
    return verified.where(F.col("_same") == F.col("records")).select("file_name", "original", "records")


def ad_edits(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row for each arriving version of an ad that differs from the version before it.

    An ad's first version is its row in ``history``, if any; repeated rows there
    count once.  Long texts are compared by digest and spam wording is looked for
    before the versions meet, so no ad text is shuffled.  Columns: posting_id, file_name,
    record_no, changed (names of the differing columns), spam_before, spam_after.
    """
    columns = sorted(set(RAW_COLUMNS) - {LABEL, UNUSED_EXPORT_FLAG})
    content = [F.when(F.length(c) > 32, F.sha2(c, 256)).otherwise(F.col(c)).alias(c) for c in columns]
    version = F.struct(*content, tx.spam_flag(tx.joined_text()).alias("spam"))
    first = history.select("posting_id", version.alias("now")).dropDuplicates(["posting_id"])
    versions = arrivals.select("posting_id", *ORDER, version.alias("now")).unionByName(first, allowMissingColumns=True)
    # The history has no file time and sorts first.
    in_order = Window.partitionBy("posting_id").orderBy(*ORDER)
    pairs = versions.withColumn("before", F.lag("now").over(in_order)).where("before is not null")
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in columns]
    edits = pairs.withColumn("changed", F.array_compact(F.array(*differs))).where(F.size("changed") > 0)
    return edits.select(
        "posting_id", "file_name", "record_no", "changed",
        F.col("before.spam").alias("spam_before"), F.col("now.spam").alias("spam_after"),
    )


def merge_updates(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """History with each posting_id's last arrival applied; unknown ads inserted.

    ``history`` must hold one row per posting_id.  Output: posting_id, the
    18 raw columns, ``source`` ('history' or 'arrival') and ``last_file``.
    """
    latest = latest_versions(arrivals, carry=RAW_COLUMNS).select(
        "posting_id", "file_name", *(F.col(c).alias(f"a_{c}") for c in RAW_COLUMNS)
    )
    h = history.select("posting_id", *(F.col(c).alias(f"h_{c}") for c in RAW_COLUMNS))
    joined = h.join(latest, "posting_id", "full_outer")
    from_arrival = F.col("file_name").isNotNull()
    return joined.select(
        "posting_id",
        *(F.when(from_arrival, F.col(f"a_{c}")).otherwise(F.col(f"h_{c}")).alias(c) for c in RAW_COLUMNS),
        F.when(from_arrival, "arrival").otherwise("history").alias("source"),
        F.col("file_name").alias("last_file"),
    )
