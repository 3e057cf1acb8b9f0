"""Ad files as raw text, split into records that are checked one by one.

Every quote opens or closes quoting, a record ends at a line feed outside quotes and
commas outside quotes separate its fields.  So a broken record keeps its own text and the
records around it stay whole.  All of it is string functions on the file's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.schemas import AD_SCHEMA, RAW_COLUMNS
from adsieve.sources import files

# A mark and a digit stand for what the text holds at that place: the mark itself, a record's end, a field's end.
MARK, END, COMMA = "\x010", "\x011", "\x012"


def raw_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1_000, pattern: str | None = None) -> DataFrame:
    """``(file_name, file_time, content)`` of the files below ``landing`` as they arrive, oldest first."""
    from adsieve.streaming.source import MAX_FILE_AGE, relative_name

    stream = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .load(f"{landing.rstrip('/')}/{pattern}" if pattern else landing)
    )
    name = relative_name(F.col("_metadata.file_path"), files.qualified(spark, landing))
    return stream.select(name.alias("file_name"), F.col("_metadata.file_modification_time").alias("file_time"), F.col("value").alias("content"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(COMMA), F.lit(",")), F.lit(MARK), F.lit(MARK[0]))


def _inner(field: Column) -> Column:
    """What stands between the first and the last character."""
    return F.substring(field, F.lit(2), F.greatest(F.length(field) - 2, F.lit(0)))


def _misquoted(field: Column) -> Column:
    """Holds a quote, but isn't wholly enclosed in quotes with inner ones doubled."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return field.contains('"') & ~(enclosed & ~F.replace(_inner(field), F.lit('""'), F.lit("")).contains('"'))


def _value(field: Column) -> Column:
    """The text of a field; null if there is none."""
    text = F.when(field.startswith('"'), F.replace(_inner(field), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(text != "", text)


def split_records(landed: DataFrame, content: str = "content") -> DataFrame:
    """One row per record of each file, with ``record_no``, ``reason``, ``record`` and the ad's columns.

    Record 0 is the header and stands for its file; a file without any line has a row with a null number.
    Empty lines are no records.  ``reason`` tells why a record is malformed: 'quotes' (a field quoted wrongly),
    'fields' (not 19 of them) or 'id' (no number of 1 to 18 digits); ``record`` is then its exact text.
    Only well-formed records have an ad.
    """
    kept = [c for c in landed.columns if c != content]
    pieces = F.split(F.replace(F.col(content), F.lit(MARK[0]), F.lit(MARK)), '"', -1)
    # Every second piece lies inside quotes.
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, p).otherwise(F.replace(F.replace(p, F.lit("\n"), F.lit(END)), F.lit(","), F.lit(COMMA))))
    lines = F.filter(F.split(F.array_join(marked, '"'), END, -1), lambda r: r != "")
    # The outer form keeps the optimizer from splitting every text twice.
    rows = landed.select(*kept, F.posexplode_outer(lines).alias("record_no", "_record"))
    rows = rows.withColumn("_fields", F.transform(F.split("_record", COMMA, -1), lambda f: F.replace(f, F.lit(MARK), F.lit(MARK[0]))))
    number = _value(F.col("_fields")[0])
    reason = (
        F.when(F.exists("_fields", _misquoted), "quotes")
        .when(F.size("_fields") != len(AD_SCHEMA), "fields")
        .when(~F.coalesce(number.rlike(r"\A[0-9]{1,18}\z"), F.lit(False)), "id")
    )
    rows = rows.withColumn("reason", F.when(F.col("record_no") > 0, reason))
    sound = (F.col("record_no") > 0) & F.col("reason").isNull()
    ad = [F.when(sound, number).cast("bigint").alias("posting_id")]
    ad += [F.when(sound, _value(F.get("_fields", F.lit(k)))).alias(c) for k, c in enumerate(RAW_COLUMNS, 1)]
    return rows.select(*kept, "record_no", "reason", F.when(F.col("reason").isNotNull(), _plain(F.col("_record"))).alias("record"), *ad)
