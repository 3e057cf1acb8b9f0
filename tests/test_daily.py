"""Daily totals of a stream whose records arrive out of order."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from adsieve.schemas import MODEL_TEXT_COLUMNS
from adsieve.streaming import daily

SCHEMA = "posting_id bigint, file_name string, file_time timestamp, record_no int, posted_at timestamp, " + ", ".join(f"{c} string" for c in MODEL_TEXT_COLUMNS)


def _at(day, hour=0):
    return datetime(2026, 4, day, hour)


def test_late_and_repeated_records_correct_the_days(spark, scratch_dir):
    # Made-up ads; "urgently" is spam wording.
    first = [(1, "b", _at(9), 1, _at(1), "urgently"), (1, "b", _at(9), 2, _at(2), "calm"), (2, "b", _at(9), 3, None, "calm"), (3, "b", _at(9), 4, _at(2, 23), None)]
    later = [(1, "a", _at(8), 5, _at(3), "calm"), (2, "c", _at(10), 1, _at(1), "urgently"), (4, "c", _at(10), 2, _at(2), "urgently")]
    landing, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "checkpoint"))
    for rows, want in ((first, {(_at(1).date(), 1, 1), (None, 1, 0), (_at(2).date(), 1, 0)}), (later, {(_at(3).date(), 1, 0), (None, 1, 0), (_at(2).date(), 2, 1)})):
        table = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)
        table.coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # resuming without new files changes nothing
            stream = spark.readStream.schema(SCHEMA).parquet(landing)
            daily.count_days(stream, out, checkpoint).awaitTermination()
        got = Counter((r.day, r.ads, r.spam_ads) for r in daily.spam_share(spark, out).collect())
        assert got == Counter(want)
    assert not os.path.exists(os.path.join(checkpoint, "state"))  # nothing is kept for each ad between batches
