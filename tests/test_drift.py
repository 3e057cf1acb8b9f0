"""Drift of features against a reference, on small made-up values and a resumed stream."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from adsieve.operators import drift
from adsieve.schemas import AD_SCHEMA
from adsieve.streaming import drift as stream


def _difference(a, b):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_drift_matches_a_plain_comparison(spark):
    draw = random.Random(1)
    history = [(draw.choice([0.0, draw.random()]), float(draw.random() < 0.1)) for _ in range(3_000)]
    groups = {"same": history[::7], "higher": [(x + 0.2, 1.0) for x, _ in history[::9]], "above": [(5.0, 0.0)] * 3, "below": [(-1.0, 0.5)], None: [(0.0, 0.0)]}
    rows = spark.createDataFrame([(g, *r) for g, own in groups.items() for r in own], "g string, x double, flag double")
    reference = drift.profile(spark.createDataFrame(history, "x double, flag double"))
    counts = drift.count_places(rows, reference, "g")
    got = {(r.g, r.feature): r for r in drift.drift(counts, reference, "g").collect()}
    assert len(got) == 2 * len(groups)
    for g, own in groups.items():
        for at, feature in enumerate(("x", "flag")):
            want = _difference([r[at] for r in own], [r[at] for r in history])
            assert got[g, feature].records == len(own) and want - 0.011 <= got[g, feature].drift <= want + 1e-9
    nothing = drift.profile(spark.createDataFrame([], "x double, flag double"))
    assert {r.drift for r in drift.drift(drift.count_places(rows, nothing, "g"), nothing, "g").collect()} == {None}


def test_a_resumed_stream_counts_each_file_once(spark, scratch_dir):
    # Made-up ads: the second file is the first one sent again, the third is in capitals.
    ads = spark.range(40).select(*(F.col("id").alias(f.name) if f.name == "posting_id" else F.concat(F.lit("calm words "), F.col("id").cast("string")).alias(f.name) for f in AD_SCHEMA))
    landing, out, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "checkpoint"))
    stream.keep_profile(ads.union(ads), out)
    files = {"a.csv": ads, "a-resent.csv": ads, "b.csv": ads.withColumn("description", F.upper("description"))}
    got = {}
    for name, rows in files.items():
        rows.withColumn("file_name", F.lit(name)).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # resuming without new files changes nothing
            source = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
            stream.follow(source, out, checkpoint).awaitTermination()
        before, got = got, {(r.file_name, r.feature): (r.records, r.drift) for r in stream.drift_per_file(spark, out).collect()}
        assert before.items() <= got.items()
    assert len(got) == 21 and {n for n, _ in got.values()} == {40}
    assert all(got["a.csv", f] == got["a-resent.csv", f] == (40, 0.0) for _, f in got)
    assert got["b.csv", "upper_ratio_letters"][1] == 1.0
