"""Metric intervals, calibration and screening outcomes on small hand-made scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from adsieve.operators import registry as rg

SCORED = "label double, score double, prediction double"


def made_up_scores(n: int = 400):
    rng = np.random.default_rng(3)
    labels = rng.random(n) < 0.4
    scores = np.clip(np.round(rng.normal(0.35 + 0.3 * labels, 0.2), 2), 0, 1)
    return [(float(y), float(s), float(s > 0.5)) for y, s in zip(labels, scores)]


def test_screening_outcomes_count_every_ad_once(spark):
    registry = spark.createDataFrame([("A", 2), ("B", 1), ("", 9)], "company_profile string, fake_ads long")
    ads = spark.createDataFrame(
        [("A", 1.0, 0.0), ("A", 0.0, 1.0), ("B", 1.0, 1.0), ("", 0.0, 0.0), (None, 0.0, 0.0)],
        "company_profile string, label double, prediction double")
    found = {(r.blocked, r.predicted_fake): (r.fake_ads, r.real_ads) for r in rg.screening_outcomes(ads, registry).collect()}
    assert found == {(True, False): (1, 0), (True, True): (0, 1), (False, True): (1, 0), (False, False): (0, 2)}
