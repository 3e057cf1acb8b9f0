"""Reworded company profiles against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from adsieve.operators.aliases import company_aliases
from adsieve.plans import arrivals
from adsieve.sources.tables import read_table


def plain(profiles, counts):
    words = {p: {w.lower() for w in re.findall(r"[^\W_]+", p)} for p in profiles if p}
    words = {p: w for p, w in words.items() if w}
    left, out = set(words), set()
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {p for p in left if any(len(words[p] & words[q]) * 5 >= len(words[p] | words[q]) * 4 for q in edge)}
            left -= edge
        if len(group) > 1:
            out |= {(p, min(group), len(group), counts.get(p, 0), sum(counts.get(q, 0) for q in group)) for p in group}
    return out


def test_aliases_match_all_pairs(spark):
    # Made-up profiles: copies with words replaced, dropped, repeated or in capitals.
    draw, profiles = random.Random(3), [None, "", "...", "Éa b"]
    for _ in range(40):
        own = draw.sample([f"w{k}" for k in range(60)], draw.randint(1, 14))
        for _ in range(draw.randint(1, 5)):
            profiles.append(", ".join(own).upper() if draw.random() < 0.3 else " ".join(own + own[:1]))
            own = [w if draw.random() < 0.93 else f"x{draw.randint(0, 9)}" for w in own]
    registry = {p: k for k, p in enumerate(sorted(set(filter(None, profiles)))) if k % 3 == 0}
    got = company_aliases(spark.createDataFrame([(p,) for p in profiles], "company_profile string"),
                          spark.createDataFrame(list(registry.items()), "company_profile string, fake_ads bigint"))
    want = plain(set(profiles), registry)
    assert len(want) > 20 and {tuple(r) for r in got.collect()} == want


def test_aliases_of_the_tables(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("postings", "arrivals", "fraud_registry")]
    profiles = {r[0] for t in tables for r in t.select("company_profile").distinct().collect()}
    counts = {r.company_profile: r.fake_ads for r in tables[2].collect()}
    assert {tuple(r) for r in arrivals.company_aliases(spark, sf001).collect()} == plain(profiles, counts)
