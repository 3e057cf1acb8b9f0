"""The approximate profiles stay within their stated error bounds."""

from __future__ import annotations

import duckdb

from adsieve.functions import text as tx
from adsieve.plans import explore
from adsieve.schemas import AD_SCHEMA
from adsieve.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = {r.column_name: r.distinct_values for r in explore.approx_distinct_profile(spark, sf001).collect()}
    con = duckdb.connect()
    cols = AD_SCHEMA.fieldNames()
    shared = ", ".join(cols)
    con.execute(f"CREATE VIEW u AS SELECT {shared} FROM '{sf001}/postings.parquet' "
                f"UNION ALL SELECT {shared} FROM '{sf001}/arrivals.parquet'")
    for c in cols:
        exact = con.execute(f"SELECT count(DISTINCT {c}) + max(({c} IS NULL)::INT) FROM u").fetchall()[0][0]
        assert abs(got[c] - exact) <= 0.05 * exact, c


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = explore.approx_length_quantiles(spark, sf001).collect()
    words = read_table(spark, sf001, "postings").select("fraudulent", tx.word_count(tx.joined_text()).alias("w"))
    groups: dict = {}
    for r in words.collect():
        groups.setdefault(r.fraudulent, []).append(r.w)
    for r in got:
        values = sorted(groups[r.fraudulent])
        n = len(values)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.words]
        assert positions, (r.fraudulent, r.q)
        assert any(abs(p - r.q * n) <= slack for p in positions) or \
            (min(positions) <= r.q * n + slack and max(positions) >= r.q * n - slack), (r.fraudulent, r.q)
    assert {(r.fraudulent, r.q) for r in got} == {(k, q) for k in groups for q in (0.1, 0.25, 0.5, 0.75, 0.9)}
