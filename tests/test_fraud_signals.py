"""Hand-made ads with known edits, shared contacts and phrase shares.  All names and numbers are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from adsieve.operators.arrivals import ad_edits
from adsieve.operators.contacts import contact_rings
from adsieve.operators.phrases import phrase_drift
from adsieve.schemas import AD_SCHEMA

FILE = "file_name string, file_time timestamp, record_no int"


def ads(spark, rows, files=False):
    """Ads from dicts of the columns that matter; the others are null."""
    names = AD_SCHEMA.fieldNames() + (["file_name", "file_time", "record_no"] if files else [])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in AD_SCHEMA) + (", " + FILE if files else "")
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def landed(day, name, no=1, **columns):
    return {"file_name": name, "file_time": dt.datetime(2026, 4, day), "record_no": no, **columns}


def test_edits_compare_each_version_with_the_one_before(spark):
    long = "a" * 40
    history = ads(spark, [{"posting_id": 1, "title": "cook", "description": long, "fraudulent": "f"}] * 2)
    arrivals = ads(spark, [
        landed(3, "c", posting_id=1, title="Cook", description=long),
        landed(2, "b", posting_id=1, title="cook", description=long, fraudulent="t"),
        landed(4, "d", posting_id=1, title="Cook", description=long + "b", benefits=""),
        landed(1, "a", posting_id=2, title="x"),
        landed(1, "a", 2, posting_id=2, title="x"),
    ], files=True)
    got = {(r.posting_id, r.file_name, r.record_no): list(r.changed) for r in ad_edits(history, arrivals).collect()}
    assert got == {(1, "c", 1): ["title"], (1, "d", 1): ["benefits", "description"]}


def test_rings_follow_chains_of_shared_contacts(spark):
    history = ads(spark, [
        {"posting_id": 1, "company_profile": "B", "description": "call 555-0101 now", "fraudulent": "t"},
        {"posting_id": 1, "company_profile": "B", "description": "call 555-0101 now", "fraudulent": "t"},
        {"posting_id": 2, "company_profile": "C", "description": "555-0101 or Jo@Mail.example.org."},
        {"posting_id": 3, "company_profile": "D", "description": "1555-0101, 555-0101-2"},
        {"posting_id": 4, "company_profile": "", "description": "jo@mail.example.org"},
        {"posting_id": 5, "company_profile": "D", "description": None},
    ])
    arrivals = ads(spark, [landed(1, "a", posting_id=9, company_profile="A", description="x@y.org@z jo@mail.example.org")], files=True)
    got = sorted(tuple(r) for r in contact_rings(history, arrivals).collect())
    assert got == [("A", "A", 3, 0, 1), ("B", "A", 3, 1, 1), ("C", "A", 3, 0, 1)]


def test_no_shared_contact_gives_no_ring(spark):
    none = ads(spark, [])
    assert contact_rings(none, none).collect() == []


def test_drift_counts_ads_not_phrases(spark):
    lists = spark.createDataFrame([
        (False, True, ["a", "a"]), (False, False, ["a", "b"]), (False, False, []), (False, False, None), (True, False, ["a", "new"]), (True, False, ["a"]),
    ], "arriving boolean, fake boolean, phrases array<string>")
    got = {r.phrase: tuple(r)[1:] for r in phrase_drift(lists).collect()}
    assert got == {"a": (2, 2, 0.5, 1.0, 0.5, 0.5), "b": (1, 0, 0.25, 0.0, -0.25, 0.0), "new": (0, 1, 0.0, 0.5, 0.5, None)}
