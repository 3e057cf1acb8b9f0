"""Property tests: Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adsieve.functions import phrases as ph
from adsieve.functions import text as tx

ALPHABET = st.sampled_from(list("abcXYZ <>\n\t_-é É '!5"))
TEXTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def py_words(t: str) -> int:
    return t.count(" ") + 1


def py_upper_ratio(t: str):
    non_space = len(t.replace(" ", ""))
    return None if non_space == 0 else sum("A" <= c <= "Z" for c in t) / non_space


def py_tags(t: str) -> float:
    return (t.count("<") + t.count(">")) / py_words(t)


def py_tokens(t: str) -> list[str]:
    out = []
    for raw in t.split():
        kept = "".join(c for c in raw.lower() if c.isalpha())
        if kept:
            out.append(kept)
    return out


@SETTINGS
@given(TEXTS)
def test_text_features_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", tx.word_count(F.col("t")).alias("w"), tx.uppercase_ratio(F.col("t")).alias("u"),
        tx.tag_ratio(F.col("t"), tx.word_count(F.col("t"))).alias("g"), ph.tokens(F.col("t")).alias("k"),
    ).collect()
    for r in rows:
        t = texts[r.i]
        assert r.w == py_words(t)
        want = py_upper_ratio(t)
        assert (r.u is None and want is None) or abs(r.u - want) < 1e-12
        assert abs(r.g - py_tags(t)) < 1e-12
        assert r.k == py_tokens(t)


SPAM_WORDS = st.sampled_from(["get", "cash", "easy", "no", "recruiters", "data", "entry", "RIGHT", "NOW", "right",
                              "now", "img", "clerk", "typist", " ", "  ", "\n", "_" * 20, "x"])


@SETTINGS
@given(st.lists(st.lists(SPAM_WORDS, max_size=8).map(" ".join), min_size=1, max_size=40))
def test_spam_flag_matches_python_regex(spark, texts):
    exact = re.compile("RIGHT NOW")
    lower = re.compile(
        "six figure salary|adventur|get\\s*\\w*\\s*cash|fantastic income|your own boss|urgently|quick advancement|"
        "high earnings|earliest|img|bright future|_{40}|no\\s*\\w*\\s*recruiters|data\\s*\\w*\\s*entry|typist|"
        "click here|work from home|internet access|clerk",
        re.ASCII,
    )
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", tx.spam_flag(F.col("t")).alias("s")).collect():
        t = texts[r.i]
        assert r.s == int(bool(exact.search(t) or lower.search(t.lower())))
