"""Unit tests on small rows built here, odd cases included."""

from __future__ import annotations

import os

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adsieve.functions import phrases as ph
from adsieve.functions import text as tx
from adsieve.operators import crosstab as ct
from adsieve.operators import encoding as en
from adsieve.operators import phrases as pp
from adsieve.operators import registry as rg
from adsieve.operators.features import with_features
from adsieve.schemas import AD_SCHEMA, RAW_COLUMNS


def ads(spark, rows):
    """Ad rows from (profile, description, requirements, benefits) tuples."""
    full = []
    for i, (p, d, r, b) in enumerate(rows):
        values = dict.fromkeys(RAW_COLUMNS)
        values.update(company_profile=p, description=d, requirements=r, benefits=b)
        full.append((i, *(values[c] for c in RAW_COLUMNS)))
    return spark.createDataFrame(full, AD_SCHEMA)


def test_text_features_edge_cases(spark):
    rows = [
        (None, None, None, None),
        ("ACME", "Hire NOW", None, None),
        ("Co", "<b>Hi</b>", "<li>x</li>", "<ul>y</ul>"),
        (None, "ÉCOLE\nA", None, None),
    ]
    got = with_features(ads(spark, rows)).orderBy("posting_id").collect()
    assert got[0].full_description == "   "
    assert got[0].upper_ratio_letters is None
    assert got[1].upper_ratio_letters == pytest.approx(8 / 11)
    assert got[2].tags_ratio == pytest.approx(3.0)
    assert got[2].nohtml_benefits == "false"
    assert got[3].upper_ratio_letters == pytest.approx(5 / 7)
    assert all(r.upper_wc == 1 for r in got)
    assert got[0].company_id is None


@pytest.mark.parametrize(
    "words,flags", [(99, (1, 1)), (100, (1, 0)), (299, (1, 0)), (300, (0, 0))]
)
def test_short_flags_at_the_limits(spark, words, flags):
    # The three separators around empty fields add three (empty) words.
    text = " ".join(["w"] * (words - 3))
    df = ads(spark, [(None, text, None, None)])
    assert df.select(tx.word_count(tx.joined_text())).first()[0] == words
    r = with_features(df).first()
    assert (r.short_description, r.ultra_short_description) == flags


@pytest.mark.parametrize(
    "text,flag",
    [
        ("apply RIGHT NOW", 1), ("Get Easy Cash", 1), ("<IMG src>", 1), ("_" * 40, 1),
        ("apply right now", 0), ("get very easy cash", 0), ("_" * 39, 0), ("Data   Entry", 1),
    ],
)
def test_spam_flag(spark, text, flag):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.spam_flag(F.col("t"))).first()[0] == flag


def test_no_html_flag_cases(spark):
    df = spark.createDataFrame([("<ol><li>a</li></ol>", None), (None, "<ul>x</ul>"), ("<UL>", "<LI>")],
                               "benefits string, requirements string")
    got = [r[0] for r in df.select(tx.no_html_list_flag()).collect()]
    assert got == ["true", "true", "true"]


def test_company_key_is_stable_and_null_for_empty(spark):
    df = spark.createDataFrame([("Acme",), ("Acme",), ("acme",), ("",), (None,)], "p string")
    keys = [r[0] for r in df.select(tx.company_key(F.col("p"))).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2]
    assert keys[3] is None and keys[4] is None


def test_tokens_normalize_and_split_on_unicode_space(spark):
    df = spark.createDataFrame([("Work-from-home, earn $500! École's <li>ok</li>",), ("a b  \t c",)], "t string")
    got = [r[0] for r in df.select(ph.tokens(F.col("t"))).collect()]
    assert got[0] == ["workfromhome", "earn", "écoles", "liokli"]
    assert got[1] == ["a", "b", "c"]


def test_chunker_worked_example(spark):
    tags = ["VB", "JJ", "JJ", "NN", "NN", "DT", "VB", "NN", "JJ", "NN"]
    df = spark.createDataFrame([(1, [f"w{i}" for i in range(10)], tags)], "posting_id long, lemmas array<string>, tags array<string>")
    rows = pp.match_rows(ph.add_phrase_matches(df)).collect()
    counts = Counter(r.pattern for r in rows)
    assert [counts[p] for p in ph.CHUNK_PATTERNS] == [2, 1, 1, 4, 1, 1]
    by = {(r.pattern, r.start_pos): r.phrase for r in rows}
    assert by[("VB+ JJ+ NN", 0)] == "w0 w1 w2 w3"
    assert by[("NN+ NN", 3)] == "w3 w4"


def test_chunker_empty_and_single(spark):
    df = spark.createDataFrame([(1, [], []), (2, ["x"], ["NN"]), (3, ["y"], ["DT"])],
                               "posting_id long, lemmas array<string>, tags array<string>")
    got = {r.posting_id: len(r.matches) for r in ph.add_phrase_matches(df).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_tagging_prefers_lexicon_then_longest_suffix(spark):
    lem = spark.createDataFrame([("teams", "team")], "form string, lemma string")
    lex = spark.createDataFrame([("build", "VB")], "word string, tag string")
    suf = spark.createDataFrame([("able", "JJ"), ("ble", "XX"), ("ly", "RB")], "suffix string, tag string")
    df = spark.createDataFrame([(1, "teams build capable humbly ble zzz")], "posting_id long, full_description string")
    r = pp.annotate(df, lem, lex, suf).first()
    assert r.lemmas == ["team", "build", "capable", "humbly", "ble", "zzz"]
    assert r.tags == ["NN", "VB", "JJ", "RB", "XX", "NN"]


def test_idf_example(spark):
    lists = spark.createDataFrame([(1, ["a", "a", "b"]), (2, ["a", "c"]), (3, ["a", "b"])],
                                  "posting_id long, phrases array<string>")
    idf = pp.inverse_document_frequency(pp.vocabulary(pp.term_frequencies(lists)), 3, min_doc_freq=2)
    got = {r.phrase: r.idf for r in idf.collect()}
    assert got["a"] == pytest.approx(0.0)
    assert got["b"] == pytest.approx(0.2877, abs=1e-4)
    assert got["c"] == 0.0


def test_shares_round_half_up(spark):
    df = spark.createDataFrame([("x", "t")] * 57 + [("x", "f")] * 143 + [(None, "z")], "r string, c string")
    rows = {r[0]: r for r in ct.crosstab_shares(df, "r", "c").collect()}
    assert rows["x"].t_rp == 0.29 and rows["x"].f_rp == 0.72
    assert rows["null"].f_rp is None


def test_category_indexes_example(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {r.value: r.idx for r in en.category_indexes(df, ["v"]).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, None: 3.0}


def test_scaling_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 9])], "posting_id long, x double")
    got = [r.scaled for r in en.scale_by_deviation(df, ["x"]).orderBy("posting_id").collect()]
    assert got == pytest.approx([0.2705, 0.5410, 0.5410, 2.4345], abs=1e-4)


def test_registry_scenario(spark):
    """Registry {A: 2, B: 1}; two batches, then an empty one."""
    registry = spark.createDataFrame([("A", 2), ("B", 1)], "company_profile string, fake_ads long")

    def batch(rows):
        return spark.createDataFrame(rows, "company_profile string, flag int")

    def scorer(df):
        return df.withColumn("prediction", F.col("flag").cast("double"))

    b0 = batch([("A", 0), ("A", 1), ("A", 0), ("B", 1), ("C", 1), ("C", 1), ("D", 0), (None, 1), ("", 1)])
    r1, offenders, scored = rg.screen_batch(registry, b0, scorer)
    assert {r[0]: r[1] for r in r1.collect()} == {"A": 3, "B": 2, "C": 2}
    assert scored.count() == 6
    b1 = batch([("B", 0), ("B", 0), ("D", 1)])
    r2, _, scored = rg.screen_batch(r1, b1, scorer)
    assert {r[0]: r[1] for r in r2.collect()} == {"A": 3, "B": 3, "C": 2, "D": 1}
    assert scored.count() == 1
    r3, _, _ = rg.screen_batch(r2, batch([]).limit(0), scorer)
    assert {r[0]: r[1] for r in r3.collect()} == {"A": 3, "B": 3, "C": 2, "D": 1}


def test_upsert_replaces_and_inserts(spark):
    current = spark.createDataFrame([("A", 5), ("B", 1)], "company_profile string, fake_ads long")
    updates = spark.createDataFrame([("B", 7), ("C", 2)], "company_profile string, fake_ads long")
    once = rg.registry_upsert(current, updates)
    twice = rg.registry_upsert(once, updates)
    assert {r[0]: r[1] for r in once.collect()} == {"A": 5, "B": 7, "C": 2}
    assert sorted(twice.collect()) == sorted(once.collect())


def test_large_dictionaries_and_repeated_texts(spark):
    def entries(kind):
        word = F.concat(F.lit("w"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
        return spark.range(250_000).select(word.alias(kind[0]), F.lit(kind[1]).alias(kind[2]))

    lexicon, endings = entries(("word", "VB", "tag")), entries(("suffix", "JJ", "tag"))
    forms = entries(("form", "wb", "lemma"))
    ads = spark.createDataFrame([(1, "Wbc zwc zz", "a"), (1, "Wbc zwc zz", "b"), (2, "", "c"), (3, None, "d")],
                                "posting_id long, full_description string, extra string")
    rows = {r.extra: r for r in pp.annotate(ads, forms, lexicon, endings).collect()}
    assert rows["a"].lemmas == rows["b"].lemmas == ["wb", "zwc", "zz"]
    assert rows["a"].tags == rows["b"].tags == ["VB", "JJ", "NN"]
    assert rows["c"].tokens == rows["d"].tokens == []


def test_distributed_ranking_equals_window_ranking(spark, scratch_dir):
    import os

    rows = [("a", f"v{i % 37}") for i in range(500)] + [("b", f"w{i % 5}") for i in range(40)] + [("b", None)] * 3
    df = spark.createDataFrame(rows, "c string, v string").select(
        F.when(F.col("c") == "a", F.col("v")).alias("x"), F.when(F.col("c") == "b", F.col("v")).alias("y")
    )
    by_window = en.category_indexes(df, ["x", "y"]).collect()
    by_ranges = en.category_indexes(df, ["x", "y"], scratch=os.path.join(scratch_dir, "ranks")).collect()
    assert sorted(((r.column_name, r.value, r.rows, r.idx) for r in by_window), key=str) == \
        sorted(((r.column_name, r.value, r.rows, r.idx) for r in by_ranges), key=str)


def test_relational_helpers(spark):
    from adsieve.operators import relational as rl

    df = spark.createDataFrame(
        [(3, "t", "c", 1.0), (1, "t", "a", 1.0), (1, "t", "a", 1.0), (2, "f", "", 1.0), (4, "t", "b", 0.0)],
        "posting_id long, fraudulent string, company_profile string, prediction double",
    )
    assert [r.posting_id for r in rl.preview(df, 2).collect()] == [1, 1]
    assert [r.posting_id for r in rl.class_examples(df, "company_profile", n=2).collect()] == [1, 3]
    assert rl.union_all(df, df, df).count() == 15
    assert sorted(r[0] for r in rl.distinct_keys(df).collect()) == ["a", "b", "c"]
    assert sorted(r.posting_id for r in rl.flagged_predictions(df, exclude=("c",)).collect()) == [1, 1]


def test_spearman_shares_ranks_of_ties_and_gives_null_for_constants(spark):
    from adsieve.operators.profile import spearman_matrix

    rows = spark.createDataFrame([(1, 4, 7), (2, 4, 7), (2, 3, 7), (5, 1, 7)], "a int, b int, c int")
    got = {(r.col_a, r.col_b): r.rho for r in spearman_matrix(rows, ["a", "b", "c"]).collect()}
    # Ranks of a: 1, 2.5, 2.5, 4; of b: 3.5, 3.5, 2, 1.
    assert got["a", "a"] == got["b", "b"] == 1.0 and got["c", "c"] is None and got["a", "c"] is None
    assert abs(got["a", "b"] + 3.75 / 4.5) < 1e-12 and got["a", "b"] == got["b", "a"]


def test_merging_twice_gives_the_same_table(spark, sf0001, scratch_dir):
    from adsieve.plans.arrivals import merge_ad_updates

    once, again = (sorted(merge_ad_updates(spark, sf0001, f"{scratch_dir}/merged").collect(), key=str) for _ in range(2))
    assert once == again


def test_blocked_share_numbers_files_by_time_then_name(spark):
    from adsieve.operators.registry import blocked_share

    records = spark.createDataFrame([("b", 1), ("a", 1), ("a", 1), ("c", 0)], "file_name string, file_time int")
    blocked = spark.createDataFrame([("a",)], "file_name string")
    got = sorted(tuple(r) for r in blocked_share(records, blocked).collect())
    assert got == [(0, "c", 0, 1, 0, 0.0), (1, "a", 1, 2, 1, 0.5), (2, "b", 1, 1, 0, 0.0)]


def test_partitions_follow_the_size_of_what_is_read(spark, scratch_dir):
    from adsieve.operators.partitioning import cpu_partitions, estimated_bytes

    path = os.path.join(scratch_dir, "long-texts")
    spark.range(200).selectExpr("id", "repeat(sha2(cast(id as string), 512), 50) as text", "id as a", "id as b").coalesce(1).write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    texts = spark.read.parquet(path).select("id", "text")
    assert estimated_bytes(texts) >= size
    assert cpu_partitions(texts, target_bytes=size // 10, floor=1) >= 10


def test_a_long_run_of_one_word_class_is_one_phrase(spark):
    from adsieve.functions.phrases import add_phrase_matches

    rows = spark.sql("select array_repeat('word', 50000) lemmas, array_repeat('NN', 50000) tags union all select array_repeat('go', 50000), array_repeat('VB', 50000)")
    assert sorted(r[0] for r in add_phrase_matches(rows).selectExpr("size(matches)").collect()) == [0, 50001]
