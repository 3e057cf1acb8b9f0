"""Text jobs: tokens, lemmas, tags and phrases of the history's ads, and
the phrase statistics the model's TF-IDF features are built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.functions import text as tx
from adsieve.operators import phrases as pp
from adsieve.operators.arrivals import ORDER, latest_versions
from adsieve.operators.cleaning import dedupe_postings
from adsieve.operators.partitioning import spread
from adsieve.session import work_dir
from adsieve.sources.tables import read_table, stored


def ad_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(posting_id, full_description) once per ad."""
    postings = read_table(spark, data_dir, "postings")
    texts = postings.select("posting_id", tx.joined_text().alias("full_description"))
    # Hash-partitioning by posting_id also serves the de-duplication, so this is the only shuffle.
    return dedupe_postings(spread(texts, "posting_id"))


def annotated_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.annotate(
        ad_texts(spark, data_dir),
        read_table(spark, data_dir, "lemma_forms"),
        read_table(spark, data_dir, "pos_lexicon"),
        read_table(spark, data_dir, "pos_suffixes"),
    )


def tokenize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word tokens of each ad's text, with positions."""
    ads = ad_texts(spark, data_dir).withColumn("tokens", pp.ph.tokens(F.col("full_description")))
    return pp.token_rows(ads, "tokens").withColumnRenamed("tokens", "token")


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token with its dictionary lemma (or itself)."""
    rows = pp.token_rows(annotated_ads(spark, data_dir), "tokens", "lemmas")
    return rows.select("posting_id", "pos", F.col("tokens").alias("token"), F.col("lemmas").alias("lemma"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas that are not stop words, with their original positions."""
    rows = pp.token_rows(annotated_ads(spark, data_dir), "lemmas").withColumnRenamed("lemmas", "lemma")
    return pp.remove_stopwords(rows, read_table(spark, data_dir, "stop_words"))


def pos_tag_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lemma with its part-of-speech tag."""
    rows = pp.token_rows(annotated_ads(spark, data_dir), "lemmas", "tags")
    return rows.select("posting_id", "pos", F.col("lemmas").alias("lemma"), F.col("tags").alias("tag"))


def chunk_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of the six tag patterns."""
    return pp.match_rows(annotated_ads(spark, data_dir))


def phrase_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad's phrases in text order: the model's text input."""
    return pp.phrase_lists(annotated_ads(spark, data_dir))


def written_phrase_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase lists written once and read back.

    Annotation is the costly step; the statistics read its result several
    times (counts, vocabulary, weights), so it is stored instead of recomputed,
    which also cuts the lineage a lost executor would replay.
    """
    path = work_dir(spark, "phrase_lists")
    pp.phrase_lists(annotated_ads(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _tf(spark, data_dir):
    lists = written_phrase_lists(spark, data_dir)
    return lists, stored(pp.term_frequencies(lists), "term-frequencies")


def phrase_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases with their term and document counts."""
    _, tf = _tf(spark, data_dir)
    return pp.vocabulary(tf)


def phrase_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary phrase."""
    lists, tf = _tf(spark, data_dir)
    return pp.inverse_document_frequency(pp.vocabulary(tf), lists.count())


def phrase_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each phrase in each ad."""
    lists, tf = _tf(spark, data_dir)
    idf = pp.inverse_document_frequency(pp.vocabulary(tf), lists.count())
    return pp.tf_idf(tf, idf)


def top_phrases_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty phrases found in most fake ads and in most real ads."""
    lists = written_phrase_lists(spark, data_dir)
    labels = dedupe_postings(read_table(spark, data_dir, "postings").select("posting_id", "fraudulent"))
    return pp.top_phrases_by_class(lists, labels)


def phrase_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of arriving ads and of the labelled history, with how much their shares differ."""
    text = tx.joined_text().alias("full_description")
    history = read_table(spark, data_dir, "postings").where(F.col("fraudulent").isin("t", "f"))
    history = dedupe_postings(spread(history.select("posting_id", "fraudulent", text), "posting_id"))
    arrivals = read_table(spark, data_dir, "arrivals").select("posting_id", *ORDER, text)
    latest = latest_versions(spread(arrivals, "posting_id"), carry=("full_description",))
    dictionaries = [read_table(spark, data_dir, name) for name in ("lemma_forms", "pos_lexicon", "pos_suffixes")]

    def lists(ads: DataFrame, arriving: bool, fake: Column) -> DataFrame:
        found = pp.annotate(ads.select("posting_id", "full_description", fake.alias("fake")), *dictionaries)
        return found.select(F.lit(arriving).alias("arriving"), "fake", pp.ph.phrase_list(F.col("matches")).alias("phrases"))

    both = lists(history, False, F.col("fraudulent") == "t").unionByName(lists(latest, True, F.lit(False)))
    return pp.phrase_drift(stored(both, "phrases-by-set"))


def top_tfidf_phrases_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most characteristic phrases of each ad."""
    return pp.top_phrases_per_ad(phrase_tfidf(spark, data_dir))
