"""Phrase extraction and phrase statistics over a corpus of ads.

Annotation looks each token up in the dictionary tables and gathers an ad's
tokens again; phrases are then matched inside each ad's row.  Corpus statistics are aggregations over exploded phrases: per-ad
term counts first (collapsed map-side, since all of an ad's phrases sit in
one row), then per-phrase document and term counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsieve.functions import phrases as ph
from adsieve.sources.tables import stored

VOCAB_SIZE = 262_144
MIN_DOC_FREQ = 5
TOP_PHRASES = 50
TOP_PER_AD = 5


def annotate(ads: DataFrame, lemma_forms: DataFrame, pos_lexicon: DataFrame, pos_suffixes: DataFrame,
             text: str = "full_description", key: str = "posting_id") -> DataFrame:
    """Adds tokens, lemmas, tags and phrase matches to each ad row.

    Each token gets its dictionary lemma (or stays itself), and the lemma its
    tag: the lexicon's, else that of its longest known ending, else ``NN``.
    The dictionaries are joined as tables, so they can have any size; Spark
    sends small ones to the tasks and shuffles for large ones.

    Rows with an equal ``key`` must have equal texts, which are then looked up
    once.  Ads that are already partitioned by ``key`` are not shuffled.
    """
    texts = ads.select(key, text).dropDuplicates([key])
    rows = texts.select(key, F.posexplode_outer(ph.tokens(F.col(text))).alias("pos", "token"))
    forms = lemma_forms.select(F.col("form").alias("token"), F.col("lemma").alias("_lemma"))
    rows = rows.join(forms, "token", "left").withColumn("lemma", F.coalesce("_lemma", "token"))
    words = pos_lexicon.select(F.col("word").alias("lemma"), F.col("tag").alias("_word_tag"))
    rows = rows.join(words, "lemma", "left")
    lengths = suffix_lengths(pos_suffixes)
    for k in lengths:
        endings = pos_suffixes.where(F.length("suffix") == k).select(
            F.col("suffix").alias(f"_s{k}"), F.col("tag").alias(f"_t{k}"))
        rows = rows.join(endings, F.substring("lemma", -k, k) == F.col(f"_s{k}"), "left")
    tag = F.coalesce("_word_tag", *(f"_t{k}" for k in lengths), F.lit(ph.DEFAULT_TAG))
    entry = F.when(F.col("token").isNotNull(), F.struct("pos", "token", "lemma", tag.alias("tag")))
    found = rows.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_words"))
    found = found.select(key, *(F.col(f"_words.{part}").alias(f"{part}s") for part in ("token", "lemma", "tag")))
    return ph.add_phrase_matches(ads.join(found, key, "left"))


def suffix_lengths(pos_suffixes: DataFrame) -> list[int]:
    """The lengths that endings have, longest first: at most as many as a word has letters."""
    lengths = pos_suffixes.select(F.length("suffix").alias("n")).where("n > 0").distinct()
    return sorted((r["n"] for r in lengths.collect()), reverse=True)


def explode_elements(df: DataFrame, array: Column, keep=("posting_id",), name: str = "_e",
                     with_pos: bool = False) -> DataFrame:
    """One row per array element (rows with empty arrays vanish).

    Uses the outer generator and drops its null row: a plain ``explode``
    makes the optimizer add a ``size(array) > 0`` filter with the whole
    array expression copied into it, which would annotate every ad twice.
    """
    if with_pos:
        out = df.select(*keep, F.posexplode_outer(array).alias("pos", name))
    else:
        out = df.select(*keep, F.explode_outer(array).alias(name))
    return out.where(F.col(name).isNotNull())


def token_rows(annotated: DataFrame, *arrays: str) -> DataFrame:
    """One row per token: posting_id, pos and the named per-token arrays."""
    zipped = F.arrays_zip(*(F.col(a).alias(a) for a in arrays))
    return explode_elements(annotated, zipped, name="_t", with_pos=True).select(
        "posting_id", F.col("pos").cast("int"), *(F.col(f"_t.{a}").alias(a) for a in arrays)
    )


def remove_stopwords(lemma_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Lemma rows whose lemma is not a stop word (positions keep their gaps)."""
    stops = stop_words.select(F.col("word").alias("lemma"))
    kept = lemma_rows.join(stops, "lemma", "left_anti")
    return kept.select("posting_id", "pos", "lemma")


def match_rows(annotated: DataFrame) -> DataFrame:
    """One row per phrase match: posting_id, pattern, start_pos, phrase."""
    return explode_elements(annotated, F.col("matches"), name="_m").select(
        "posting_id", F.col("_m.pattern"), F.col("_m.start_pos"), F.col("_m.phrase")
    )


def phrase_lists(annotated: DataFrame) -> DataFrame:
    return annotated.select("posting_id", ph.phrase_list(F.col("matches")).alias("phrases"))


def term_frequencies(lists: DataFrame) -> DataFrame:
    """(posting_id, phrase, tf) for every phrase in an ad's list."""
    return (
        explode_elements(lists, F.col("phrases"), name="phrase")
        .groupBy("posting_id", "phrase")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def vocabulary(tf: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """phrase, term_count, doc_count; the ``vocab_size`` most frequent if there are more."""
    vocab = tf.groupBy("phrase").agg(F.sum("tf").alias("term_count"), F.count(F.lit(1)).alias("doc_count"))
    if vocab.limit(vocab_size + 1).count() > vocab_size:
        vocab = vocab.orderBy(F.desc("term_count"), "phrase").limit(vocab_size)
    return vocab


def inverse_document_frequency(vocab: DataFrame, documents: int, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """ln((n + 1) / (df + 1)) for phrases in at least ``min_doc_freq`` ads, else 0."""
    idf = F.when(
        F.col("doc_count") >= min_doc_freq,
        F.log((F.lit(documents) + 1).cast("double") / (F.col("doc_count") + 1).cast("double")),
    ).otherwise(F.lit(0.0))
    return vocab.select("phrase", "doc_count", idf.alias("idf"))


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """posting_id, phrase, tf, tfidf for phrases of the vocabulary."""
    weights = idf.select("phrase", "idf")
    return tf.join(weights, "phrase", "inner").select(
        "posting_id", "phrase", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_phrases_by_class(lists: DataFrame, labels: DataFrame, n: int = TOP_PHRASES, classes=("t", "f")) -> DataFrame:
    """Per label: the ``n`` phrases found in most of its ads, with their share.

    Each label's top-n is a distributed top-k (per-partition top-n, then one
    small merge), so no task ever holds all phrases of a label.
    """
    with_label = lists.join(labels, "posting_id", "inner").where(F.col("fraudulent").isin(*classes))
    ads_per_label = with_label.groupBy("fraudulent").agg(F.count(F.lit(1)).alias("_label_ads"))
    counts = (
        explode_elements(with_label, F.array_distinct("phrases"), keep=("fraudulent",), name="phrase")
        .groupBy("fraudulent", "phrase")
        .agg(F.count(F.lit(1)).alias("ads"))
    )
    counts = stored(counts, "phrases-by-label")
    tops = None
    for label in classes:
        top = counts.where(F.col("fraudulent") == label).orderBy(F.desc("ads"), "phrase").limit(n)
        tops = top if tops is None else tops.unionByName(top)
    rank = F.row_number().over(Window.partitionBy("fraudulent").orderBy(F.desc("ads"), "phrase"))
    return (
        tops.join(ads_per_label, "fraudulent")
        .select(
            "fraudulent",
            rank.cast("int").alias("rank"),
            "phrase",
            "ads",
            (F.col("ads") / F.col("_label_ads")).alias("share"),
        )
    )


def phrase_drift(lists: DataFrame) -> DataFrame:
    """How the share of ads holding each phrase differs between arriving ads and the history.

    ``lists`` has one row per ad: ``arriving``, ``fake`` (of the history) and
    ``phrases``.  Every phrase of either set has a row; shares of an empty set are null.
    """
    arriving = F.col("arriving")
    sizes = lists.agg(F.count_if(~arriving).alias("history"), F.count_if(arriving).alias("arriving")).first()
    counts = (
        explode_elements(lists, F.array_distinct("phrases"), keep=("arriving", "fake"), name="phrase")
        .groupBy("phrase")
        .agg(F.count_if(~arriving).alias("history_ads"), F.count_if(arriving).alias("arriving_ads"),
             F.count_if(~arriving & F.col("fake")).alias("fake_ads"))
    )
    shares = counts.withColumns({
        "history_share": F.try_divide(F.col("history_ads").cast("double"), F.lit(float(sizes["history"]))),
        "arriving_share": F.try_divide(F.col("arriving_ads").cast("double"), F.lit(float(sizes["arriving"]))),
    })
    return shares.select(
        "phrase", "history_ads", "arriving_ads", "history_share", "arriving_share",
        (F.col("arriving_share") - F.col("history_share")).alias("drift"),
        F.try_divide(F.col("fake_ads").cast("double"), F.col("history_ads").cast("double")).alias("fake_share"),
    )


def top_phrases_per_ad(tfidf: DataFrame, n: int = TOP_PER_AD) -> DataFrame:
    """Each ad's ``n`` phrases with the highest positive TF-IDF."""
    rank = F.row_number().over(Window.partitionBy("posting_id").orderBy(F.desc("tfidf"), "phrase"))
    return (
        tfidf.where(F.col("tfidf") > 0)
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= n)
        .select("posting_id", "rank", "phrase", "tfidf")
    )
