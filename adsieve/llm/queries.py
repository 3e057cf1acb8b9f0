"""The operators applied to whole tables of a data folder, with digests of their results.

Each function takes ``(spark, data_dir)`` and returns one row for each document,
page, query vector's neighbour or packed piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.llm import bpe, collocations, hosts, interpolation, licences, neighbours, packing, pii, quality, simhash, toxicity
from adsieve.sources.tables import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _fold(folds: int) -> Column:
    """A stable fold of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes they decode to."""
    definition = bpe.tokenizer_from_ranks(os.path.join(bpe.tokenizer_folder(), "byte_bpe_50k.tiktoken"))
    found = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), definition), definition)
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document, by phrase and by covered notice."""
    found = licences.scan(read_table(spark, data_dir, "documents"))
    named = F.transform("phrases", lambda p: p["label"])
    covered = F.transform("notices", lambda n: n["label"])
    starts = F.transform("phrases", lambda p: p["start"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.coalesce(F.array_max(F.transform("notices", lambda n: n["covered"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, covered)).alias("labels"), F.least(F.lit(1.0), F.greatest(sure, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0))).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of four folds of five."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = toxicity.score(docs, toxicity.fit(docs, labels.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rule or by the reputation of its host."""
    return hosts.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, learnt from nine folds of ten."""
    found = interpolation.score(read_table(spark, data_dir, "documents"), _fold(10) != 0, _fold(10) == 1)
    return found.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.find(docs, pii.fit(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: lambda s: s["kind"] == kind  # a second parameter would be the place in the array
    counts = [F.size(F.filter("strict", of(kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of at most 1024 tokens."""
    definition = bpe.tokenizer_from_json(os.path.join(bpe.tokenizer_folder(), "byte_bpe_50k.json"))
    cut = packing.pieces(read_table(spark, data_dir, "documents"), definition)
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labels of three folds of four."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = quality.score(docs, quality.fit(docs, labels.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine(read_table(spark, data_dir, "documents"))
