"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, personal data is
redacted, and what is left is packed.  Each stage takes ``(spark, docs, data_dir)``;
its result is written and read again as the documents of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsieve.llm import bpe, packing, pii, simhash, toxicity
from adsieve.llm.batches import stored
from adsieve.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learnt from ``labels`` does not reject; rows without text or id stay."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat an id are documents of their own if their texts differ.  Rows without an id can't be told apart and all stay.
    """
    found = simhash.near_duplicates(docs).where("doc_id is not null")
    kept = found.groupBy("root").agg(F.min(F.struct("doc_id", "version")).alias("one")).select("one.doc_id", F.col("one.version").alias("_version"))
    told = docs.withColumn("_version", simhash.version(docs))
    first = told.join(kept, ["doc_id", "_version"], "left_semi").dropDuplicates(["doc_id", "_version"])
    return first.select(docs.columns).union(docs.where("doc_id is null"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    clean = pii.redact(docs, pii.fit(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their ids, their sequence and their place in it."""
    definition = bpe.tokenizer_from_json(os.path.join(bpe.tokenizer_folder(), "byte_bpe_50k.json"))
    return packing.pack(packing.pieces(docs, definition))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
