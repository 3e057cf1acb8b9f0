"""Quality scores by vote of the nearest labelled texts in a latent space.

The terms of a text are three neighbouring kinds of characters (letters, capitals,
digits, blanks, marks), words that repeat the one before and lines that repeat an earlier one.  They tell
prose from tables, shouting, spam and boilerplate in any language.  Latent semantic analysis of the labelled
texts gives the space; every text is compared with all labelled ones there.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.llm.batches import map_batches, stored, utf8

#: Characters of each kind; those not listed are the last kind, bytes above ASCII are letters.
KINDS = (b"\n\r", b" \t\x0b\f", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"()[]{}<>", b"-_/:;'\"")
WIDTH = len(KINDS) + 1
TERMS = WIDTH ** 3 + 2
#: Bytes of a text that are counted at a time, and texts that are compared at a time.
SEGMENT, BLOCK = 1 << 20, 512
#: Power of the cosine that a neighbour's vote weighs.
SHARPNESS = 8


def _kind_of_byte() -> np.ndarray:
    table = np.full(256, WIDTH - 1, dtype=np.int64)
    table[128:] = 2
    for kind, own in enumerate(KINDS):
        table[list(own)] = kind
    return table


_KIND = _kind_of_byte()


def terms(text: bytes) -> np.ndarray:
    """How often each term occurs in a UTF-8 text, as roots of shares, so that length has no say."""
    found = np.zeros(TERMS)
    words = doubled = 0
    for k in range(0, len(text), SEGMENT):
        kind = _KIND[np.frombuffer(text, dtype=np.uint8, count=min(SEGMENT + 2, len(text) - k), offset=k)]
        found[:-2] += np.bincount((kind[:-2] * WIDTH + kind[1:-1]) * WIDTH + kind[2:], minlength=TERMS - 2)
        own = text[k:k + SEGMENT].split()
        words += len(own)
        doubled += sum(map(eq, own, own[1:]))
    found[:-2] /= max(1, len(text) - 2)
    lines = [line for line in text.split(b"\n") if line]
    found[-2:] = doubled / max(1, words), 1 - len(set(lines)) / max(1, len(lines))
    return np.sqrt(found)


@dataclass
class Model:
    """The way into the latent space, and the labelled texts there with their labels."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Share of the votes for label 1 among the nearest labelled texts, weighted by similarity."""
        out = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        for start in range(0, len(texts) if len(self.labels) else 0, BLOCK):
            near = _unit(np.array([terms(t) for t in texts[start:start + BLOCK]]) @ self.axes) @ self.vectors.T
            voters = min(self.voters, near.shape[1])
            best = np.argpartition(-near, voters - 1, axis=1)[:, :voters]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** SHARPNESS
            votes = weight.sum(axis=1)
            out[start:start + BLOCK] = np.where(votes > 0, (weight * self.labels[best]).sum(axis=1) / np.maximum(votes, 1e-300), out[start:start + BLOCK])
        return np.clip(out, 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def learn(counts: np.ndarray, labels: np.ndarray, axes: int = 32, voters: int = 15) -> Model:
    """Latent semantic analysis of the term vectors of labelled texts."""
    rarity = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 1
    weighed = counts * rarity
    _, found = np.linalg.eigh(weighed.T @ weighed)
    way = rarity[:, None] * found[:, ::-1][:, :axes]
    return Model(way, _unit(counts @ way), labels.astype(np.float64), voters)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 2_000) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_rows`` documents of each label are taken, spread by a hash of their id.  Null ids and labels,
    and ids that carry both labels, are left out; a repeated row votes as often as it is given.
    Without labelled texts every text scores 0.5, with one label only, that label.
    """
    known = labels.select(labels[doc_id].alias("_id"), labels[label].cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    sure = known.groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most")).where("_label = _most").drop("_most")
    picked = [sure.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(max_rows) for k in (0, 1)]
    sample = docs.select(docs[doc_id].alias("_id"), utf8(docs, text).alias("_text")).join(F.broadcast(picked[0].union(picked[1])), "_id").select("_label", "_text")

    def count(batch: pa.RecordBatch) -> dict:
        return {"label": batch.column(0), "terms": pa.array([terms(t).astype("<f4").tobytes() for t in batch.column(1).to_pylist()], pa.binary())}

    rows = map_batches(stored(sample, "labelled-texts"), count, "label int, terms binary").orderBy("terms", "label").collect()
    if not rows:
        return Model(np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0), 1)
    return learn(np.array([np.frombuffer(r["terms"], dtype="<f4") for r in rows], dtype=np.float64), np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row: 0 to 1, higher for likelier good.

    Null and empty texts have no terms and get the share of good texts among the labelled ones;
    repeated rows and null ids come back as given.  Other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "score": model.scores(batch.column(1).to_pylist())}

    return map_batches(docs.select(docs[doc_id].cast("long"), utf8(docs, text)), run, "doc_id long, score double")
