"""Toxicity scores: a linear model on character n-grams scaled by naive Bayes ratios.

Each n-gram counts once per text.  Its value is the log ratio of the share of
toxic texts that hold it to the share of other texts that do, and logistic
regression weighs those values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.llm.batches import map_batches, stored, utf8
from adsieve.llm.tally import tally

#: Lengths of the n-grams in bytes, and the size of the table they are hashed to.  Seven bytes hold the
#: start of a word with the blank before it, which tells it from the same letters inside a longer word.
ORDERS, BUCKETS = (3, 5, 7), 1 << 20
#: ASCII letters in lower case, digits and all other bytes above ASCII stay; marks and white space are blanks.
PLAIN = bytes(c if c >= 128 or chr(c) in ascii_letters + digits else 32 for c in range(256)).lower()
SEGMENT = 1 << 19
#: Log ratio below which an n-gram says too little of the label to be a feature.
LEAST_RATIO = 1.0


def _segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of neighbouring texts with blanks between them, and where each text starts; long texts span several segments."""
    edge = b" " * max(ORDERS)
    parts, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for k in range(0, max(1, len(text)), SEGMENT):
            parts.append((b"" if k else edge) + text[max(0, k - max(ORDERS) + 1):k + SEGMENT].translate(PLAIN))
            rows.append(row)
            size += len(parts[-1])
            if size >= SEGMENT:
                yield _joined(parts, rows, edge)
                parts, rows, size = [], [], 0
    if parts:
        yield _joined(parts, rows, edge)


def _joined(parts: list[bytes], rows: list[int], edge: bytes) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p) for p in parts)])[:-1]
    return np.frombuffer(b"".join([*parts, edge]), dtype=np.uint8), np.stack([starts, rows])


def grams(texts: list[bytes], keep: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, bucket)`` of the n-grams in each text, without case and marks; with ``keep`` only buckets where it is true.

    An n-gram is given once for each text and segment.
    """
    for raw, (starts, rows) in _segments(texts):
        code = raw.astype(np.uint32)
        value = np.zeros(len(code), dtype=np.uint32)
        for n in range(1, max(ORDERS) + 1):
            value = value[:len(code) - n + 1] * np.uint32(0x01000193) ^ code[n - 1:]
            if n in ORDERS:
                bucket = (value * np.uint32(0x9E3779B1 + 2 * n)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
                at = np.flatnonzero(keep[bucket]) if keep is not None else np.arange(len(bucket))
                row = rows[np.searchsorted(starts, at, side="right") - 1]
                found = np.unique(row.astype(np.int64) * BUCKETS + bucket[at])
                yield found // BUCKETS, found % BUCKETS


@dataclass
class Model:
    """Weights of the n-gram buckets, most of them zero, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        total, seen = np.full(len(texts), self.intercept), [np.empty(0, dtype=np.int64)]
        for row, bucket in grams(texts, self.weights != 0):
            seen.append(row * BUCKETS + bucket)
        found = np.unique(np.concatenate(seen))
        total += np.bincount(found // BUCKETS, self.weights[found % BUCKETS], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _regress(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; the features of a row are the ``values`` of its ``columns``."""
    size = len(values)
    weights, ahead = np.zeros(size + 1), np.zeros(size + 1)
    balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    norm = np.bincount(rows, values[columns] ** 2, len(labels)).max(initial=0) + 1
    for k in range(steps):
        score = np.bincount(rows, (ahead[:-1] * values)[columns], len(labels)) + ahead[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(score, -500, 500))) - labels)
        slope = np.append(np.bincount(columns, error[rows], size) * values + penalty * ahead[:-1], error.sum())
        new = ahead - 4 / norm * slope
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights[:-1] * values, float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 8_000, features: int = 4_096) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_rows`` rows of each label are used, spread by a hash of their
    id; the ``features`` n-grams that tell the labels apart most surely get a weight.  Null
    labels and ids, and ids that carry both labels, are left out.  Without rows of both labels every text gets the same low score.
    """
    known = labels.select(labels[doc_id].alias("_id"), labels[label].cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    sure = known.groupBy("_id").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most")).where("_label = _most").drop("_most")
    picked = [sure.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(max_rows) for k in (0, 1)]
    picked = picked[0].union(picked[1])
    sample = stored(docs.select(docs[doc_id].alias("_id"), utf8(docs, text).alias("_text")).join(F.broadcast(picked), "_id").select("_label", "_text"), "labelled-texts")

    def count(batch: pa.RecordBatch, own: np.ndarray) -> None:
        marks = batch.column(0).to_numpy(zero_copy_only=False)
        for row, bucket in grams(batch.column(1).to_pylist()):
            np.add.at(own, marks[row].astype(np.int64) * BUCKETS + bucket, 1)

    counts = tally(sample, 2 * BUCKETS, count).reshape(2, BUCKETS)
    sizes = {r["_label"]: r["count"] for r in sample.groupBy("_label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Model(np.zeros(BUCKETS), -2.0)
    shares = (counts + 1) / (np.array([[clean], [toxic]]) + 2)
    ratio = np.log(shares[1] / shares[0])
    surety = np.abs(shares[1] - shares[0]) / np.sqrt(shares[0] * (1 - np.minimum(shares[0], 0.999)) / clean + shares[1] * (1 - np.minimum(shares[1], 0.999)) / toxic)
    surety[np.abs(ratio) < LEAST_RATIO] = 0
    chosen = np.sort(np.argsort(-surety, kind="stable")[:features])
    kept = np.zeros(BUCKETS, dtype=bool)
    kept[chosen] = True

    def presence(batch: pa.RecordBatch) -> dict:
        found = [row * features + np.searchsorted(chosen, bucket) for row, bucket in grams(batch.column(1).to_pylist(), kept)]
        found = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *found]))
        held = np.split((found % features).astype("<u2"), np.searchsorted(found, np.arange(1, batch.num_rows) * features))
        return {"label": batch.column(0), "held": pa.array([h.tobytes() for h in held[:batch.num_rows]], pa.binary())}

    rows = map_batches(sample, presence, "label int, held binary").collect()
    held = [np.frombuffer(r["held"], dtype="<u2") for r in rows]
    weights, intercept = _regress(np.repeat(np.arange(len(rows)), [len(h) for h in held]), np.concatenate(held).astype(np.int64), ratio[chosen], np.array([r["label"] for r in rows]))
    table = np.zeros(BUCKETS)
    table[chosen] = weights
    return Model(table, intercept)


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row: 0 to 1, higher for likelier toxic.

    Null and empty texts get the score of a text without known n-grams; repeated rows and null ids come back as given.
    """

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "score": model.scores(batch.column(1).to_pylist())}

    return map_batches(docs.select(docs[doc_id].cast("long"), utf8(docs, text)), run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    Null and empty texts score as texts without known n-grams; each of several equal rows is judged alike.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(t or "").encode("utf-8") for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
        return batch.filter(pa.array(model.scores(texts) < threshold))

    return map_batches(docs, run, docs.schema)
