"""Approximate nearest neighbours by shifted Hilbert curves.

Vectors are projected to a few dimensions at random, several times, and each
projection is shifted and ordered along a Hilbert curve.  Every order is cut into
ranges; a query is compared exactly with the vectors of its own and the neighbouring
ranges, and the finds of all orders merge.

The ranges hold a fixed share of the table, because vectors without clusters have
their neighbours spread widely: work grows with queries times vectors, in blocks of bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsieve.llm.batches import stored

DIMENSIONS, BITS = 8, 4
#: Vectors or queries that meet in one task.
BLOCK = 4_096


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell coordinates below ``2**bits``."""
    axes = list(cells.astype(np.int64).T.copy())
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    place = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> level & 1
    return place


class Curves:
    """Random projections with their shifts, and the cuts between ranges, fitted to a sample."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, ranges: int) -> None:
        draw = np.random.default_rng(7)
        self.longest = longest
        self.axes = [np.linalg.qr(draw.normal(size=(sample.shape[1] + 1, min(DIMENSIONS, sample.shape[1] + 1))))[0] for _ in range(curves)]
        self.shifts = [draw.random(a.shape[1]) for a in self.axes]
        self.steps = [np.sort(self._lifted(sample, False) @ a, axis=0) for a in self.axes]
        self.cuts = [np.quantile(p, np.arange(1, ranges) / ranges) for p in self._places(sample, False)]

    def _lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors in one more dimension, where the largest inner product is the smallest angle."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors / length, np.zeros_like(length)])
        return np.hstack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - (length / self.longest) ** 2))])

    def _places(self, vectors: np.ndarray, query: bool) -> list[np.ndarray]:
        lifted, out = self._lifted(vectors, query), []
        for axes, shift, steps in zip(self.axes, self.shifts, self.steps):
            rank = np.stack([np.searchsorted(s, p) for s, p in zip(steps.T, (lifted @ axes).T)], axis=1) / (len(steps) + 1)
            out.append(hilbert(((rank + shift) / 2 * (1 << BITS)).astype(np.int64), BITS))
        return out

    def ranges(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The range of each vector (row) on each curve (column)."""
        return np.stack([np.searchsorted(c, p) for c, p in zip(self.cuts, self._places(vectors, query))], axis=1)


def _window(rows: dict[int, int], at: int, reach: int, least: int) -> list[int]:
    """The ranges that a query in range ``at`` meets: its own and ``reach`` on either side, more until they hold ``least`` rows.

    Only ranges with ``rows`` count: many copies of a vector leave the ranges behind theirs empty.
    """
    filled = sorted(rows)
    low, high = max(0, bisect_left(filled, at) - reach), min(len(filled), bisect_right(filled, at) + reach)
    while high - low < len(filled) and sum(rows[r] for r in filled[low:high]) < least:
        low, high = max(0, low - 1), min(len(filled), high + 1)
    return filled[low:high]


def _top(count: int):
    def run(table: pa.Table) -> pa.Table:
        ids, query = table["vec_id"].to_numpy(), table["query"].to_numpy()
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype="<f8").reshape(len(ids), -1)
        order = np.argsort(ids[~query], kind="stable")
        others, known = ids[~query][order], vectors[~query][order]
        found = []
        for at in range(0, int(query.sum()) if len(others) else 0, 256):
            asked = ids[query][at:at + 256]
            scores = vectors[query][at:at + 256] @ known.T
            scores[asked[:, None] == others] = -np.inf
            least = np.partition(scores, max(0, len(others) - count), axis=1)[:, max(0, len(others) - count)]
            for one, row, low in zip(asked, scores, least):
                near = np.flatnonzero((row >= low) & (row > -np.inf))
                near = near[np.argsort(-row[near], kind="stable")[:count]]
                found.append((np.full(len(near), one), others[near], row[near]))
        a, b, c = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"query_id": a, "vec_id": b, "score": c})

    return run


def nearest(vectors: DataFrame, query: Column, count: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", curves: int = 8, ranges: int = 20, reach: int = 2, sample: int = 4_096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` vectors with the largest inner product found for each query.

    Queries are the rows where ``query`` is true; every row but the query's own id is a
    candidate.  Ties go to the smaller id.  Curves are fitted to at most ``sample`` rows; all rows are indexed.
    Null or zero vectors, null ids, null or non-finite components and vectors of another than the most common length take no
    part.  Rows that repeat an id count once, with their best score.  Every query gets ``count`` others, or all if there are fewer.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[embedding].cast("array<double>").alias("v"), F.coalesce(query, F.lit(False)).alias("query"))
    rows = rows.where("vec_id is not null and v is not null").where(finite & F.exists("v", lambda x: x != 0))
    shape = "query_id long, vec_id long, score double"
    sizes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).orderBy(F.desc("rows"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == sizes["n"])
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    fitted = Curves(np.array([r["v"] for r in picked]), math.sqrt(sizes["longest"]) or 1.0, curves, ranges)

    def index(batches):
        for batch in batches:
            found = np.array(batch.column(1).flatten()).reshape(-1, sizes["n"])
            own, asked = (fitted.ranges(found, q) if len(found) else np.empty((0, curves), np.int64) for q in (False, True))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "query": batch.column(2), "vector": pa.array([v.tobytes() for v in found], pa.binary()), "own": pa.array(list(own), pa.list_(pa.int64())), "asked": pa.array(list(asked), pa.list_(pa.int64()))})

    placed = stored(rows.mapInArrow(index, "vec_id long, query boolean, vector binary, own array<long>, asked array<long>"), "curve-ranges")
    own = placed.select("vec_id", "vector", F.lit(False).alias("query"), F.posexplode("own").alias("curve", "range"))
    asked = placed.where("query").select("vec_id", "vector", "query", F.posexplode("asked").alias("curve", "at"))
    held: dict[int, dict[int, int]] = {}
    for r in own.groupBy("curve", "range").agg(F.count_distinct("vec_id").alias("ids")).collect():
        held.setdefault(r["curve"], {})[r["range"]] = r["ids"]
    # An id can be in each range once, so these are enough for ``count`` others.
    windows = [(c, at, r) for c, rows in held.items() for at in range(ranges) for r in _window(rows, at, reach, ranges * (count + 1))]
    windows = vectors.sparkSession.createDataFrame(windows, "curve int, at long, range long")
    asked = asked.join(F.broadcast(windows), ["curve", "at"]).select("vec_id", "vector", "query", "curve", "range")
    # Ranges that hold many vectors or queries, copies of one vector too, are compared part by part.
    parts = lambda df, name: df.groupBy("curve", "range").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    split = F.broadcast(parts(own, "m").join(parts(asked, "n"), ["curve", "range"]))
    deal = lambda df, mine, other: df.join(split, ["curve", "range"]).select("vec_id", "vector", "query", "curve", "range", F.pmod(F.xxhash64("vec_id", "vector"), mine).cast("int").alias(mine + "_part"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other + "_part"))
    together = deal(own, "m", "n").unionByName(deal(asked, "n", "m"))
    found = together.groupBy("curve", "range", "m_part", "n_part").applyInArrow(_top(count), shape)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
