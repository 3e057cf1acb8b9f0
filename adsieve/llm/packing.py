"""Packing of documents into training sequences by bin completion.

Only the lengths matter for the packing, and there are no more lengths than
the capacity.  The corpus is therefore counted by length, one small search
decides how often each filling is used, and the pieces are dealt to the places
of their length by their number within it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsieve.llm.batches import extended, map_batches, stored, utf8
from adsieve.llm.bpe import codec

Filling = tuple[tuple[int, ...], int]


def pieces(docs: DataFrame, definition: str, capacity: int = 1024, end: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids and the ``end`` id, cut where they exceed ``capacity``.

    The first piece of a cut document takes what is left over, all others are
    full.  Null and empty texts are one piece holding ``end`` alone.
    """

    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("row", "piece", "start", "length", "ids")}
        close = np.array([end], dtype="<u4").tobytes()
        for row, ids in enumerate(codec(definition).encode([t.decode("utf-8", "replace") for t in batch.column(1).to_pylist()])):
            ids += close
            stop, start, piece = (len(ids) // 4 - 1) % capacity + 1, 0, 0
            while start < len(ids) // 4:
                for key, value in zip(out, (row, piece, start, stop - start, ids[4 * start:4 * stop])):
                    out[key].append(value)
                start, stop, piece = stop, stop + capacity, piece + 1
        return {"doc_id": batch.column(0).take(pa.array(out.pop("row"), pa.int64())), "piece": pa.array(out["piece"], pa.int32()), "start": pa.array(out["start"], pa.int64()), "length": pa.array(out["length"], pa.int64()), "ids": pa.array(out["ids"], pa.binary())}

    return map_batches(docs.select(docs[doc_id].cast("long"), utf8(docs, text)), run, "doc_id long, piece int, start long, length long, ids binary")


def _completions(counts: Counter, largest: int, capacity: int, most_waste: int) -> Iterator[tuple[int, ...]]:
    """Fillings of a sequence around its largest piece, least waste first.

    For each sum that the other pieces can reach there is one filling, made of the
    largest pieces that reach it, which no filling of smaller ones improves on.
    """
    gap = capacity - largest
    parts = sorted((n for n, c in counts.items() if n <= gap and c - (n == largest) > 0), reverse=True)
    reach = [1]  # bit s: the parts from here on can sum to s
    for n in reversed(parts):
        sums, left, step = reach[-1], min(counts[n] - (n == largest), gap // n), 1
        while left:
            step = min(step, left)
            sums |= sums << n * step
            left, step = left - step, step * 2
        reach.append(sums & ((1 << gap + 1) - 1))
    reach.reverse()
    for total in range(gap, max(-1, gap - most_waste - 1), -1):
        if reach[0] >> total & 1:
            filling, rest = [largest], total
            for k, n in enumerate(parts):
                take = min(counts[n] - (n == largest), rest // n)
                while not reach[k + 1] >> rest - take * n & 1:
                    take -= 1
                filling += [n] * take
                rest -= take * n
            yield tuple(filling)


def _best_fit(counts: Counter, capacity: int) -> list[Filling]:
    """Best-fit decreasing on counted lengths: the largest piece that fits goes next to those already in."""
    left, found = Counter(counts), []
    while left := +left:
        filling, room = [], capacity
        while fitting := [n for n, c in left.items() if n <= room and c > filling.count(n)]:
            filling.append(max(fitting))
            room -= filling[-1]
        times = min(left[n] // filling.count(n) for n in set(filling))
        left.subtract({n: times * filling.count(n) for n in set(filling)})
        found.append((tuple(filling), times))
    return found


def fillings(counts: dict[int, int], capacity: int, steps: int = 5_000) -> list[Filling]:
    """How to fill sequences: lengths that go together, and how often.

    Branch and bound over completions of the largest piece left.  The best-fit
    solution is the first incumbent; a branch ends when its waste leaves no way to
    use fewer sequences, and the search when the incumbent meets the lower bound or after ``steps`` branches.
    """
    total = sum(n * c for n, c in counts.items())
    best = _best_fit(Counter(counts), capacity)
    fewest, least = sum(t for _, t in best), -(-total // capacity)
    stack: list[tuple[Counter, int, list[Filling], Iterator]] = []

    def open_branch(left: Counter, waste: int, used: list[Filling]) -> None:
        stack.append((left, waste, used, _completions(left, max(left), capacity, (fewest - 1) * capacity - total - waste)))

    if fewest > least:
        open_branch(+Counter(counts), 0, [])
    while stack and fewest > least and steps:
        left, waste, used, ways = stack[-1]
        filling = next(ways, None)
        if filling is None:
            stack.pop()
            continue
        steps -= 1
        parts = Counter(filling)
        spare = capacity - sum(filling)
        times = min(left[n] // c for n, c in parts.items())
        if spare:
            times = min(times, max(1, ((fewest - 1) * capacity - total - waste) // spare))
        if waste + spare * times > (fewest - 1) * capacity - total:
            continue
        rest = Counter(left)
        rest.subtract({n: c * times for n, c in parts.items()})
        rest, now = +rest, [*used, (filling, times)]
        if rest:
            open_branch(rest, waste + spare * times, now)
        else:
            best, fewest = now, sum(t for _, t in now)
    return best


def _places(found: list[Filling]) -> np.ndarray:
    """Rows ``length, first, each, sequence, offset``: which numbers of a length go where, sorted."""
    rows, dealt, sequence = [], Counter(), 0
    for filling, times in found:
        offset = 0
        for n, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((n, dealt[n], each, sequence, offset))
            dealt[n] += each * times
            offset += n * each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(cut: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie gapless from 0.  The driver holds one count for
    each length; no group of pieces meets in one task.  Repeated rows are pieces of their
    own, an empty table stays empty, and a length outside the range is an error.
    """
    cut = cut.drop("sequence_id", "offset", "_task", "_number")

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
            if len(length) and not (length.min() >= 1 and length.max() <= capacity):
                raise ValueError(f"lengths must be from 1 to {capacity}")
            order = np.argsort(length, kind="stable")
            ordered = length[order].astype(np.int64)
            within = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
            numbers = np.empty(len(ordered), dtype=np.int64)
            numbers[order] = within + seen[ordered]
            seen += np.bincount(ordered, minlength=capacity + 1)
            yield batch.append_column("_task", pa.array(np.full(len(length), task, dtype=np.int64))).append_column("_number", pa.array(numbers))

    numbered = stored(cut.mapInArrow(number, extended(cut, _task="long", _number="long")), "pieces")
    per_task = numbered.groupBy("length", "_task").count()
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # As a written table its size is known: while it is small it is sent to the pieces, so that they need not move.
    base = stored(per_task.select("length", "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base")), "piece-numbers")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(fillings(counts, capacity))
    keys = places[:, 0] << 48 | places[:, 1]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
        at = places[np.searchsorted(keys, length << 48 | number, side="right") - 1].reshape(-1, 5)
        turn, slot = np.divmod(number - at[:, 1], at[:, 2])
        return batch.append_column("sequence_id", pa.array(at[:, 3] + turn)).append_column("offset", pa.array(at[:, 4] + slot * length))

    joined = numbered.join(base, ["length", "_task"]).select(*cut.columns, "_task", (F.col("_number") + F.col("_base")).alias("_number"))
    return joined.mapInArrow(lambda batches: map(place, batches), extended(joined, sequence_id="long", offset="long")).drop("_task", "_number")
