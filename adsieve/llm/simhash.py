"""Near-duplicate groups by SimHash and an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three of their eight bytes, so they share at least five bytes at the same
position.  By the pigeonhole principle three of those five lie in the same half,
so the index lists fingerprints under three bytes of one half (eight lists for
each fingerprint) and every link meets in at least one list.  Inside a list the
shared positional bytes of a pair are tallied, pairs below the guaranteed
minimum are dropped and the rest is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.llm.batches import map_batches, stored, utf8
from adsieve.operators.components import components

SEED = 42
CHUNK = 1 << 16
#: Fingerprints in a list from which it is dealt out again under two more bytes.
LONG_LIST = 20_000


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned number.

    A-Z are lower-cased, words are split at ASCII white space.  A text with
    fewer words than ``width`` is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(ends), CHUNK):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[k:k + CHUNK], ends[k:k + CHUNK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<u8")[0])


def version(docs: DataFrame, text: str = "text") -> F.Column:
    """A hash of the whole text."""
    return F.xxhash64(utf8(docs, text))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``(doc_id, version, fingerprint)`` of every row; ``version`` tells texts of the same id apart, the fingerprint is the signed form of the 64 bits."""

    def run(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(t, width) for t in batch.column(2).to_pylist()]
        return {"doc_id": batch.column(0), "version": batch.column(1), "fingerprint": np.array(found, dtype=np.uint64).view(np.int64)}

    return map_batches(docs.select(docs[doc_id].cast("long"), version(docs, text), utf8(docs, text)), run, "doc_id long, version long, fingerprint long")


def _mask(positions: Iterable[int]) -> int:
    value = sum(0xFF << 8 * p for p in positions)
    return value - 2**64 if value >= 2**63 else value


def _lists(prints: DataFrame) -> DataFrame:
    """``(list, bytes, fingerprint)``: the byte-position index over distinct fingerprints."""
    triples = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]

    def entries(keys: list[tuple[int, tuple[int, ...]]]) -> F.Column:
        return F.explode(F.array(*[F.struct(F.lit(k).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(_mask(p))).alias("bytes")) for k, p in keys]))

    index = prints.select(entries(list(enumerate(triples))).alias("e"), "fingerprint").select("e.*", "fingerprint")
    long = index.groupBy("list", "bytes").count().where(F.col("count") > LONG_LIST).select("list", "bytes", F.lit(True).alias("long"))
    index = index.join(long, ["list", "bytes"], "left")
    # Of the five shared bytes two more lie outside the three: a long list is dealt out under every such pair.
    # Its parts then agree in 40 bits, so none can hold more than 2**24 fingerprints.
    finer = None
    for k, triple in enumerate(triples):
        pairs = [p for p in combinations([p for p in range(8) if p not in triple], 2)]
        deal = F.when(F.col("list") == k, F.array(*[F.struct(F.lit(8 + 10 * k + i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(_mask(triple + p))).alias("bytes")) for i, p in enumerate(pairs)]))
        finer = deal if finer is None else F.coalesce(finer, deal)
    same = F.array(F.struct("list", "bytes"))
    return index.select(F.explode(F.when(F.col("long"), finer).otherwise(same)).alias("e"), "fingerprint").select("e.*", "fingerprint")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a list into the components that all links within ``max_bits`` make.

    Each fingerprint is compared with those not reached yet, so a dense group of
    near copies is left after a few steps and yields one link fewer than it has members.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            differ = rest ^ one
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            if near.any():
                links += [(int(one), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _link_lists(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        key = None

        def linked(runs: list[np.ndarray]) -> pa.RecordBatch:
            found = [x for r in runs if len(r) > 1 for x in spanning_links(r.view(np.uint64), max_bits)]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_pydict({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

        for batch in batches:
            if not batch.num_rows:
                continue
            lists, keys, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            runs = np.split(prints, np.flatnonzero((np.diff(lists) != 0) | (np.diff(keys) != 0)) + 1)
            done = []
            if held and key != (lists[0], keys[0]):
                done, held = [np.concatenate(held)], []
            held.append(runs[0])
            if len(runs) > 1:
                done += [np.concatenate(held), *runs[1:-1]]
                held = [runs[-1]]
            key = (lists[-1], keys[-1])
            yield linked(done)
        if held:
            yield linked([np.concatenate(held)])

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id, version, root)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer (three at most); ``component_id`` is the smallest ``doc_id`` reachable over links,
    and ``root`` a fingerprint that names the component also where ids repeat.

    Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows come back as often as they are given.  A row whose id is null
    takes part under its fingerprint and never names a component unless no
    member has an id.  An empty table gives an empty result.  Other columns are ignored.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index guarantees links of up to three bits")
    prints = stored(fingerprints(docs, doc_id, text, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    lists = _lists(distinct.select("fingerprint"))
    lists = lists.repartition("list", "bytes").sortWithinPartitions("list", "bytes")
    groups = components(lists.mapInArrow(_link_lists(max_bits), "a long, b long"))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "version", "root")
