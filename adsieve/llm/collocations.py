"""Phrases whose words stand together more often than their parts would by chance.

Texts become blocks of word numbers, each with a dictionary of its own.  The blocks' dictionaries, far shorter than
the texts, are counted together, and every block learns the common numbers of its frequent words.
Sequences of frequent words are then counted in quotient filters, which merge over all blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsieve.llm.batches import bound_batches, slices, stored, utf8
from adsieve.llm.quotients import Packing, combine, decode, encode
from adsieve.llm.tally import tally

#: Word places in a block, and distinct sequences in a filter before it is sent off.
BLOCK, HELD = 1 << 22, 1 << 20
#: Buckets whose words are numbered apart.
BUCKETS = 1_024
#: Filters that merge at a time, and how many bits of the range each merge adds.
FAN, DEEPER = 64, 6
#: Size of the table that tells which word pairs can be frequent.
PAIRS = 1 << 22
SEGMENT = 1 << 20
#: Marks that end a piece become line feeds, tabs become spaces, capitals small letters.
LETTERS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t" + bytes(range(65, 91)), b"\n" * 9 + b" " + bytes(range(97, 123)))
FILTER = "length int, range long, shard long, entries int, shared binary, remainders binary, rest binary, counts binary, large binary"


def _segments(text: bytes) -> Iterator[bytes]:
    """A text in parts that end between words."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SEGMENT)
        end = len(text) if end < 0 else end + 1
        yield text[start:end]
        start = end


def _planes(places: np.ndarray) -> bytes:
    """All lowest bytes first, then the next: the higher ones are mostly zero and compress well."""
    return places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(planes: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, lang, places, words, counts)``: word numbers from 1, with 0 between pieces."""
    numbers = count(TaskContext.get().partitionId() << 32)
    held: dict[str, tuple[dict, list[np.ndarray]]] = {}
    size = 0

    def leave() -> Iterator[pa.RecordBatch]:
        for lang, (known, parts) in held.items():
            places = np.concatenate(parts)
            times = np.bincount(places, minlength=len(known) - 1)[1:]
            words = [w for w, k in known.items() if k > 0]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([next(numbers)], pa.int64()), "lang": pa.array([lang]), "places": pa.array([_planes(places)], pa.binary()),
                "words": pa.array([words], pa.list_(pa.binary())), "counts": pa.array([times], pa.list_(pa.int64()))})

    for batch in slices(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if lang not in held:
                known: dict[bytes, int] = defaultdict(count(1).__next__)
                known |= {b"\n": 0, b"": -1}
                held[lang] = known, [np.zeros(1, dtype=np.int32)]
            known, parts = held[lang]
            for segment in _segments(text.translate(LETTERS)):
                own = np.fromiter(map(known.__getitem__, segment.replace(b"\n", b" \n ").split(b" ")), dtype=np.int32)
                parts.append(own[own >= 0])
                size += len(parts[-1])
            parts.append(np.zeros(1, dtype=np.int32))
            if size >= BLOCK:
                yield from leave()
                held, size = {}, 0
    yield from leave()


def _numbered(entries: DataFrame, least: int) -> DataFrame:
    """The blocks' entries of words found ``least`` times or more, with their total ``a`` and an ``id``: 1 and on without gaps.

    One shuffle brings the entries of a word together and numbers the words of each bucket; the driver adds up one
    number for each bucket.
    """
    dealt = entries.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(BUCKETS))).repartition("bucket")
    counted = dealt.withColumn("a", F.sum("count").over(Window.partitionBy("bucket", "lang", "word"))).where(F.col("a") >= least)
    numbered = stored(counted.withColumn("number", F.dense_rank().over(Window.partitionBy("bucket").orderBy("lang", "word"))).drop("count"), "frequent-words")
    sizes = {r["bucket"]: r["size"] for r in numbered.groupBy("bucket").agg(F.max("number").alias("size")).collect()}
    base = F.array(*map(F.lit, accumulate((sizes.get(k, 0) for k in range(BUCKETS - 1)), initial=0)))
    return numbered.select("block", "at", "lang", "word", "a", (F.get(base, F.col("bucket").cast("int")) + F.col("number")).cast("long").alias("id"))


def _filters(rows: np.ndarray, counts: np.ndarray, length: int, shard: int, bits: int, high: int, depth: int) -> Iterator[dict]:
    """Filters for each part of a range: ``high`` is the range, of which the lowest ``bits`` are open."""
    left = max(0, bits - depth)
    part = (rows[:, 0] & np.uint64((1 << bits) - 1)) >> np.uint64(left) if left < 64 else np.zeros(len(rows), dtype=np.uint64)
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        yield {"length": length, "range": (high << bits - left) | int(part[start]), "shard": shard, **encode(rows[start:end], counts[start:end], left)}


def _signed(found: dict) -> dict:
    return found | {"range": found["range"] - (1 << 64 if found["range"] >> 63 else 0)}


def _batch(found: list[dict]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in FILTER.split(", ")])
    return pa.RecordBatch.from_pylist(found, schema=fields)


def _pair_bucket(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - PAIRS.bit_length() + 1)).astype(np.int64)


def _sequences(blocks: DataFrame, width: int, lengths: range, pairs: np.ndarray | None) -> DataFrame:
    """Filters of the sequences of frequent words in each task's blocks; with ``pairs`` only those of pairs that can be frequent."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = count(TaskContext.get().partitionId() << 32)
        held: dict[int, list] = {n: [] for n in lengths}
        size = 0

        def leave() -> Iterator[pa.RecordBatch]:
            shard = next(shards)
            for n, parts in held.items():
                if parts:
                    rows, counts = combine(*map(np.concatenate, zip(*parts)))
                    for found in _filters(rows, counts, n, shard, Packing(n, width).bits, 0, DEEPER):
                        yield _batch([_signed(found)])

        for batch in batches:
            for places, known in zip(batch.column(0), batch.column(1)):
                common = np.zeros(int(max(known.values.field(0).to_numpy().max(), (own := _places(places.as_buffer())).max())) + 1, dtype=np.int64)
                common[known.values.field(0).to_numpy()] = known.values.field(1).to_numpy()
                own = common[own]
                fits = own > 0
                linked = fits[:-1] & fits[1:]
                if pairs is not None:
                    linked[linked] = pairs[_pair_bucket(own[:-1][linked], own[1:][linked])]
                for n in lengths:
                    at = linked[:len(own) - n + 1].copy()
                    for k in range(1, n - 1):
                        at &= linked[k:len(own) - n + 1 + k]
                    at = np.flatnonzero(at)
                    if len(at):
                        held[n].append(combine(Packing(n, width).pack([own[at + k] for k in range(n)]), np.ones(len(at), dtype=np.int64)))
                        size += len(held[n][-1][0])
                if size >= HELD:
                    yield from leave()
                    held, size = {n: [] for n in lengths}, 0
        yield from leave()

    return blocks.mapInArrow(run, FILTER)


def _merge(width: int, depth: int, least: int | None):
    """Merge the filters of a range of ``depth`` bits: into finer ones, or into the sequences found ``least`` times."""

    def run(table: pa.Table) -> pa.Table:
        found = table.drop_columns(["group"]).to_pylist()
        length, high = found[0]["length"], found[0]["range"] % 2**64
        packing = Packing(length, width)
        bits = max(0, packing.bits - depth)
        rows, counts = combine(*map(np.concatenate, zip(*(decode(f, bits, high, len(packing.groups)) for f in found))))
        if least is None:
            return pa.Table.from_batches([_batch([_signed(f) for f in _filters(rows, counts, length, table["group"][0].as_py(), bits, high, DEEPER)])])
        ids, often = packing.unpack(rows[counts >= least]), counts[counts >= least]
        return pa.table({"ids": pa.array(list(ids), pa.list_(pa.int64())), "a": pa.array(often, pa.int64())})

    return run


def _frequent(filters: DataFrame, width: int, least: int) -> DataFrame:
    """``(ids, a)``: sequences found ``least`` times or more, after all filters of a range have merged.

    At most about ``FAN`` filters of the same range meet in a group, and every merge cuts
    the ranges finer, so groups stay small however many filters there are.
    """
    filters = stored(filters, "filters")
    groups, depth = filters.select("shard").distinct().count(), DEEPER
    while True:
        groups = -(-groups // FAN)

        dealt = filters.withColumn("group", F.pmod(F.xxhash64("shard"), F.lit(groups)))
        merged = dealt.groupBy("length", "range", "group").applyInArrow(_merge(width, depth, least if groups <= 1 else None), FILTER if groups > 1 else "ids array<long>, a long")
        if groups <= 1:
            return merged
        filters, depth = stored(merged, "filters"), depth + DEEPER


def mine(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2_000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z are lower-cased.  Phrases are 2 to ``longest`` words without a mark ``.,;:!?`` or line end between them, found
    ``a`` times, at least ``least``.  Cut in two where it holds together worst, a phrase has parts found ``l``
    and ``r`` times among ``n`` words, and scores 1000 a n / (l r), rounded down; equal scores are cut earliest.
    Phrases that never stand outside a longer one are left out.  Order is by score, then ``a``, then the bytes of the phrase.

    Null texts count as empty, a null language as ``und``; repeated rows count each time, and an empty table
    gives an empty result.  Other columns are ignored.
    """
    bound_batches(docs)
    texts = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), utf8(docs, text).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, "block long, lang string, places binary, words array<binary>, counts array<long>"), "word-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "e")).select("block", "lang", (F.col("at") + 1).alias("at"), F.col("e.words").alias("word"), F.col("e.counts").alias("count"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    frequent = _numbered(entries, least)
    words = stored(frequent.select("lang", "word", "a", "id").distinct(), "numbered-words")
    width = max(1, int(words.agg(F.max("id")).first()[0] or 0).bit_length())
    known = frequent.groupBy("block").agg(F.collect_list(F.struct("at", "id")).alias("known"))
    # What the blocks learn grows with them, so it is never sent to every task.
    common = stored(blocks.select("block", "places").join(known.hint("merge"), "block").select("places", "known"), "common-blocks")

    pairs = stored(_frequent(_sequences(common, width, range(2, 3), None), width, least), "frequent-pairs")

    def mark(batch: pa.RecordBatch, own: np.ndarray) -> None:
        ids = batch.column(0).values.to_numpy().reshape(-1, 2) if batch.num_rows else np.empty((0, 2), dtype=np.int64)
        own[_pair_bucket(ids[:, 0], ids[:, 1])] = 1

    longer = _frequent(_sequences(common, width, range(3, longest + 1), tally(pairs.select("ids"), PAIRS, mark) > 0), width, least) if longest > 2 else pairs.limit(0)
    phrases = stored(pairs.union(longer), "frequent-phrases")
    return _ranked(phrases, words, totals, top)


def _ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score the frequent phrases and name their words."""
    size = F.size("ids")
    counted = phrases.union(words.select(F.array("id"), "a"))
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("ids", F.lit(1), size - 1), F.slice("ids", F.lit(2), size - 1))).alias("ids"), "a")
    alone = phrases.join(inner, ["ids", "a"], "left_anti")
    cuts = alone.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("_left"), F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("_right"))
    cuts = cuts.join(counted.select(F.col("ids").alias("_left"), F.col("a").alias("l")), "_left").join(counted.select(F.col("ids").alias("_right"), F.col("a").alias("r")), "_right")
    own = words.select(F.col("id").alias("_first"), "lang").join(F.broadcast(totals), "lang")
    scored = cuts.withColumn("_first", F.col("ids")[0]).join(own, "_first")
    # 38 digits hold both products.
    score = F.expr("(cast(a as decimal(18, 0)) * cast(1000 * n as decimal(19, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    worst = scored.groupBy("ids", "a", "lang", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spelled = worst.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", F.col("word").cast("string").alias("word")), "id")
    spelled = spelled.groupBy("ids").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = worst.join(spelled, "ids").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
