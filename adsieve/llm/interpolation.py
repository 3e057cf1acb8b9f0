"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word mixes its share after the word before, its share
in the corpus and an equal share for all words.  The weights depend on how often the
context was seen and are learned by expectation-maximisation on a part of the learning
texts whose own counts are taken out.

Texts are packed into blocks of about a million tokens.  Each block sends every
distinct n-gram once to the part of the key range that counts it and gets the totals back
in the same order, so counts grow with the corpus but no task holds them all.
"""

from __future__ import annotations

import math
from array import array

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.llm.batches import mix, slices, stored, utf8

BLOCK, PART = 1_000_000, 500_000
#: Roles of a block: only scored, counted and used for the weights, only counted.
SCORED, TUNING, COUNTED = range(3)
#: Hashes that stand for the start and the end of a text.
START, END = np.uint64(1), np.uint64(2)
BINS = 96


def _blocks(batches):
    task, made, open_blocks = TaskContext.get().partitionId(), 0, {}

    def close(role: int) -> pa.RecordBatch:
        nonlocal made
        ids, sizes, distinct, tokens = open_blocks.pop(role)
        hashes = [END if w is None else max(3, xxhash.xxh3_64_intdigest(w)) for w in distinct]
        made += 1
        return pa.RecordBatch.from_pydict({
            "block": pa.array([task << 32 | made]), "role": pa.array([role], pa.int32()), "ids": pa.array([ids], pa.list_(pa.int64())), "sizes": pa.array([np.array(sizes, dtype=np.int32).tobytes()]),
            "words": pa.array([np.array(hashes, dtype=np.uint64).tobytes()]), "tokens": pa.array([tokens.tobytes()])})

    for batch in slices(batches):
        for doc_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids, sizes, distinct, tokens = open_blocks.setdefault(role, ([], [], {}, array("I")))
            own = [*text.lower().split(), None]
            ids.append(doc_id)
            sizes.append(len(own))
            for word in set(own).difference(distinct):
                distinct[word] = len(distinct)
            tokens.extend(map(distinct.__getitem__, own))
            if len(tokens) >= BLOCK:
                yield close(role)
    for role in list(open_blocks):
        yield close(role)


def _keys(row: dict, bits: int):
    """Sorted distinct word and pair keys of a block, and for each token the place of its word, its context and its pair.

    Word keys are whole hashes.  Pair keys keep 32 bits beside their part, which two
    of a part's pairs share with a chance of about one in ten thousand at any corpus size.
    """
    hashes, tokens = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["tokens"], np.uint32)
    order = np.argsort(hashes)
    place = np.empty(len(hashes), dtype=np.int64)
    place[order] = np.arange(len(hashes))
    word = place[tokens]
    context = np.concatenate(([-1], word[:-1]))
    starts = np.cumsum([0, *np.frombuffer(row["sizes"], np.int32)[:-1]])
    context[starts] = -1
    words = hashes[order]
    pair = mix(np.where(context < 0, START, words[context]), 1) + mix(words[word], 2)
    pairs, pair, times = np.unique(mix(pair, 3) >> np.uint64(32 - bits), return_inverse=True, return_counts=True)
    return words, np.bincount(word, minlength=len(words)), pairs, times, word, context, pair, starts


def _send(bits: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, often, pairs, times, *_ = _keys(row, bits)
                edges = np.arange(1, 1 << bits, dtype=np.uint64)
                cut = lambda values, shift: np.split(values, np.searchsorted(at, edges << np.uint64(shift)))
                at = words
                w, o = (cut(words, 64 - bits), cut(often.astype(np.uint32), 64 - bits)) if bits else ([words], [often.astype(np.uint32)])
                at = pairs
                p, t = cut(pairs.astype(np.uint32), 32), cut(times.astype(np.uint32), 32)
                n = len(w)
                yield pa.RecordBatch.from_pydict({"part": pa.array(range(n), pa.int32()), "block": pa.array([row["block"]] * n), "role": pa.array([row["role"]] * n, pa.int32()), **{name: pa.array([x.tobytes() for x in column], pa.binary()) for name, column in (("words", w), ("often", o), ("pairs", p), ("times", t))}})

    return run


SENT = "part int, block long, role int, words binary, often binary, pairs binary, times binary"
BACK = "part int, block long, role int, often binary, times binary, held_often binary, held_times binary, known long, total long"


def _count(table: pa.Table) -> pa.Table:
    """Totals of a part for each block that asked, and without the tuning texts for the blocks of these."""
    rows = table.to_pylist()
    out = [{"part": r["part"], "block": r["block"], "role": r["role"], "known": 0, "total": 0, "held_often": b"", "held_times": b""} for r in rows]
    for keys, counts, kind in (("words", "often", np.uint64), ("pairs", "times", np.uint32)):
        each = [np.frombuffer(r[keys], kind) for r in rows]
        distinct, place = np.unique(np.concatenate(each), return_inverse=True)
        times = np.concatenate([np.frombuffer(r[counts], np.uint32) for r in rows])
        role = np.repeat([r["role"] for r in rows], [len(e) for e in each])
        held = np.bincount(place, times * (role == COUNTED), len(distinct)).astype(np.uint32)
        every = held + np.bincount(place, times * (role == TUNING), len(distinct)).astype(np.uint32)
        for r, at in zip(out, np.split(place, np.cumsum([len(e) for e in each])[:-1])):
            r[counts] = every[at].tobytes()
            if r["role"] == TUNING:
                r["held_" + counts] = held[at].tobytes()
        if keys == "words" and out:
            out[0] |= {"known": int((every > 0).sum()), "total": int(every.sum(dtype=np.int64))}
    return pa.Table.from_pylist(out, schema=pa.schema([(f.name, f.type) for f in _schema()]))


def _schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in BACK.split(", ")])


def _counts(block: dict, back: list[dict], bits: int, often: str, times: str):
    """For each token the counts of its pair, its context and its word."""
    back = sorted(back, key=lambda r: r["part"])
    words, pairs = (np.frombuffer(b"".join(r[c] for r in back), np.uint32).astype(np.int64) for c in (often, times))
    keys, _, _, _, word, context, pair, starts = _keys(block, bits)
    texts = words[np.searchsorted(keys, END)]
    return pairs[pair], np.where(context < 0, texts, words[context]), words[word], starts


def _level(context: np.ndarray) -> np.ndarray:
    """The bucket of a context count: its number of binary digits."""
    return np.frexp(context.astype(float))[1]


def _bin(ratio: np.ndarray) -> np.ndarray:
    return np.where(ratio > 0, np.clip(np.rint(2 * np.log2(np.maximum(ratio, 1e-12))) + 24, 1, BINS - 1), 0).astype(np.int64)


def mixture_weights(seen: dict[int, int], rounds: int = 100) -> np.ndarray:
    """Weights ``[level, (pair, word, any)]`` by expectation-maximisation on counted held-out tokens.

    A key of ``seen`` holds the context level and, in half powers of two, how much likelier
    the pair and the word estimate make the token than an equal share.
    Levels without held-out tokens take the weights of all tokens together.
    """
    keys, times = np.array(list(seen), dtype=np.int64), np.array(list(seen.values()), dtype=float)
    level, pair, word = keys // BINS**2, keys // BINS % BINS, keys % BINS
    value = lambda b: np.where(b > 0, 2.0 ** ((b - 24) / 2), 0)
    odds = np.stack([value(pair), value(word), np.ones(len(keys))], axis=1)

    def learn(rows: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = odds[rows] * weights
            weights = (part / part.sum(axis=1, keepdims=True) * times[rows, None]).sum(axis=0) + 1e-3
            weights /= weights.sum()
        return weights

    every = learn(np.ones(len(keys), dtype=bool)) if len(keys) else np.full(3, 1 / 3)
    return np.stack([learn(level == k) if (level == k).any() else every for k in range(65)])


def score(docs: DataFrame, learn: F.Column, tune: F.Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every row.

    The model counts the rows where ``learn`` is true; of these, rows where ``tune`` is
    true also set the mixture weights, judged by the counts of the rest.  Both scores are log10
    probabilities of all words and the end of the text: ``score`` by the mixture, ``base_score``
    by smoothed word shares alone.  Null texts count as empty and hold only the end; repeated
    rows are counted and returned as often as given; with nothing to learn from all words are equally likely.
    """
    role = F.when(~F.coalesce(learn, F.lit(False)), SCORED).when(F.coalesce(tune, F.lit(False)), TUNING).otherwise(COUNTED)
    shape = "block long, role int, ids array<long>, sizes binary, words binary, tokens binary"
    blocks = stored(docs.select(docs[doc_id].cast("long"), role, utf8(docs, text)).mapInArrow(_blocks, shape), "token-blocks")
    tokens = blocks.agg(F.sum(F.length("tokens") / 4)).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, tokens / PART))))
    back = stored(blocks.mapInArrow(_send(bits), SENT).groupBy("part").applyInArrow(_count, BACK), "totals")
    known, total = back.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def held_out(left: pa.Table, right: pa.Table) -> pa.Table:
        codes, times = [], []
        for block in left.to_pylist():
            pair, context, word, _ = _counts(block, right.to_pylist(), bits, "held_often", "held_times")
            found, n = np.unique((_level(context) * BINS + _bin(pair / np.maximum(context, 1) * (known + 1))) * BINS + _bin(word / max(total, 1) * (known + 1)), return_counts=True)
            codes.append(found)
            times.append(n)
        return pa.table({"code": np.concatenate(codes), "times": np.concatenate(times)})

    together = lambda rows, other: rows.groupBy("block").cogroup(other.groupBy("block"))
    tuning = F.col("role") == TUNING
    seen = together(blocks.where(tuning), back.where(tuning)).applyInArrow(held_out, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))
    weights = mixture_weights({r["code"]: r["times"] for r in seen.collect()})

    def final(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for block in left.to_pylist():
            pair, context, word, starts = _counts(block, right.to_pylist(), bits, "often", "times")
            share = weights[_level(context)]
            mixed = share[:, 0] * pair / np.maximum(context, 1) + share[:, 1] * word / max(total, 1) + share[:, 2] / (known + 1)
            base = np.log10((word + 0.1) / (total + 0.1 * (known + 1)))
            add = lambda x: np.add.reduceat(x, starts)
            parts.append(pa.table({"doc_id": pa.array(block["ids"], pa.int64()), "n_tokens": add(np.ones(len(word), dtype=np.int64)), "n_known": add((word > 0).astype(np.int64)), "train_tokens": np.full(len(starts), total), "base_score": add(base), "score": add(np.log10(mixed))}))
        return pa.concat_tables(parts)

    return together(blocks, back.select("block", "part", "often", "times")).applyInArrow(final, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
