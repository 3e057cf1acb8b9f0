"""Conversation repair, phrase mining and quality scores on small tables, against plain versions.

All turns and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from adsieve.llm import collocations, quality, turns
from adsieve.llm.quotients import Packing, combine, decode, encode

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults, cost, edits and repaired lines, by trying every edit from the front."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(k, end, inserted):
        ways, due = [], "a" if end == "u" else "u"
        if k == len(rows) and end in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 3:
            cost, edits, lines = best(k, due, inserted + 1)
            ways.append((cost + 2, "I" + edits, (NAMES[due] + ":", *lines)))
        if k < len(rows):
            role, text, cut = rows[k][1], rows[k][2], faults[k] == "truncated"
            cost, edits, lines = best(k + 1, end, 0)
            ways.append((cost + 3, "D" + edits, lines))
            for letter, price, to, name in [("K", 0, role[:1], role), *(("R", 2, c, NAMES[c]) for c in "ua")]:
                if (end, to) in FOLLOWS and faults[k] in ("", "truncated"):
                    cost, edits, lines = best(k + 1, to, 0)
                    ways.append((cost + price + cut, letter + edits, (f"{name}:{text}", *lines)))
        return min(ways, default=(10**9, "", ()))

    numbers = {t for t, _, _ in rows if t is not None}
    heads = [r[1][:1] for r in rows]
    counts = Counter(faults)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, lines = best(0, "", 0)
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], sum(a + b not in ("su", "ua", "au") for a, b in zip(heads, heads[1:])), cost, edits), lines


@pytest.mark.parametrize("held", [1, 1 << 20])
def test_repairs_are_the_cheapest(spark, monkeypatch, held):
    monkeypatch.setattr(turns, "HELD", held)
    draw, talks = random.Random(7), {}
    for talk in [None, *range(300)]:
        own = [(draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(["Yes.", "No", " \n", "", None, f"{draw.random()}!", "a  b?"])) for _ in range(draw.randint(1, 9))]
        talks[talk] = own + own[:draw.randint(0, 1)]
    rows = [(talk, *r, "x", 1) for talk, own in talks.items() for r in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string, place int").repartition(5)
    edits = turns.plan(table)
    want = {talk: plain_repair(own) for talk, own in talks.items()}
    assert {r.conv_id: tuple(r)[1:] for r in edits.collect()} == {talk: found for talk, (found, _) in want.items()}
    repaired = turns.apply(table, edits)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {talk: list(own) for talk, (_, own) in want.items() if own}
    assert {r.conv_id: r.sha256 for r in turns.digests(repaired).collect()} == {talk: hashlib.sha256("\n".join(own).encode()).hexdigest() for talk, own in lines.items()}


def test_no_turns_need_no_repair(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    edits = turns.plan(none)
    assert edits.count() == turns.digests(turns.apply(none, edits)).count() == 0


@pytest.mark.parametrize("width", [1, 7, 12, 13, 21, 32])
@pytest.mark.parametrize("length", [2, 3, 5])
def test_filters_lose_nothing(width, length):
    draw = np.random.default_rng(width)
    words = [draw.integers(0, 1 << width, 3_000) for _ in range(length)]
    packing = Packing(length, width)
    rows, counts = combine(packing.pack(words), np.full(3_000, 200))
    back, often = decode(encode(rows, counts, packing.bits), packing.bits, 0, len(packing.groups))
    assert Counter(dict(zip(map(tuple, packing.unpack(back).tolist()), often.tolist()))) == {k: 200 * n for k, n in Counter(zip(*(w.tolist() for w in words))).items()}


def plain_phrases(rows, least, top):
    total, found = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    often = {k: a for k, a in found.items() if a >= least and len(k) > 2}
    inner = {(k[0], *k[i:j]) for k, a in often.items() for i in range(1, len(k)) for j in range(i + 2, len(k) + 1) if j - i < len(k) - 1 and a >= found[(k[0], *k[i:j])]}
    scored = []
    for (lang, *words), a in often.items():
        if (lang, *words) not in inner:
            parts = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            scored.append((lang, -score, -a, " ".join(words).encode(), *parts[k]))
    rank, out = Counter(), set()
    for lang, score, a, phrase, l, r in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            out.add((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("sizes", [{}, {"FAN": 2, "BLOCK": 500, "HELD": 200, "SEGMENT": 40}])
def test_phrases_match_plain_counts(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(collocations, name, size)
    draw = random.Random(2)
    words = ["New", "york", "city", "É", "the", "of", "a\x1cb", "中", "x" * 30, "in"]
    text = lambda: "".join(draw.choice(["new york city", *words]) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ";"]) for _ in range(draw.randint(0, 90)))
    rows = [(draw.choice(["en", "en", "en", "de", None, "und"]), text(), 7) for _ in range(150)] + [("fr", None, 1), ("fr", "", 1), ("en", "hot spot " * 3_000, 1)]
    table = spark.createDataFrame(rows, "lang string, text string, a int").repartition(4)
    got = [tuple(r) for r in collocations.mine(table, least=8, top=40).collect()]
    want = plain_phrases([r[:2] for r in rows], 8, 40)
    assert len(want) > 60 and len(got) == len(want) and set(got) == want


def test_no_texts_hold_no_phrases(spark):
    assert collocations.mine(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_quality_of_held_out_texts(spark):
    draw = random.Random(5)
    prose = lambda: " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(60)).capitalize() + "."
    kinds = [lambda: prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", " | "), lambda: re.sub(r"(\w+)", r"\1 \1 \1", prose()), lambda: (prose()[:60] + "\n") * 9]
    rows = [(k, draw.choice(kinds)() if k % 3 == 0 else prose(), int(k % 3 > 0)) for k in range(500)]
    odd = [(900, None, None), (901, "", 1), (None, "x", 1), (902, "both", 0), (902, "both", 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    model = quality.fit(table.dropDuplicates(["doc_id"]), table.where("doc_id % 4 <> 2"))
    scores = {r.doc_id: r.score for r in quality.score(table, model).collect()}
    held = [(scores[k] >= 0.7) == bool(q) for k, _, q in rows if k % 4 == 2]
    assert np.mean(held) > 0.97 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 504
    assert quality.score(table, quality.fit(table, table.where(F.lit(False)))).where("score <> 0.5").count() == 0
